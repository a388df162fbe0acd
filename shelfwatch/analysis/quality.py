"""Data quality reports that identify records and rules needing manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import sum_if, top_value
from shelfwatch.functions.periodicals import BOOK
from shelfwatch.functions.text import normalize_text, is_filled, null_to_empty, squish
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.entries import extract_authors, prepare_entries
from shelfwatch.operators.keywords import distinct_keywords, match_keywords
from shelfwatch.operators.records import failed_checks, with_title_key
from shelfwatch.operators.skew import lookup_join
from shelfwatch.schemas import RECORD_COLUMNS

LONG_TITLE_CHARS = 200


def suspect_records(records: DataFrame) -> DataFrame:
    """Return records with common signs of an incorrect title/author split, along with their ``issues``."""

    def count_bytes_in_title(character: str) -> Column:
        return F.octet_length("title") - F.octet_length(
            F.replace("title", F.lit(character))
        )

    title, author = F.col("title"), F.col("author")
    checks = {
        "unbalanced_quotes": (count_bytes_in_title('"') % 2 == 1)
        | (count_bytes_in_title("“") != count_bytes_in_title("”")),
        "author_in_title": (author != "")
        & title.contains(F.concat(F.lit(" by "), author)),
        "dangling_punctuation": F.right(title, F.lit(1)).isin(",", ";", "/", "-"),
        "date_in_author": author.rlike("published|[0-9]{4}"),
        "long_title": F.length(title) > LONG_TITLE_CHARS,
    }
    normalized = records.withColumns(
        {name: null_to_empty(normalize_text(name)) for name in ("title", "author")}
    )
    checked = with_computed_columns(normalized, {"issues": failed_checks(checks)})
    return checked.where(F.size("issues") > 0).select("record_id", "state", "issues")


def field_completeness(records: DataFrame) -> DataFrame:
    """Profile the completeness and cardinality of the five record columns for each state."""
    value_counts = (
        records.unpivot("state", list(RECORD_COLUMNS), "field", "value")
        .groupBy("state", "field", "value")
        .count()
    )
    has_value = F.col("is_filled")
    return (
        value_counts.withColumn("is_filled", is_filled("value"))
        .groupBy("state", "field")
        .agg(
            F.sum("count").alias("n_records"),
            sum_if(has_value, "count").alias("n_filled"),
            (sum_if(has_value, "count") / F.sum("count")).alias("filled_share"),
            F.count_if(has_value).alias("n_distinct"),
            F.max(F.when(has_value, F.length("value"))).alias("max_chars"),
        )
    )


def suggest_missing_authors(records: DataFrame) -> DataFrame:
    """For each record without an author, suggest the most common author among records with the same title."""
    by_title_author = with_title_key(records.where(is_filled("author"))).groupBy(
        "title_key", squish("author").alias("author")
    )
    suggestions = (
        by_title_author.count()
        .groupBy("title_key")
        .agg(
            top_value("author", "count").alias("suggested_author"),
            F.max("count").alias("n_votes"),
            (F.max("count") / F.sum("count")).alias("vote_share"),
        )
    )
    missing_author = with_title_key(records.where(~is_filled("author")))
    return lookup_join(missing_author, suggestions, ["title_key"], "inner").select(
        "record_id", *suggestions.columns
    )


def author_rule_audit(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """Report entry counts and exact-match agreement with manual labels for each author rule, including ``none``."""
    extracted = extract_authors(prepare_entries(entries)).select(
        "entry_id", "author", "author_rule"
    )
    matches_label = F.when(
        F.isnotnull("label_type"), F.equal_null("author", "label_author")
    )
    return (
        extracted.join(labels, "entry_id", "left")
        .groupBy(F.coalesce("author_rule", F.lit("none")).alias("author_rule"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count(matches_label).alias("n_labelled"),
            F.count_if(matches_label).alias("n_agreed"),
        )
        .withColumn("agreement", F.try_divide("n_agreed", "n_labelled"))
    )


def keyword_hit_audit(
    entries: DataFrame, labels: DataFrame, keywords: DataFrame
) -> DataFrame:
    """Count each keyword's matching entries, those matched by no other keyword, and those labelled as books."""
    hits = (
        match_keywords(entries, "text", keywords)
        .where("matched")
        .select("entry_id", "keywords")
        .join(labels.select("entry_id", "label_type"), "entry_id", "left")
        .withColumn("keyword", F.explode("keywords"))
        .groupBy("keyword")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(F.size("keywords") == 1).alias("n_sole"),
            F.count("label_type").alias("n_labelled"),
            F.count_if(F.col("label_type") == BOOK).alias("n_labelled_book"),
        )
    )
    return distinct_keywords(keywords).join(hits, "keyword", "left").fillna(0)
