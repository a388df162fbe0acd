"""Analyse which titles, periodicals and series are banned, and in which states.

Records are aggregated to one row per title and state before any window or list aggregation, so
group size is bounded by the number of states, however often a title is listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import sum_if, top_value
from shelfwatch.functions.dates import MONTH_NAMES
from shelfwatch.functions.decisions import is_release
from shelfwatch.functions.text import remove, squish, trim, words
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.records import with_title_key

PERIODICAL_TYPES = ("periodical", "magazine", "newsletter")

# Matches the issue suffix that follows the periodical name in a title key.
_ISSUE_SUFFIX_PATTERN = (
    rf"(?s)(?:[,;#“-]| (?:{'|'.join(MONTH_NAMES).lower()})(?:[ ,/]|\z)).*"
)


def most_banned_titles(records: DataFrame, n: int = 100) -> DataFrame:
    """Return the top ``n`` titles by state count, then by document count, each in its most common spelling."""
    listings = with_title_key(records).withColumn("spelling", squish("title"))
    # Grouping sets count each title by state, by document and by spelling in a single scan.
    dimensions = ("state", "doc_id", "spelling")
    counts = listings.groupingSets(
        [("title_key", dim) for dim in dimensions], "title_key", *dimensions
    ).count()
    titles = counts.groupBy("title_key").agg(
        top_value("spelling", "count").alias("title"),
        F.count("state").alias("n_states"),
        F.count("doc_id").alias("n_docs"),
        sum_if(F.isnotnull("spelling"), "count").alias("n_records"),
        F.sort_array(F.collect_list("state")).alias("states"),
    )
    sort_keys = (F.desc("n_states"), F.desc("n_docs"), "title_key")
    ranked = (
        titles.orderBy(*sort_keys)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*sort_keys)))
    )
    return ranked.select(
        "title_key", "place", "title", "n_states", "n_docs", "n_records", "states"
    )


def single_state_bans(records: DataFrame, review_rows: DataFrame) -> DataFrame:
    """Find titles listed by exactly one state, with the number of other states that allowed them."""
    per_state = (
        with_title_key(records)
        .groupBy("title_key", "state")
        .agg(
            F.count("*").alias("n_records"), F.count_distinct("doc_id").alias("n_docs")
        )
    )
    single_state = per_state.withColumn(
        "n_states", F.count("*").over(Window.partitionBy("title_key"))
    ).where("n_states = 1")
    releases = with_title_key(review_rows.where(is_release("decision")), "publication")
    allowed_by = releases.groupBy("title_key").agg(
        F.collect_set("state").alias("allowing")
    )
    n_others = F.coalesce(
        F.array_size(F.array_except("allowing", F.array("state"))), F.lit(0)
    ).cast("long")
    return single_state.join(allowed_by, "title_key", "left").select(
        *per_state.columns, n_others.alias("n_states_allowing")
    )


def periodical_issue_rollup(records: DataFrame) -> DataFrame:
    """Aggregate bans of individual issues by periodical name."""
    issues = with_title_key(
        records.where(F.lower(trim("publication_type")).isin(*PERIODICAL_TYPES))
    )
    counts = issues.groupBy("title_key", "state").count()
    # Number each issue's states so that an issue listed by several states counts once per periodical.
    counts = counts.withColumn(
        "nth_state",
        F.row_number().over(Window.partitionBy("title_key").orderBy("state")),
    )
    per_state = (
        with_computed_columns(
            counts, {"periodical": F.trim(remove("title_key", _ISSUE_SUFFIX_PATTERN))}
        )
        .where(F.col("periodical") != "")
        .groupBy("periodical", "state")
        .agg(
            F.count("*").alias("n_listed"),
            F.count_if(F.col("nth_state") == 1).alias("n_issues"),
            F.sum("count").alias("n_records"),
        )
    )
    return per_state.groupBy("periodical").agg(
        F.sum("n_issues").alias("n_issues"),
        F.count("*").alias("n_states"),
        F.sum("n_records").alias("n_records"),
        top_value("state", "n_listed").alias("top_state"),
    )


def series_ban_coverage(records: DataFrame) -> DataFrame:
    """Compute the share of a series' known volumes, titled "<name> Series: <volume>", that each state bans."""
    volumes = (
        with_title_key(records.where(F.col("title").contains(":")))
        .withColumn("series_key", F.substring_index("title_key", ": ", 1))
        .where(
            F.col("title_key").contains(": ") & F.col("series_key").endswith(" series")
        )
        .select("series_key", "title_key", "state")
        .distinct()
    )
    # Number each volume's states so that a volume listed by several states counts once in n_known.
    per_state = (
        volumes.withColumn(
            "nth_state",
            F.row_number().over(Window.partitionBy("title_key").orderBy("state")),
        )
        .groupBy("series_key", "state")
        .agg(
            F.count("*").alias("n_volumes"),
            F.count_if(F.col("nth_state") == 1).alias("n_known"),
        )
        .withColumn("n_known", F.sum("n_known").over(Window.partitionBy("series_key")))
    )
    n_volumes = F.col("n_volumes")
    n_known = F.col("n_known")
    return per_state.withColumns(
        {"coverage": n_volumes / n_known, "bans_all": n_volumes == n_known}
    )


def title_listings(records: DataFrame) -> DataFrame:
    """Return one row per ``title_key``, with its ``n_records`` and the sorted ``states`` that list it."""
    return (
        with_title_key(records)
        .groupBy("title_key", "state")
        .count()
        .groupBy("title_key")
        .agg(
            F.sum("count").alias("n_records"),
            F.sort_array(F.collect_list("state")).alias("states"),
        )
    )


def title_postings(records: DataFrame) -> DataFrame:
    """Build an inverted index: one row per ``word`` and ``title_key``, with the title's record count and states."""
    return title_listings(records).select(
        F.explode(words("title_key")).alias("word"), "*"
    )


def summarise_titles(titles: DataFrame, group_key: str) -> DataFrame:
    """Aggregate ``title_listings`` by ``group_key`` into title, record and state counts and the most listed title."""
    totals = titles.groupBy(group_key).agg(
        F.count("*").alias("n_titles"),
        F.sum("n_records").alias("n_records"),
        top_value("title_key", "n_records").alias("top_title"),
    )
    states = titles.select(group_key, F.explode("states").alias("state"))
    state_counts = states.groupBy(group_key).agg(
        F.count_distinct("state").alias("n_states")
    )
    return totals.join(state_counts, group_key).select(
        group_key, "n_titles", "n_records", "n_states", "top_title"
    )
