"""Analyse ban trends by year, across states, and between consecutive editions of a list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import valid_year
from shelfwatch.functions.text import normalize_text, is_filled, empty_to_null
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.records import with_title_key
from shelfwatch.operators.skew import lookup_join, with_global_row_number
from shelfwatch.schemas import ALL, UNKNOWN

# Years outside this range are treated as typos.
PLAUSIBLE_YEARS = (2000, 2099)


def ban_counts_rollup(records: DataFrame) -> DataFrame:
    """Count bans by state, year and type (``level`` 3), with subtotals down to the grand total (0)."""
    dimensions = ("state", "ban_year", "publication_type")
    normalized = records.select(
        "state",
        F.coalesce(valid_year("date"), F.lit(UNKNOWN)).alias("ban_year"),
        F.coalesce(
            empty_to_null(normalize_text("publication_type")), F.lit(UNKNOWN)
        ).alias("publication_type"),
        empty_to_null(normalize_text("title")).alias("title_key"),
        "author",
    )
    title_counts = normalized.groupBy(*dimensions, "title_key").agg(
        F.count("*").alias("n_records"),
        F.count_if(~is_filled("author")).alias("n_without_author"),
    )
    totals = title_counts.rollup(*dimensions).agg(
        (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
        F.sum("n_records").alias("n_records"),
        F.count_distinct("title_key").alias("n_titles"),
        F.sum("n_without_author").alias("n_without_author"),
    )
    return totals.fillna(ALL).select(
        "level", *dimensions, "n_records", "n_titles", "n_without_author"
    )


def _first_ban_years(records: DataFrame) -> DataFrame:
    """Return the ``first_year`` each state banned each title, ignoring invalid and implausible dates."""
    with_year = with_computed_columns(records, {"year": valid_year("date").cast("int")})
    in_range = with_title_key(with_year.where(F.col("year").between(*PLAUSIBLE_YEARS)))
    return in_range.groupBy("title_key", "state").agg(F.min("year").alias("first_year"))


def ban_spread(records: DataFrame) -> DataFrame:
    """For titles banned in several states, compute each state's lag in years and the number of earlier states."""
    by_year = Window.partitionBy("title_key").orderBy("first_year")
    all_states = by_year.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    spread = _first_ban_years(records).withColumns(
        {
            "years_after_first": F.col("first_year")
            - F.min("first_year").over(all_states),
            "n_earlier_states": (F.rank().over(by_year) - 1).cast("long"),
            "n_states": F.count("*").over(all_states),
        }
    )
    return spread.where("n_states > 1").drop("n_states")


def yearly_ban_trend(records: DataFrame) -> DataFrame:
    """Count newly banned titles per state and year, zero-filling gaps, with a running total and yearly change."""
    by_year = Window.partitionBy("state").orderBy("ban_year")
    yearly_counts = _first_ban_years(records).groupBy("state", "first_year").count()
    next_ban_year = F.lead("first_year").over(
        Window.partitionBy("state").orderBy("first_year")
    )
    gap_filled = (
        yearly_counts.withColumn("until", F.coalesce(next_ban_year - 1, "first_year"))
        .withColumn("ban_year", F.explode(F.sequence("first_year", "until")))
        .withColumn(
            "n_new",
            F.when(F.col("ban_year") == F.col("first_year"), F.col("count")).otherwise(
                0
            ),
        )
    )
    return gap_filled.select(
        "state",
        "ban_year",
        "n_new",
        F.sum("n_new").over(by_year).alias("n_total"),
        (F.col("n_new") - F.lag("n_new").over(by_year)).alias("change"),
    )


def _consecutive_editions(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Pair each edition's ``doc_id`` with the ``previous_doc_id`` of the same list, skipping empty deliveries."""
    editions = deliveries.where(F.isnotnull("list_id")).join(
        records.select("doc_id").distinct(), "doc_id"
    )
    sort_keys = ["list_id", "received_at", "doc_id"]
    numbered = with_global_row_number(editions.select(*sort_keys), sort_keys, "number")
    previous = numbered.selectExpr(
        "list_id", "number + 1 as number", "doc_id as previous_doc_id"
    )
    return numbered.join(previous, ["list_id", "number"]).select(
        "doc_id", "list_id", "previous_doc_id"
    )


def edition_changes(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the titles added or removed between consecutive editions of each list."""
    edition_pairs = _consecutive_editions(records, deliveries)
    exploded_pairs = edition_pairs.withColumn(
        "side", F.explode(F.array("doc_id", "previous_doc_id"))
    )
    titles = with_title_key(records).select(F.col("doc_id").alias("side"), "title_key")
    is_newer = F.col("side") == F.col("doc_id")
    group_keys = ("doc_id", "title_key", "list_id", "previous_doc_id")
    return (
        lookup_join(titles, exploded_pairs, ["side"], "inner")
        .groupBy(*group_keys)
        .agg(
            F.bool_or(is_newer).alias("in_newer"),
            F.bool_or(~is_newer).alias("in_older"),
        )
        .where("in_newer != in_older")
        .select(
            *group_keys,
            F.when(F.col("in_newer"), "added").otherwise("removed").alias("change"),
        )
    )
