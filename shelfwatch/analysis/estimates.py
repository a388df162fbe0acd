"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import parse_iso_date, to_utc_date, valid_year
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.records import with_title_key
from shelfwatch.operators.skew import lookup_join
from shelfwatch.operators.tabular import ROW_KEY
from shelfwatch.schemas import ALL, UNKNOWN


def approx_distinct_titles(records: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Estimate distinct title counts per state and year, per state, per year and in total.

    Coarser levels are computed by merging the state-year HyperLogLog sketches. With 2**14 buckets the
    standard error is 0.8%.
    """
    sketches = (
        with_title_key(records)
        .groupBy(
            "state", F.coalesce(valid_year("date"), F.lit(UNKNOWN)).alias("ban_year")
        )
        .agg(
            F.count("*").alias("count"),
            F.hll_sketch_agg("title_key", log2_buckets).alias("sketch"),
        )
    )
    scope = F.get(
        F.lit(["state_year", "state", "year", "total"]), F.grouping_id().cast("int")
    )
    estimates = sketches.cube("state", "ban_year").agg(
        scope.alias("scope"),
        F.sum("count").alias("n_records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_titles"),
    )
    return estimates.fillna(ALL).select(
        "scope", "state", "ban_year", "n_records", "approx_titles"
    )


def approx_frequent_publications(
    review_rows: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Return every publication with at least ``min_share`` of the reviews, with approximate counts.

    The frequent-items sketch's error is at most 3.5 / ``max_tracked`` of all rows, under a quarter of
    ``min_share``. A cutoff at three quarters of ``min_share`` therefore keeps every qualifying
    publication and excludes all those below half of ``min_share``.
    """
    reviews = with_title_key(
        review_rows.select(*ROW_KEY, "publication").distinct(), "publication"
    )
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(20 / min_share)
    summary = reviews.agg(
        F.count("*").alias("n_total"),
        F.call_function(
            "approx_top_k", F.col("title_key"), F.lit(top_k), F.lit(max_tracked)
        ).alias("leaders"),
    )
    return (
        summary.select(F.inline("leaders"), "n_total")
        .toDF("title_key", "approx_reviews", "n_total")
        .where(F.col("approx_reviews") >= F.col("n_total") * (0.75 * min_share))
    )


def approx_ban_age_quantiles(
    records: DataFrame, deliveries: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Summarize ban age in days at list receipt for each state: approximate p50, p90 and p99, and the maximum."""
    dated_records = with_computed_columns(
        records, {"banned_on": parse_iso_date("date")}
    ).where(F.isnotnull("banned_on"))
    received_dates = deliveries.select(
        "doc_id", to_utc_date("received_at").alias("received_on")
    )
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    estimates = F.percentile_approx(
        "age", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        lookup_join(dated_records, received_dates, ["doc_id"], "inner")
        .withColumn("age", F.datediff("received_on", "banned_on"))
        .where("age >= 0")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_records"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
            F.max("age").alias("max_days"),
        )
    )
