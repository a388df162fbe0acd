"""Analyse review log rulings over time and across states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.dates import parse_date
from shelfwatch.functions.decisions import is_ban, is_ruling
from shelfwatch.functions.text import squish
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.records import with_title_key
from shelfwatch.operators.skew import lookup_join
from shelfwatch.operators.tabular import ROW_KEY
from shelfwatch.operators.versions import newest_row
from shelfwatch.scratch import materialize


def rulings(review_rows: DataFrame) -> DataFrame:
    """Return the ban and release rows with their ``title_key`` and ``review_day`` (null if the date is invalid)."""
    ruling_rows = with_title_key(
        review_rows.where(is_ruling("decision")), "publication"
    )
    return ruling_rows.withColumn("reviewed", squish("reviewed")).select(
        "state",
        "title_key",
        is_ban("decision").alias("is_banned"),
        parse_date("reviewed").alias("review_day"),
        *ROW_KEY,
        "received_at",
    )


def latest_rulings(all_rulings: DataFrame) -> DataFrame:
    """Return the latest ``rulings`` row per state and publication, by review date and then by arrival time."""
    return newest_row(
        all_rulings, ["state", "title_key"], ["review_day", "received_at", *ROW_KEY]
    )


def ban_periods(review_rows: DataFrame) -> DataFrame:
    """Compute the periods from a ban to the next release, per state and publication.

    A ban takes precedence over a release on the same day. Rulings are aggregated by day first, so
    each window partition holds at most one row per calendar day.
    """
    dated = with_computed_columns(
        rulings(review_rows), {"day": F.col("review_day")}
    ).where(F.isnotnull("day"))
    daily = dated.groupBy("state", "title_key", "day").agg(
        F.bool_or("is_banned").alias("is_banned")
    )
    window = Window.partitionBy("state", "title_key").orderBy(F.desc("day"))
    next_release = F.min(F.when(~F.col("is_banned"), F.col("day")))
    return (
        daily.withColumn(
            "end_day",
            next_release.over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .where("is_banned")
        .groupBy("state", "title_key", "end_day")
        .agg(F.min("day").alias("start_day"), F.count("*").alias("n_ban_days"))
        .select("state", "title_key", "start_day", "end_day", "n_ban_days")
    )


def conflicting_decisions(review_rows: DataFrame) -> DataFrame:
    """Find publications that were both banned and released, with ruling and state counts for each outcome."""
    per_state = (
        rulings(review_rows)
        .select(*ROW_KEY, "title_key", "state", "is_banned")
        .distinct()
        .groupBy("title_key", "state")
        .agg(
            F.count_if("is_banned").alias("bans"),
            F.count_if(~F.col("is_banned")).alias("releases"),
        )
    )
    has_bans = F.col("bans") > 0
    has_releases = F.col("releases") > 0
    per_title = per_state.groupBy("title_key").agg(
        F.sum("bans").alias("n_bans"),
        F.sum("releases").alias("n_releases"),
        F.count_if(~has_releases).alias("n_states_ban_only"),
        F.count_if(~has_bans).alias("n_states_release_only"),
        F.count_if(has_bans & has_releases).alias("n_states_both"),
    )
    return per_title.where("n_bans > 0 and n_releases > 0")


def reconcile_lists(listed_records: DataFrame, review_rows: DataFrame) -> DataFrame:
    """Reconcile ban lists with the latest rulings, returning a ``finding`` per state and listed or banned title.

    Only states that have both a list and a ruling are included.
    """
    join_keys = ["state", "title_key"]
    listed_counts = (
        with_title_key(listed_records)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("n_records"))
    )
    joined = materialize(
        listed_counts.join(latest_rulings(rulings(review_rows)), join_keys, "full")
    )
    state_counts = joined.groupBy("state").agg(
        F.least(F.count("n_records"), F.count("is_banned")).alias("n_fewer")
    )
    finding = (
        F.when(F.isnull("n_records"), "banned_but_unlisted")
        .when(F.isnull("is_banned"), "no_ruling")
        .when(F.col("is_banned"), "confirmed")
        .otherwise("released_but_listed")
    )
    listed_or_banned = joined.where("n_records > 0 or is_banned")
    return lookup_join(
        listed_or_banned, state_counts.where("n_fewer > 0"), ["state"], "left_semi"
    ).select(
        *join_keys,
        finding.alias("finding"),
        F.zeroifnull("n_records").alias("n_records"),
        "review_day",
        F.col("doc_id").alias("review_doc_id"),
        F.col("row_no").alias("review_row_no"),
    )
