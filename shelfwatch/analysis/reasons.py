"""Reports on the rejection reasons that states cite."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import sum_if
from shelfwatch.functions.text import ColumnOrName, normalize_text, remove
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize


def split_reasons(text: ColumnOrName) -> Column:
    """Split semicolon-delimited text into distinct normalized reasons, removing notes in parentheses."""
    return F.array_distinct(
        F.array_remove(
            F.split(normalize_text(remove(text, r"\([^();]*\)")), " ?; ?"), ""
        )
    )


def cited_reasons(records: DataFrame) -> DataFrame:
    """Count, per ``state``, the records citing each ``reason`` (``n_records``) and citing it first (``n_first``)."""
    raw_counts = (
        records.where(F.isnotnull("rejection_reason"))
        .groupBy("state", "rejection_reason")
        .count()
    )
    return (
        raw_counts.select(
            "state",
            "count",
            F.posexplode(split_reasons("rejection_reason")).alias("index", "reason"),
        )
        .groupBy("state", "reason")
        .agg(
            F.sum("count").alias("n_records"),
            sum_if(F.col("index") == 0, "count").alias("n_first"),
        )
    )


def rejection_reason_counts(records: DataFrame) -> DataFrame:
    """Count records per state and reason, with their share of the state's records that cite any reason."""
    reasons = materialize(cited_reasons(records))
    state_totals = reasons.groupBy("state").agg(F.sum("n_first").alias("n_citing"))
    share = F.col("n_records") / F.col("n_citing")
    return lookup_join(reasons, state_totals, ["state"]).select(
        "state", "reason", "n_records", share.alias("share")
    )
