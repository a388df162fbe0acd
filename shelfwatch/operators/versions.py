"""Select the latest version among rows that share a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.skew import lookup_join, top_n_per_group


def newest_row(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Deduplicate to the latest row per key, ordering by the ``version`` columns with nulls lowest."""
    return top_n_per_group(
        df, keys, [F.desc_nulls_last(name) for name in version], 1
    ).drop("place")


def newest_rows(
    df: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return all rows with the latest ``version`` for their key, including ties."""
    versioned = df.withColumn("version", F.struct(*version))
    latest_versions = newest_row(df.select(*keys, *version).distinct(), keys, version)
    latest_versions = latest_versions.select(*keys, F.struct(*version).alias("version"))
    return lookup_join(
        versioned, latest_versions, [*keys, "version"], "left_semi"
    ).select(*df.columns)
