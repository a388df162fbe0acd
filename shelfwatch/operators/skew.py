"""Joins, row numbering and running totals that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName
from shelfwatch.scratch import materialize

# monotonically_increasing_id() stores the row position in these low bits and the partition ID in the upper bits.
_POSITION_BITS = 33
# Maximum number of hash buckets that ``prefilter_by_key_hash`` broadcasts, regardless of input size.
KEY_SLOTS = 1 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``lookup`` with few rows per key.

    Spark broadcasts the lookup if its measured size is small, and otherwise splits skewed partitions
    of ``rows``. Splitting requires both sides to come directly from a shuffle, which is not the case for
    a lookup just grouped by the join keys. Adding the key hash to the join keys forces that shuffle.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    return (
        rows.select("*", key_hash)
        .join(lookup.select("*", key_hash), ["_key_hash", *keys], how)
        .drop("_key_hash")
    )


def prefilter_by_key_hash(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all ``rows`` whose keys are in ``lookup``, plus some false positives, without shuffling ``rows``.

    Keys are hashed into ``KEY_SLOTS`` buckets, and only the IDs of occupied buckets are broadcast. The
    false positive rate is roughly the fraction of buckets occupied.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(KEY_SLOTS))
    occupied_buckets = lookup.select(bucket.alias("_slot")).distinct()
    return rows.join(
        F.broadcast(occupied_buckets), bucket == F.col("_slot"), "left_semi"
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits across all cores, ahead of expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def repartition_by_size(
    df: DataFrame, keys: Sequence[str], bytes_per_task: int
) -> DataFrame:
    """Repartition by ``keys`` with at least one partition per ``bytes_per_task`` of input, for rows that expand later.

    Sizes come from Spark's file listing, so no rows are read. If the computed count does not exceed the number
    of cores, as with inputs that are not file-based, Spark chooses the partition count.
    """
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    scans = (
        source
        for source in sources
        if source.getClass().getSimpleName() == "FileSourceScanExec"
    )
    num_partitions = ceil(
        sum(scan.selectedPartitions().totalFileSize() for scan in scans)
        / bytes_per_task
    )
    if num_partitions <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # With fewer partitions than spark.sql.shuffle.partitions, a join on the keys would trigger another shuffle.
    return df.repartition(
        max(
            num_partitions,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        *keys,
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the rank limit on the map side, so each task shuffles at most ``n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= n)


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add a 1-based global row number following a total order.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
    sizes, one row per partition, are processed in a single task.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    with_ids = materialize(
        partitioned.withColumn(name, F.monotonically_increasing_id())
    )
    with_ids = with_ids.withColumn("range_no", F.shiftright(name, _POSITION_BITS))
    partition_sizes = with_ids.groupBy("range_no").agg(
        F.count("*").alias("size"), F.min(name).alias("first")
    )
    rows_before = F.sum("size").over(Window.orderBy("range_no")) - F.col("size")
    offsets = partition_sizes.select(
        "range_no", (rows_before - F.col("first") + 1).alias("shift")
    )
    numbered = with_ids.join(F.broadcast(offsets), "range_no").withColumn(
        name, F.col(name) + F.col("shift")
    )
    return numbered.drop("range_no", "shift")


class MergeableAggregate(NamedTuple):
    """An aggregate function paired with a null-safe function that merges two partial results."""

    aggregate: Callable[[str], Column]
    merge: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
)
MINIMUM = MergeableAggregate(F.min, F.least)


def compute_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Replace each column in ``aggregates`` with its running total within ``keys``, including the current row.

    A window over ``keys`` would sort a skewed group in a single task. Instead, rows are range-partitioned
    evenly, and each partition's running totals are merged with the totals of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "range_no"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(agg.aggregate(name).alias(name) for name, agg in aggregates.items())
    )
    preceding_totals = F.struct(
        *(
            agg.aggregate(name).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
    )
    running_totals = {
        name: agg.merge(agg.aggregate(name).over(running_window), F.col("before")[name])
        for name, agg in aggregates.items()
    }
    joined = partitioned.join(
        subtotals.select(*partition_keys, preceding_totals.alias("before")),
        partition_keys,
    )
    return joined.withColumns(running_totals).drop("range_no", "before")
