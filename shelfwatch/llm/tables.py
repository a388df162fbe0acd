"""Corpus table readers, with deterministic sampling and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.skew import top_n_per_group
from shelfwatch.sources.folders import HadoopFolder

# Spark's minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small for the scan to use all cores."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        HadoopFolder(spark, f"{data_dir}/documents.parquet").size()
        < parallelism * _MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism) if is_small else docs


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the smallest ``key`` hashes, independent of partitioning.

    Rows are counted first so that a pre-filter can emit about twice the limit in total, rather than per task.
    """
    normalised_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) / 2.0**53
    )
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.where(normalised_hash < fraction)
        .orderBy(normalised_hash, *df.columns)
        .limit(limit)
    )


def deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Deterministically keep one row per key, returning the key as ``document`` and all columns as ``row``."""
    keyed = docs.select(F.struct("*").alias("row"), key.alias("document"))
    return top_n_per_group(
        keyed, ["document"], [F.col("row").dropFields("text").cast("string")], 1
    ).drop("place")
