"""Batch and streaming readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.schemas import TABLE_SCHEMAS

# With the default maxFileAge, Spark would skip files more than a week older than the newest it has seen.
INBOX_OPTIONS = {
    "recursiveFileLookup": True,
    "maxBytesPerTrigger": 64 << 30,
    "maxFileAge": "36500d",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, inbox: str, name: str) -> DataFrame:
    """Stream new Parquet files at any depth under ``inbox``, using the schema of table ``name``."""
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**INBOX_OPTIONS)
        .parquet(inbox)
    )
