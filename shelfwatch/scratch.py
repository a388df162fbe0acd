"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Every executor can read that folder, so losing one of them loses no work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shelfwatch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    return f"{_get_checkpoint_dir(spark)}/shelfwatch/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage with a reliable checkpoint."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_and_measure(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize the DataFrame and return it with aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(
        df.observe(
            observation,
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return checkpointed_df, observation.get


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    checkpointed_df, metrics = materialize_and_measure(df, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame as Parquet and read it back.

    Unlike a checkpoint, a Parquet table gives Spark size statistics for join planning. A small
    lookup table can then be broadcast before the other side of the join is shuffled.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
