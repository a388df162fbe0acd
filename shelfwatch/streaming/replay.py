"""Replay an existing table through a streaming job to backfill the job's tables.

Rows are written unchanged to the job's inbox in several batches (deliveries), and the job restarts from
its checkpoint for each one. Rows are assigned to deliveries regardless of event time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.sources.folders import HadoopFolder
from shelfwatch.sources.raw_files import write_raw_files
from shelfwatch.streaming.job import StreamingJob

NUM_DELIVERIES = 3


def split_by_hash(
    df: DataFrame, keys: Sequence[str], n_splits: int = NUM_DELIVERIES
) -> Iterator[DataFrame]:
    """Split a DataFrame by a hash of ``keys``. Every row is in exactly one split."""
    for split_index in range(n_splits):
        yield df.where(F.pmod(F.xxhash64(*keys), F.lit(n_splits)) == split_index)


def replay_table(
    job: StreamingJob, df: DataFrame, n_deliveries: int = NUM_DELIVERIES
) -> None:
    """Replay all rows as Parquet files. They are written once, to a staging folder that is hidden from the job."""
    inbox = HadoopFolder(job.spark, job.inbox)
    run_id = uuid.uuid4().hex
    deliveries_df = df.withColumn("delivery", F.floor(F.rand(0) * n_deliveries))
    deliveries_df.write.partitionBy("delivery").parquet(f"{inbox.path}/_{run_id}")
    for name in inbox.names(f"_{run_id}"):
        if name.startswith("delivery="):
            inbox.move(f"_{run_id}/{name}", name.replace("=", f"-{run_id}-"))
            job.catch_up()


def replay_files(
    job: StreamingJob, source_files_df: DataFrame, n_deliveries: int = NUM_DELIVERIES
) -> None:
    """Replay each ``(doc_id, state, file_name, content)`` row as a separate file."""
    for files_df in split_by_hash(source_files_df, ["doc_id"], n_deliveries):
        write_raw_files(files_df, job.inbox)
        job.catch_up()
