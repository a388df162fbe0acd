"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.session import overriding
from shelfwatch.sources.folders import HadoopFolder

CLEANUP_INTERVAL_SECONDS = 3600


class StreamingJob(ABC):
    """Watches an ``inbox`` folder and keeps tables under ``path`` up to date.

    The Spark checkpoint, also under ``path``, records which files belong to each micro-batch. Writes are
    tagged with the batch label, so a batch replayed after a restart is not written twice. No job sets a
    watermark, because lists can arrive months late and must not be dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, inbox: str, path: str):
        self.spark = spark
        self.inbox = inbox
        self.path = path

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Apply one micro-batch to the stored tables. Must be idempotent."""

    def settings(self) -> dict[str, str]:
        """Return the Spark SQL config overrides to start the query with."""
        return {}

    def sweep(self) -> None:
        """Run maintenance that scales with the whole inbox and is too expensive to do per micro-batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or else process available files and stop."""
        HadoopFolder(self.spark, self.inbox).create()
        writer = self.source().writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        writer = writer.foreachBatch(
            lambda batch_df, batch_id: self.store(batch_df, f"batch{batch_id}")
        )
        with overriding(self.spark, self.settings()):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()

    def run(self, every: str | None = None) -> None:
        """Start the job and await termination, calling ``sweep`` every hour and once at the end."""
        # The file source keeps reading the session config rather than the query's copy of it.
        with overriding(self.spark, self.settings()):
            query, terminated = self.start(every), False
            while not terminated:
                terminated = query.awaitTermination(CLEANUP_INTERVAL_SECONDS)
                self.sweep()

    def catch_up(self) -> None:
        """Process everything that has arrived since the last run, then return."""
        self.run()
