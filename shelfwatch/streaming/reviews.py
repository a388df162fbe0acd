"""Streaming jobs that process review log rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.analysis.reviews import latest_rulings, rulings
from shelfwatch.operators.records import union_records, validate_records
from shelfwatch.operators.tabular import ROW_KEY, clean_review_rows
from shelfwatch.schemas import RECORD_SCHEMA
from shelfwatch.scratch import materialize
from shelfwatch.sources.stored_table import DOCUMENT_BUCKETS, DocumentTable, KeyedTable
from shelfwatch.sources.tables import stream_table
from shelfwatch.streaming.job import StreamingJob

_BANS_SCHEMA = f"doc_id bigint, row_no int, state string, {RECORD_SCHEMA}"
_RULINGS_SCHEMA = (
    "state string, title_key string, is_banned boolean, review_day date, "
    "doc_id bigint, row_no int, received_at timestamp"
)


class ReviewCleaner(StreamingJob):
    """Cleans and validates review rows, and appends each ban once to ``accepted`` or ``quarantine``.

    A row can be redelivered at any time, so stateful deduplication would need unbounded state.
    Each micro-batch is instead deduplicated against the keys already in the output tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        path: str,
        n_buckets: int = DOCUMENT_BUCKETS,
    ):
        super().__init__(spark, inbox, path)
        self._accepted = DocumentTable(
            spark, f"{path}/accepted", _BANS_SCHEMA, n_buckets
        )
        self._quarantine = DocumentTable(
            spark, f"{path}/quarantine", _BANS_SCHEMA, n_buckets
        )

    def source(self) -> DataFrame:
        return stream_table(self.spark, self.inbox, "review_rows")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        existing_keys_df = (
            self._accepted.read_around(batch_df)
            .union(self._quarantine.read_around(batch_df))
            .select(*ROW_KEY)
        )
        new_bans_df = materialize(
            validate_records(
                clean_review_rows(batch_df).join(
                    existing_keys_df, list(ROW_KEY), "left_anti"
                )
            )
        )
        self._accepted.add(new_bans_df.where("is_valid"), batch_label)
        self._quarantine.add(new_bans_df.where("not is_valid"), batch_label)

    def bans(self) -> DataFrame:
        """Return the union of both output tables, with each row tagged by its ``destination``."""
        return union_records(
            self._accepted.read().withColumn("destination", F.lit("accepted")),
            self._quarantine.read().withColumn("destination", F.lit("quarantine")),
        )


class CurrentRulings(StreamingJob):
    """Maintains each state's latest ruling on each publication, by review day and then by arrival time."""

    def __init__(self, spark: SparkSession, inbox: str, path: str):
        super().__init__(spark, inbox, path)
        self._rulings = KeyedTable(
            spark,
            f"{path}/rulings",
            _RULINGS_SCHEMA,
            ["state", "title_key"],
            latest_rulings,
        )

    def source(self) -> DataFrame:
        return rulings(stream_table(self.spark, self.inbox, "review_rows"))

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self._rulings.upsert(batch_df, batch_label)

    def rulings(self) -> DataFrame:
        """Return the latest ruling for each state and title key."""
        return self._rulings.read().drop("received_at")
