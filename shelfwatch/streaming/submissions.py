"""Streaming jobs that process records submitted by volunteers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.analysis.flags import flag_alerts
from shelfwatch.functions.dates import to_utc_date
from shelfwatch.operators.records import schema_checks
from shelfwatch.operators.versions import newest_row
from shelfwatch.sources.stored_table import KeyedTable
from shelfwatch.sources.tables import stream_table
from shelfwatch.streaming.job import StreamingJob

_INTAKE_KEY = ("state", "intake_day")
_INTAKE_SCHEMA = (
    "state string, intake_day date, n_records bigint, n_missing_title bigint, n_malformed_date bigint, "
    "last_submitted_at timestamp"
)
_ALERT_KEY = ("flag_id", "state")
_ALERTS_SCHEMA = "flag_id bigint, state string, record_id bigint, submitted_at timestamp, n_records bigint"


class DailyIntake(StreamingJob):
    """Counts records and validation failures per state and UTC day.

    This is a streaming aggregation. Its state store holds one row per state and day, regardless of input volume.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, inbox: str, path: str):
        super().__init__(spark, inbox, path)
        keep_highest_count = partial(
            newest_row, keys=_INTAKE_KEY, version=["n_records"]
        )
        self._counts = KeyedTable(
            spark, f"{path}/counts", _INTAKE_SCHEMA, _INTAKE_KEY, keep_highest_count
        )

    def settings(self) -> dict[str, str]:
        # Each state store partition writes files on every micro-batch, and state this small needs few partitions.
        return {"spark.sql.shuffle.partitions": "4"}

    def source(self) -> DataFrame:
        records_df = stream_table(self.spark, self.inbox, "submitted_records")
        return records_df.groupBy(
            "state", to_utc_date("submitted_at").alias("intake_day")
        ).agg(
            F.count("*").alias("n_records"),
            *(
                F.count_if(failed).alias(f"n_{name}")
                for name, failed in schema_checks().items()
            ),
            F.max("submitted_at").alias("last_submitted_at"),
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        # Omit the label: a replayed batch must run for Spark to commit its state, and it yields the same totals.
        self._counts.add(batch_df)

    def counts(self) -> DataFrame:
        """Return one row of counts for each state and day that has records."""
        return self._counts.read()


def _merge_alerts(alerts: DataFrame) -> DataFrame:
    merged_df = alerts.groupBy(*_ALERT_KEY).agg(
        F.min(F.struct("submitted_at", "record_id")).alias("first"),
        F.sum("n_records").alias("n_records"),
    )
    return merged_df.select(
        *_ALERT_KEY, "first.record_id", "first.submitted_at", "n_records"
    )


class FlagAlerts(StreamingJob):
    """Maintains one alert per flag and state in which the title has been submitted since it was flagged."""

    def __init__(self, spark: SparkSession, inbox: str, path: str, flags_df: DataFrame):
        super().__init__(spark, inbox, path)
        self._flags = flags_df
        self._alerts = KeyedTable(
            spark, f"{path}/alerts", _ALERTS_SCHEMA, _ALERT_KEY, _merge_alerts
        )

    def source(self) -> DataFrame:
        records_df = stream_table(self.spark, self.inbox, "submitted_records")
        return records_df.select("record_id", "state", "title", "submitted_at")

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        self._alerts.add(flag_alerts(self._flags, batch_df), batch_label)

    def alerts(self) -> DataFrame:
        """Return each alert with its earliest record and the number of matching records."""
        return self._alerts.read()
