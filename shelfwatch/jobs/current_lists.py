"""Current bans: the records from the latest version of each list."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.skew import lookup_join
from shelfwatch.operators.versions import newest_row, newest_rows
from shelfwatch.schemas import RECORD_COLUMNS, RECORD_SCHEMA
from shelfwatch.sources.stored_table import KeyedTable

_EDITION_ORDER = ("received_at", "doc_id")
_SCHEMA = (
    "list_key string, received_at timestamp, load_no int, "
    f"record_id bigint, list_id bigint, doc_id bigint, state string, {RECORD_SCHEMA}"
)


def current_records(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the records from the latest version of each list, with its ``list_id`` and ``received_at``."""
    delivery_metadata = deliveries.select("doc_id", "list_id", "received_at")
    list_key = F.coalesce(
        F.concat(F.lit("list "), "list_id"), F.concat(F.lit("document "), "doc_id")
    )
    versions = (
        records.select("doc_id")
        .distinct()
        .join(delivery_metadata, "doc_id", "left")
        .withColumn("list_key", list_key)
    )
    return lookup_join(
        records, newest_row(versions, ["list_key"], _EDITION_ORDER), ["doc_id"], "inner"
    )


class CurrentLists:
    """A persisted table in which a newer version of a list replaces all of that list's rows.

    A document with no ``list_id``, or missing from the delivery log, is treated as its own list.
    """

    def __init__(self, spark: SparkSession, path: str):
        keep_latest = partial(
            newest_rows, keys=["list_key"], version=[*_EDITION_ORDER, "load_no"]
        )
        self._table = KeyedTable(spark, path, _SCHEMA, ["list_key"], keep_latest)

    def load(self, records: DataFrame, deliveries: DataFrame) -> None:
        """Upsert complete list versions, in any order. Loading an older or duplicate version has no effect."""
        latest_records = current_records(records, deliveries)
        self._table.add(
            latest_records.withColumn("load_no", F.lit(self._table.version()))
        )

    def records(self) -> DataFrame:
        """Return the records from the current version of every list."""
        return self._table.read().select(
            "record_id", "list_id", "doc_id", "state", *RECORD_COLUMNS
        )
