"""Store submitted records and merge volunteers' corrections into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.records import union_records
from shelfwatch.schemas import RECORD_COLUMNS, RECORD_SCHEMA, TABLE_SCHEMAS
from shelfwatch.sources.stored_table import KeyedTable

UPSERT = "upsert"
DELETE = "delete"

# ``correction_id`` is null for records that have never been corrected.
_VERSION_COLUMNS = (
    "changed_at",
    "correction_id",
    "is_deleted",
    "state",
    *RECORD_COLUMNS,
)
_SCHEMA = (
    "record_id bigint, was_submitted boolean, changed_at timestamp, correction_id bigint, is_deleted boolean, "
    f"state string, {RECORD_SCHEMA}"
)


def _version_sort_key(version: Column) -> Column:
    """Build a sort key that ranks corrections above submissions, then by latest timestamp, then by highest ID."""
    correction_id = version["correction_id"]
    return F.struct(
        F.isnotnull(correction_id),
        version["changed_at"].alias("time"),
        correction_id.alias("id"),
    )


def _latest_versions(versions: DataFrame) -> DataFrame:
    version = F.struct(*_VERSION_COLUMNS)
    latest = versions.groupBy("record_id").agg(
        F.bool_or("was_submitted").alias("was_submitted"),
        F.max_by(version, _version_sort_key(version)).alias("winner"),
    )
    return latest.select("record_id", "was_submitted", "winner.*")


def _merge_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each record's latest version across both inputs. Scans the snapshot once in full and once for IDs only."""
    latest_changes = _latest_versions(changes)
    version = F.struct("was_submitted", *_VERSION_COLUMNS)
    old, new = F.col("old"), F.col("new")
    joined = snapshot.select("record_id", version.alias("old")).join(
        latest_changes.select("record_id", version.alias("new")), "record_id", "left"
    )
    latest = F.when(
        F.isnotnull(new) & (_version_sort_key(new) >= _version_sort_key(old)), new
    ).otherwise(old)
    latest = latest.withField(
        "was_submitted", F.greatest(old["was_submitted"], new["was_submitted"])
    )
    matched_ids = snapshot.select("record_id").join(changes, "record_id", "left_semi")
    updated = joined.select("record_id", F.inline(F.array(latest)))
    return updated.unionByName(
        latest_changes.join(matched_ids, "record_id", "left_anti")
    )


def _submitted_versions(submitted: DataFrame) -> DataFrame:
    metadata_columns = {
        "was_submitted": F.lit(True),
        "correction_id": F.lit(None),
        "is_deleted": F.lit(False),
    }
    return submitted.withColumnRenamed("submitted_at", "changed_at").withColumns(
        metadata_columns
    )


def _corrected_versions(corrections: DataFrame) -> DataFrame:
    metadata_columns = {
        "was_submitted": F.lit(False),
        "is_deleted": F.col("change_kind") == DELETE,
    }
    changes = corrections.where(F.col("change_kind").isin(UPSERT, DELETE))
    return changes.withColumnRenamed("corrected_at", "changed_at").withColumns(
        metadata_columns
    )


def _active_records(latest_versions: DataFrame) -> DataFrame:
    outcome = F.when(F.isnull("correction_id"), "unchanged").when(
        F.col("was_submitted"), "updated"
    )
    return latest_versions.where("not is_deleted").select(
        "record_id",
        "state",
        *RECORD_COLUMNS,
        outcome.otherwise("inserted").alias("outcome"),
        "changed_at",
    )


def apply_corrections(submitted: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to submitted records as a new ``RecordStore`` would, without persisting anything."""
    return _active_records(
        _latest_versions(
            union_records(
                _submitted_versions(submitted), _corrected_versions(corrections)
            )
        )
    )


class RecordStore:
    """Submitted records with their corrections applied.

    Deleted records are kept as tombstones with their deletion timestamp. This makes merges idempotent
    and independent of how corrections are ordered or batched.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._records = KeyedTable(
            spark, f"{path}/records", _SCHEMA, ["record_id"], _latest_versions
        )
        self._set_aside = KeyedTable(
            spark,
            f"{path}/set_aside",
            TABLE_SCHEMAS["record_corrections"],
            ["correction_id"],
            lambda df: df.distinct(),
        )

    def load(self, submitted: DataFrame) -> None:
        """Store submitted records. Expects one row per ``record_id``."""
        self._records.add(_submitted_versions(submitted))

    def merge(self, corrections: DataFrame) -> None:
        """Apply upserts and deletes, and route other change kinds to the ``set_aside`` table."""
        self._set_aside.upsert(
            corrections.where(~F.col("change_kind").isin(UPSERT, DELETE))
        )
        self._records.upsert(_corrected_versions(corrections))

    def records(self) -> DataFrame:
        """Return the current records, each with its ``outcome`` and last-modified timestamp."""
        snapshot, changes = self._records.layers()
        return _active_records(
            snapshot if changes is None else _merge_changes(snapshot, changes)
        )

    def set_aside(self) -> DataFrame:
        """Return comments and other corrections that do not modify a record."""
        return self._set_aside.read()
