"""Validate and publish volunteer-submitted records, and union them into a table for browsing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.jobs.cleaning import QUARANTINE, CleaningRun
from shelfwatch.jobs.corrections import apply_corrections
from shelfwatch.jobs.current_lists import current_records
from shelfwatch.operators.records import (
    document_order,
    has_usable_title,
    normalize_whitespace,
    union_records,
    validate_records,
)
from shelfwatch.operators.skew import lookup_join
from shelfwatch.operators.tabular import clean_review_rows
from shelfwatch.schemas import RECORD_COLUMNS
from shelfwatch.scratch import materialize
from shelfwatch.sources.folders import (
    HadoopFolder,
    publish_table,
    publish_table_by_state,
)
from shelfwatch.sources.state_csv import write_records_csv


def separate_valid_records(
    records: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each record to the ``accepted`` or ``quarantine`` table in a single pass, and return both tables."""
    validated = validate_records(records)
    folder = HadoopFolder(records.sparkSession, output_dir)
    tables = ("accepted", "quarantine")
    with folder.publishing() as staging:
        routed = validated.withColumn(
            "table", F.when(F.col("is_valid"), tables[0]).otherwise(tables[1])
        )
        routed.write.mode("append").partitionBy("table").parquet(
            f"{folder.path}/{staging}"
        )
        for name in tables:
            folder.create(f"{staging}/table={name}")
            folder.move(f"{staging}/table={name}", f"{staging}/{name}")
    accepted, quarantined = (
        records.sparkSession.read.schema(validated.schema).parquet(f"{folder.path}/{n}")
        for n in tables
    )
    return accepted, quarantined


def publish_browsing_table(
    records: DataFrame,
    review_rows: DataFrame,
    deliveries: DataFrame,
    systems: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Union submitted lists and cleaned review logs, add provenance, and publish ``records`` partitioned by state."""
    combined = union_records(
        records.withColumn("origin", F.lit("submitted")),
        clean_review_rows(review_rows).withColumn("origin", F.lit("review_log")),
    )
    combined = lookup_join(
        combined, deliveries.select("doc_id", "file_name"), ["doc_id"]
    )
    combined = lookup_join(combined, systems.select("state", "state_name"), ["state"])
    provenance_columns = (
        "origin",
        "record_id",
        "doc_id",
        "line_no",
        "row_no",
        "state",
        "state_name",
        "file_name",
    )
    return publish_table_by_state(
        combined.select(*provenance_columns, *RECORD_COLUMNS), output_dir, "records"
    )


def publishing_outcomes(
    submitted: DataFrame, corrections: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Apply corrections and label each record with its ``outcome`` (see ``publish_current_bans``)."""
    source_locations = submitted.select("record_id", "doc_id", "line_no")
    corrected = (
        apply_corrections(submitted, corrections)
        .drop("outcome", "changed_at")
        .join(source_locations, "record_id", "left")
    )
    records = materialize(
        validate_records(normalize_whitespace(corrected, ["title", "author"]))
    )

    current_docs = current_records(
        source_locations.select("doc_id").distinct(), deliveries
    ).selectExpr("doc_id", "true as is_current")
    # Use a struct as a null-safe join key: null fields within a struct compare equal.
    records = records.withColumn(
        "upload", F.struct("doc_id", "line_no", "state", *RECORD_COLUMNS)
    )
    first_ids = (
        records.where(F.isnotnull("line_no"))
        .groupBy("upload")
        .agg(F.min("record_id").alias("first_id"))
    )
    outcome = (
        F.when(F.isnotnull("doc_id") & F.isnull("is_current"), "superseded")
        .when(~F.col("is_valid") | ~has_usable_title(), "invalid")
        .when(F.col("first_id") < F.col("record_id"), "resent")
        .otherwise("published")
    )
    enriched = lookup_join(
        lookup_join(records, current_docs, ["doc_id"]), first_ids, ["upload"]
    )
    return enriched.select(
        "record_id",
        "doc_id",
        "line_no",
        "state",
        *RECORD_COLUMNS,
        outcome.alias("outcome"),
    )


def publish_current_bans(
    submitted: DataFrame,
    corrections: DataFrame,
    deliveries: DataFrame,
    output_dir: str,
    single_file: bool = False,
) -> CleaningRun:
    """Overwrite the per-state CSVs with the corrected records from the latest version of each list.

    Every non-deleted record is returned with its ``outcome``: ``superseded`` (a newer version exists),
    ``invalid`` (quarantined), ``resent`` (a duplicate for the same document and line), or ``published``.
    """
    records = materialize(publishing_outcomes(submitted, corrections, deliveries))
    published = records.where("outcome = 'published'")
    n_written = write_records_csv(
        published, output_dir, document_order(published), single_file
    )
    return CleaningRun(
        records,
        n_written,
        publish_table(records.where("outcome = 'invalid'"), output_dir, QUARANTINE),
    )
