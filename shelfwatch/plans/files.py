"""Queries on the delivered files in ``source_files``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.analysis import intake
from shelfwatch.jobs.cleaning import publish_quarantine
from shelfwatch.operators.records import union_records
from shelfwatch.plans.inputs import stage_raw_files
from shelfwatch.scratch import materialize, scratch_folder
from shelfwatch.sources import documents, tabular
from shelfwatch.sources.listing import list_files
from shelfwatch.sources.raw_files import filter_readable
from shelfwatch.sources.tables import read_table, read_tables
from shelfwatch.sources.tasks.pdf import plain_pdf_pages

log = logging.getLogger(__name__)


def _quarantine_unreadable_files(scanned: DataFrame, raw_dir: str) -> DataFrame:
    """Write the unreadable files to a quarantine table, and return the rest."""
    scanned, output_dir = materialize(scanned), scratch_folder(
        scanned.sparkSession, "scan"
    )
    publish_quarantine(scanned, raw_dir, output_dir)
    log.info("Unreadable files are listed in %s/quarantine", output_dir)
    return filter_readable(scanned)


def scan_text_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pages from the text documents, preserving indentation."""
    raw_dir = stage_raw_files(spark, data_dir, "txt")
    scanned = documents.scan_documents(spark, raw_dir)
    return _quarantine_unreadable_files(scanned, raw_dir).select(
        "doc_id", "page_no", "state", "text"
    )


SCAN_TEXT_DOCUMENTS_SQL = r"""
SELECT doc_id, generate_subscripts(parts, 1)::INT AS page_no, state, unnest(parts) AS text
FROM (
    SELECT doc_id, state, string_split(regexp_replace(try(decode(content)), '^\x{FEFF}', ''), chr(12)) AS parts
    FROM source_files WHERE file_name ILIKE '%.txt' AND octet_length(content) > 0
)"""


def scan_pdf_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pages from the PDFs, quarantining files that cannot be decoded."""
    raw_dir = stage_raw_files(spark, data_dir, "pdf")
    scanned = documents.scan_documents(spark, raw_dir, "pdf", plain_pdf_pages)
    return _quarantine_unreadable_files(scanned, raw_dir).select(
        "doc_id", "page_no", "state", "text"
    )


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract pages from all text and PDF bulleted lists. An unreadable file yields one row with ``problem`` set."""
    files = list_files(spark, stage_raw_files(spark, data_dir, "txt", "pdf"))
    page_dfs = (
        documents.extract_pages(files.where(F.col("format") == ext), ext)
        for ext in ("txt", "pdf")
    )
    return union_records(*page_dfs).select(
        "doc_id", "state", "format", "page_no", "text", "problem"
    )


def scan_tabular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per cell of the CSV, XML and Excel lists with its source header, before column mapping."""
    raw_dir = stage_raw_files(spark, data_dir, *tabular.ROW_READERS)
    rows = tabular.scan_tabular(spark, raw_dir, *tabular.ROW_READERS)
    cells = _quarantine_unreadable_files(rows, raw_dir).select(
        "*", F.posexplode("headers").alias("index", "header")
    )
    location_columns = (
        "doc_id",
        "state",
        "format",
        "row_no",
        (F.col("index") + 1).alias("column_no"),
    )
    return cells.select(
        *location_columns, "header", F.get("cells", F.col("index")).alias("cell")
    )


def triage_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's format and size, and whether it is usable, unreadable or a duplicate."""
    return intake.triage_files(read_table(spark, data_dir, "source_files"))


TRIAGE_SOURCE_FILES_SQL = r"""
WITH files AS (
    SELECT *, coalesce(nullif(regexp_extract(lower(file_name), '\.(txt|csv|xml|xls|pdf)$', 1), ''), 'other') AS format,
        coalesce(octet_length(content), 0) AS n_bytes,
        if(n_bytes > 0, min(doc_id) OVER (PARTITION BY state, content), NULL) AS first_doc_id
    FROM source_files
)
SELECT doc_id, state, format, n_bytes, first_doc_id,
    CASE WHEN n_bytes = 0 THEN 'empty' WHEN format = 'other' THEN 'unsupported'
         WHEN format <> 'pdf' AND try(decode(content)) IS NULL THEN 'bad_encoding'
         WHEN first_doc_id <> doc_id THEN 'resent' ELSE 'ready' END AS status
FROM files"""


def unmapped_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV headers that have no column mapping."""
    return intake.unmapped_csv_headers(
        *read_tables(spark, data_dir, "source_files", "column_mappings")
    )
