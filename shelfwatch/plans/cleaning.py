"""Queries that run the cleaning jobs end to end, from input tables to per-state CSVs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.styles import StateStyles
from shelfwatch.jobs import cleaning
from shelfwatch.jobs.backlog import Backlog
from shelfwatch.operators import review_dates, tabular
from shelfwatch.plans.inputs import stage_raw_files
from shelfwatch.plans.sql_fragments import (
    RECORD_COLUMNS_SQL,
    IS_BAN,
    MONTH,
    parse_date,
    build_outline_ctes,
    squish,
)
from shelfwatch.schemas import RECORD_COLUMNS
from shelfwatch.scratch import materialize, scratch_folder
from shelfwatch.sources.folders import publish_table
from shelfwatch.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# Outline style for states starting with a-m. Keys are ``STYLE_SCHEMA`` column names.
WIDE_STYLE = {
    "bullets": "•|*",
    "max_indent": 8,
    "sub_bullets": "o|-",
    "first_year": 1900,
    "year_prefixes": "FY ",
    "series_words": "series|archive",
}


def clean_outline_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from bulleted list pages; ``written`` flags the records written to the CSVs."""
    pages, deliveries, keywords = read_tables(
        spark, data_dir, "list_pages", "deliveries", "periodical_keywords"
    )
    run = cleaning.clean_pages(
        pages, deliveries, scratch_folder(spark, "cleaned"), keywords
    )
    return run.records.select("doc_id", "line_no", "state", *RECORD_COLUMNS, "written")


def clean_lists_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all bulleted lists in one run, accepting extra markers and headings for states starting with a-m."""
    pages, deliveries, keywords = read_tables(
        spark, data_dir, "list_pages", "deliveries", "periodical_keywords"
    )
    states = deliveries.select("state").where(F.col("state").rlike(r"\A[a-m]"))
    style = StateStyles.from_table(
        states.withColumns({name: F.lit(value) for name, value in WIDE_STYLE.items()})
    )
    output_dir = scratch_folder(spark, "cleaned")
    extra_columns = ("text", "series_line")
    run = cleaning.clean_pages(
        pages, deliveries, output_dir, keywords, style=style, keep=extra_columns
    )
    records = run.records.select(
        "doc_id", "line_no", "state", *extra_columns, *RECORD_COLUMNS, "written"
    )
    return records.withColumnRenamed("text", "entry_text")


_IS_WIDE = (
    "doc_id IN (SELECT doc_id FROM deliveries WHERE regexp_matches(state, '^[a-m]'))"
)
_WIDE_SIGNS = ("•*", 8, "o-", r"(FY )?(19|20)\d\d", "(series|archive)")
# SQL equivalent of ``clean_lists_by_style``, stopping before entries are split into title and author.
STYLED_ENTRIES_SQL = f"""
SELECT doc_id, line_no, coalesce(state, 'unknown') AS state, text AS entry_text, series_line, ban_year AS date
FROM (
    (WITH {build_outline_ctes(f"list_pages WHERE {_IS_WIDE}", *_WIDE_SIGNS)} FROM entries) UNION ALL
    (WITH {build_outline_ctes(f"list_pages WHERE NOT {_IS_WIDE}")} FROM entries)
) LEFT JOIN deliveries USING (doc_id)"""


def _clean_documents(
    spark: SparkSession, data_dir: str, ending: str
) -> cleaning.CleaningRun:
    raw_dir = stage_raw_files(spark, data_dir, ending)
    keywords = read_table(spark, data_dir, "periodical_keywords")
    return cleaning.clean_documents(
        spark, raw_dir, scratch_folder(spark, "cleaned"), keywords, ending
    )


def clean_outline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bulleted lists in text files and return a per-file report."""
    return _clean_documents(spark, data_dir, "txt").report


def clean_pdf_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bulleted lists in PDF files and return the written records."""
    records = _clean_documents(spark, data_dir, "pdf").records
    return records.where("written").select(
        "doc_id", "line_no", "state", *RECORD_COLUMNS
    )


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform every review row to the five-column record schema, regardless of its decision."""
    conformed = tabular.conform_columns(
        read_table(spark, data_dir, "review_rows"), tabular.REVIEW_LOG_COLUMNS
    )
    return conformed.select("doc_id", "row_no", "state", *RECORD_COLUMNS, "decision")


CONFORM_COLUMNS_SQL = f"""
SELECT doc_id, row_no, state, nullif({squish("publication")}, '') AS title, nullif({squish("writer")}, '') AS author,
    coalesce(({parse_date("tidy_date")})::VARCHAR, tidy_date) AS date, nullif({squish("media")}, '') AS publication_type,
    nullif({squish("reason")}, '') AS rejection_reason, decision
FROM (SELECT *, nullif({squish("reviewed")}, '') AS tidy_date FROM review_rows)"""


def clean_tabular_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ban records from the review logs."""
    rows = read_table(spark, data_dir, "review_rows")
    return cleaning.clean_review_logs(rows, scratch_folder(spark, "cleaned")).records


CLEAN_TABULAR_LISTS_SQL = f"""
SELECT DISTINCT doc_id, row_no, state, {RECORD_COLUMNS_SQL} FROM ({CONFORM_COLUMNS_SQL})
WHERE length(title) >= 2 AND {IS_BAN}"""


def _clean_table_files(spark: SparkSession, data_dir: str, ending: str) -> DataFrame:
    raw_dir = stage_raw_files(spark, data_dir, ending)
    mappings = read_table(spark, data_dir, "column_mappings")
    return cleaning.clean_table_files(
        spark, raw_dir, scratch_folder(spark, "cleaned"), ending, mappings
    ).records


def clean_csv_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ban records from the CSV files."""
    return _clean_table_files(spark, data_dir, "csv")


def clean_xml_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ban records from the XML files."""
    return _clean_table_files(spark, data_dir, "xml")


def clean_excel_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ban records from the Excel workbooks."""
    return _clean_table_files(spark, data_dir, "xls")


def clean_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every source into one combined table, and count the records per state and origin."""
    raw_dir = stage_raw_files(spark, data_dir)
    return cleaning.clean_all_sources(
        spark, data_dir, raw_dir, scratch_folder(spark, "cleaned")
    ).report


def resume_outline_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the older half of the backlog, resume with the rest in a second run, and return the ledger."""
    pages, deliveries, keywords = read_tables(
        spark, data_dir, "list_pages", "deliveries", "periodical_keywords"
    )
    path = scratch_folder(spark, "backlog")
    initial_backlog = Backlog(spark, path)
    batches_per_step = max(
        1, (len(initial_backlog.pending(pages, deliveries)) + 1) // 2
    )
    initial_backlog.run(
        pages, deliveries, keywords, batches_per_step=batches_per_step, max_steps=1
    )
    resumed_backlog = Backlog(spark, path)
    resumed_backlog.run(pages, deliveries, keywords, batches_per_step=batches_per_step)
    return resumed_backlog.ledger()


def resolve_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse review dates, inferring day/month order per log and repairing spreadsheet formatting artifacts."""
    resolved = materialize(
        review_dates.resolve_review_dates(read_table(spark, data_dir, "review_rows"))
    )
    output_dir = scratch_folder(spark, "dates")
    publish_table(
        review_dates.select_unreadable_dates(resolved), output_dir, "unreadable"
    )
    log.info("Unreadable dates are listed in %s/unreadable", output_dir)
    return resolved.drop("state", "reviewed")


RESOLVE_REVIEW_DATES_SQL = rf"""
WITH readings AS (
    SELECT doc_id, row_no, coalesce({squish("reviewed")}, '') AS t, string_split_regex(t, '[/.]') AS p,
        CASE WHEN regexp_full_match(t, '\d\d?(/\d\d?/|\.\d\d?\.)\d\d(\d\d)?') THEN lpad(p[3], 4, '20') END AS y,
        try_cast(nullif(y, '0000') || '-' || p[2] || '-' || p[1] AS DATE) AS dmy,
        try_cast(nullif(y, '0000') || '-' || p[1] || '-' || p[2] AS DATE) AS mdy
    FROM (SELECT DISTINCT doc_id, row_no, reviewed FROM review_rows)
), ordered AS (
    SELECT *, count(dmy) FILTER (mdy IS NULL) OVER whole > count(mdy) FILTER (dmy IS NULL) OVER whole AS day_first
    FROM readings WINDOW whole AS (PARTITION BY doc_id)
)
SELECT doc_id, row_no, day_first, CASE
    WHEN y IS NOT NULL THEN if(day_first, dmy, mdy)::VARCHAR
    WHEN regexp_full_match(t, '\d{{4}}-\d\d?-\d\d?( \d\d:\d\d:\d\d)?') AND NOT starts_with(t, '0000')
        THEN try_cast(split_part(t, ' ', 1) AS DATE)::VARCHAR
    WHEN regexp_full_match(t, '\d{{5}}') THEN (DATE '1899-12-30' + try_cast(t AS INT))::VARCHAR
    WHEN regexp_full_match(t, '(?i)\d{{4}}(\.0)?|({MONTH}|Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d{{4}}')
        THEN regexp_extract(t, '\d{{4}}')
    ELSE ({parse_date("t")})::VARCHAR END AS date,
    CASE length(date) WHEN 10 THEN 'day' WHEN 4 THEN 'year' ELSE if(t = '', 'missing', 'unreadable') END AS status
FROM ordered"""
