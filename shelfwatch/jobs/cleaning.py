"""Cleaning jobs that turn pages, review logs or raw files into one CSV output per state.

Each job writes ``cleaned_<state>`` to its output directory. Jobs that read files also write
rejected input to a ``quarantine`` table. A rerun overwrites the previous output.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.periodicals import DEFAULT_KEYWORDS, PERIODICAL
from shelfwatch.functions.styles import DEFAULT_STYLE, Style
from shelfwatch.operators.keywords import Keywords, prepare_keywords
from shelfwatch.operators.outline import outline_candidates
from shelfwatch.operators.records import union_records
from shelfwatch.operators.table_pages import extract_table_rows
from shelfwatch.operators.tabular import (
    TABLE_RECORD_COLUMNS,
    select_bans_and_errors,
    clean_review_rows,
    clean_table_rows,
)
from shelfwatch.schemas import RECORD_COLUMNS, UNKNOWN
from shelfwatch.scratch import materialize, store
from shelfwatch.sources import raw_files
from shelfwatch.sources.documents import (
    LINES_PER_CHUNK,
    PageDecoder,
    decoded_pages,
    scan_documents,
    text_pages,
)
from shelfwatch.sources.folders import publish_table
from shelfwatch.sources.listing import list_files
from shelfwatch.sources.raw_files import quarantined, filter_readable
from shelfwatch.sources.state_csv import write_records_csv
from shelfwatch.sources.tables import read_tables
from shelfwatch.sources.tabular import ROW_READERS, scan_tabular

QUARANTINE = "quarantine"
# Put columns with repeated values first. After a variable-length title their offset would differ in every row,
# and the shuffle that sorts the records for the CSVs would compress less well.
_SHUFFLE_LAYOUT = (
    "doc_id",
    "state",
    "date",
    "publication_type",
    "rejection_reason",
    "line_no",
    "title",
    "author",
)


@dataclass(frozen=True)
class CleaningRun:
    """The result of a cleaning job: its records, the number written to CSV, and its side outputs."""

    records: DataFrame
    n_written: int
    quarantine: DataFrame | None = None
    report: DataFrame | None = None


def publish_quarantine(scanned: DataFrame, raw_dir: str, output_dir: str) -> DataFrame:
    """Write a scan's rejected files and rows to the quarantine table, using their original file names."""
    return publish_table(
        raw_files.restore_original_names(quarantined(scanned), raw_dir),
        output_dir,
        QUARANTINE,
    )


def _candidate_records_with_state(
    pages: DataFrame,
    documents: DataFrame,
    keywords: Keywords,
    style: Style,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one record per entry with its document's ``state``, or ``unknown`` if missing from ``documents``."""
    state_lookup = documents.select("doc_id", "state")
    return outline_candidates(
        pages, keywords, state_lookup, style=style, keep=keep
    ).fillna({"state": UNKNOWN})


def clean_pages(
    pages: DataFrame,
    deliveries: DataFrame,
    output_dir: str,
    keywords: Keywords = DEFAULT_KEYWORDS,
    single_file: bool = False,
    style: Style = DEFAULT_STYLE,
    keep: Sequence[str] = (),
) -> CleaningRun:
    """Clean the extracted pages of bulleted lists, looking up each document's state in ``deliveries``.

    ``keep`` lists extra entry columns to include in the returned records, such as ``text`` or ``series_line``.
    """
    records = materialize(
        _candidate_records_with_state(pages, deliveries, keywords, style, keep)
    )
    output_records = records.where("written").select(*_SHUFFLE_LAYOUT)
    n_written = write_records_csv(
        output_records, output_dir, ["doc_id", "line_no"], single_file
    )
    return CleaningRun(records, n_written)


def _one_row_per_file(scanned: DataFrame) -> DataFrame:
    return scanned.where("page_no = 1 or page_no is null")


def _file_report(files: DataFrame, records: DataFrame) -> DataFrame:
    totals = records.groupBy("doc_id").agg(
        F.count("*").alias("n_entries"),
        F.count_if(F.col("publication_type") == PERIODICAL).alias("n_periodicals"),
        F.min(F.col("date").cast("int")).cast("string").alias("first_year"),
        F.max(F.col("date").cast("int")).cast("string").alias("last_year"),
        F.count_if("written").alias("n_written"),
    )
    statuses = files.select(
        "doc_id",
        "state",
        F.coalesce("problem", F.lit("cleaned")).alias("status"),
        "n_pages",
    )
    return statuses.join(totals, "doc_id", "left").fillna(
        0, ["n_entries", "n_periodicals", "n_written"]
    )


def clean_documents(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    keywords: Keywords = DEFAULT_KEYWORDS,
    ending: str = "txt",
    decoder: PageDecoder | None = None,
    single_file: bool = False,
    style: Style = DEFAULT_STYLE,
) -> CleaningRun:
    """Clean the bulleted lists (text files or PDFs) in ``raw_dir`` and build a per-file report."""
    # Open each file once. With columnar storage the text is also read only once, as the report and quarantine skip it.
    scanned = store(
        scan_documents(spark, raw_dir, ending, decoder, LINES_PER_CHUNK), "pages"
    )
    files = _one_row_per_file(scanned)
    result = clean_pages(
        filter_readable(scanned), files, output_dir, keywords, single_file, style
    )
    quarantine = publish_quarantine(scanned, raw_dir, output_dir)
    return CleaningRun(
        result.records,
        result.n_written,
        quarantine,
        _file_report(files, result.records),
    )


def clean_review_logs(
    rows: DataFrame, output_dir: str, single_file: bool = False
) -> CleaningRun:
    """Clean review logs that are already loaded into a DataFrame."""
    records = materialize(clean_review_rows(rows))
    return CleaningRun(
        records,
        write_records_csv(records, output_dir, ["doc_id", "row_no"], single_file),
    )


def clean_table_files(
    spark: SparkSession,
    raw_dir: str,
    output_dir: str,
    ending: str,
    mappings: DataFrame,
    single_file: bool = False,
) -> CleaningRun:
    """Clean the ``csv``, ``xml`` or ``xls`` lists in ``raw_dir`` using per-state column mappings."""
    rows = materialize(clean_table_rows(scan_tabular(spark, raw_dir, ending), mappings))
    records = filter_readable(rows).select(*TABLE_RECORD_COLUMNS)
    n_written = write_records_csv(
        records, output_dir, ["doc_id", "row_no"], single_file
    )
    return CleaningRun(
        records, n_written, publish_quarantine(rows, raw_dir, output_dir)
    )


def clean_table_pages(
    pages: DataFrame,
    output_dir: str,
    header_mapping: Mapping[str, str],
    single_file: bool = False,
) -> CleaningRun:
    """Clean lists that were printed as tables, given ``(doc_id, state, page_no, text)`` rows and a header mapping.

    See ``extract_table_rows`` for the expected layout and the quarantine rules.
    """
    rows = materialize(
        select_bans_and_errors(extract_table_rows(pages, header_mapping))
    )
    records = filter_readable(rows).select(*TABLE_RECORD_COLUMNS)
    n_written = write_records_csv(
        records, output_dir, ["doc_id", "row_no"], single_file
    )
    errors = rows.where(F.isnotnull("problem")).select(
        "doc_id", "state", "page_no", "problem", "row_no", "detail"
    )
    return CleaningRun(
        records, n_written, publish_table(errors, output_dir, QUARANTINE)
    )


def _to_combined_schema(origin: str, records: DataFrame) -> DataFrame:
    """Conform one cleaner's records to the combined table's schema."""
    is_outline = "line_no" in records.columns
    return records.select(
        "state",
        F.lit(origin).alias("origin"),
        "doc_id",
        F.col("line_no" if is_outline else "row_no").cast("long").alias("position"),
        *RECORD_COLUMNS,
        (F.col("written") if is_outline else F.lit(True)).alias("written"),
    )


def _unhandled_files(files: DataFrame, supported_formats: Sequence[str]) -> DataFrame:
    unsupported_files = files.where(~F.col("format").isin(*supported_formats))
    return unsupported_files.withColumn(
        "problem", F.coalesce("problem", F.lit(raw_files.UNSUPPORTED))
    )


def _materialize_concurrently(
    spark: SparkSession, plans: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Run independent plans as concurrent Spark jobs, so that a small job does not leave cores idle."""

    def materialize_plan(name: str) -> DataFrame:
        return store(plans[name](), name)

    with ThreadPoolExecutor(len(plans)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(materialize_plan), name)
            for name in plans
        }
        return {name: future.result() for name, future in futures.items()}


def clean_all_sources(
    spark: SparkSession,
    data_dir: str,
    raw_dir: str,
    output_dir: str,
    pdf_decoder: PageDecoder | None = None,
    single_file: bool = False,
    style: Style = DEFAULT_STYLE,
) -> CleaningRun:
    """Run the appropriate cleaner on every table in ``data_dir`` and every file in ``raw_dir``.

    Writes the per-state CSVs and a ``combined`` table of all records with their origin, and
    reports counts per state and origin. PDFs are cleaned only when a decoder is given. ``style``
    applies to all bulleted lists, whether they come from pages, text files or PDFs.
    """
    pages, rows, deliveries, mappings, keywords = read_tables(
        spark,
        data_dir,
        "list_pages",
        "review_rows",
        "deliveries",
        "column_mappings",
        "periodical_keywords",
    )
    listing, keywords = list_files(spark, raw_dir), prepare_keywords(spark, keywords)
    document_formats = ["txt", "pdf"] if pdf_decoder else ["txt"]

    def scan_files(fmt: str) -> DataFrame:
        files = listing.where(F.col("format") == fmt)
        if fmt in ROW_READERS:
            return clean_table_rows(ROW_READERS[fmt](files), mappings)
        return (
            decoded_pages(files, pdf_decoder)
            if fmt == "pdf"
            else text_pages(files, LINES_PER_CHUNK)
        )

    def clean_scanned_pages(fmt: str) -> DataFrame:
        return _candidate_records_with_state(
            filter_readable(scans[fmt]), _one_row_per_file(scans[fmt]), keywords, style
        )

    scans = _materialize_concurrently(
        spark,
        {fmt: partial(scan_files, fmt) for fmt in (*document_formats, *ROW_READERS)},
    )
    cleaners = {
        "pages": lambda: _candidate_records_with_state(
            pages, deliveries, keywords, style
        ),
        "rows": lambda: clean_review_rows(rows),
        **{fmt: partial(clean_scanned_pages, fmt) for fmt in document_formats},
    }
    records_by_origin = _materialize_concurrently(spark, cleaners) | {
        fmt: filter_readable(scans[fmt]) for fmt in ROW_READERS
    }
    candidates = union_records(
        *(
            _to_combined_schema(origin, records)
            for origin, records in records_by_origin.items()
        )
    )

    combined = publish_table(
        candidates.where("written").drop("written"), output_dir, "combined"
    )
    n_written = write_records_csv(
        combined, output_dir, ["origin", "doc_id", "position"], single_file
    )
    errors = union_records(
        *map(
            quarantined, [*scans.values(), _unhandled_files(listing.files, list(scans))]
        )
    )
    report = candidates.groupBy("state", "origin").agg(
        F.count("*").alias("n_candidates"),
        F.count("date").alias("n_dated"),
        F.count_if("written").alias("n_written"),
    )
    return CleaningRun(
        combined, n_written, publish_quarantine(errors, raw_dir, output_dir), report
    )
