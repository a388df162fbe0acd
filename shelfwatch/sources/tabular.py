"""Parse lists delivered as CSV, XML or workbooks into rows of ``headers`` and ``cells``.

Columns vary between files, so no fixed schema fits a whole folder. All formats produce the
same output columns: ``FILE_COLUMNS``, ``row_no``, ``headers``, ``cells``, ``problem`` and ``detail``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.scratch import materialize
from shelfwatch.sources.listing import (
    RANGE_BYTES,
    FileListing,
    preceding_ranges_window,
    file_window,
    list_files,
    span,
)
from shelfwatch.sources.raw_files import FILE_COLUMNS, WRONG_WIDTH, decode_content
from shelfwatch.sources.tasks import markup, markup_ranges, ranges
from shelfwatch.sources.tasks.markup import Dialect
from shelfwatch.sources.tasks.ranges import CSV_FIELD, CSV_RECORD

_CSV_RECORDS_SCHEMA = "struct<count: bigint, first_starts: array<bigint>>"
_CSV_SCAN_SCHEMA = f"struct<stays_open: boolean, if_closed: {_CSV_RECORDS_SCHEMA}, if_unclosed: {_CSV_RECORDS_SCHEMA}>"
_MARKUP_ROW_SCHEMA = "struct<row_no: int, headers: array<string>, cells: array<string>>"
_MARKUP_CHUNK_SCHEMA = (
    "span struct<start: bigint, end: bigint>, n_rows bigint, ends_table boolean, "
    "latest_start bigint, last_position bigint"
)

_UNIFORM_OPTIONS = {
    "csv": {"header": True, "enforceSchema": False, "escape": '"', "multiLine": True},
    "xml": {"rowTag": "record"},
}


def _fields(record: Column) -> Column:
    def unquote(field: Column) -> Column:
        unquoted = F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(F.ascii(field) == ord('"'), unquoted).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({CSV_FIELD})")),
        unquote,
    )


def parse_csv_header(text: Column) -> Column:
    """Return the fields of the first CSV record, or null if the text has no records."""
    return _fields(F.regexp_substr(text, F.lit(CSV_RECORD)))


def _drop_placeholder_rows(df: DataFrame) -> DataFrame:
    """Drop the placeholders emitted for valid files with no data rows."""
    filtered_df = df.where(F.isnotnull("row_no") | F.isnotnull("problem"))
    return filtered_df.select(
        *FILE_COLUMNS, "row_no", "headers", "cells", "problem", "detail"
    )


def _resolve_record_boundaries(ranges_df: DataFrame) -> DataFrame:
    """Add the ``records`` that start in each range by propagating quote parity through the file.

    Each range preserves the parity, flips it, or resets it to a fixed value. The parity at the start of a range
    is therefore the last reset value plus the number of flips since, modulo 2.
    """
    following_window = (
        file_window()
        .orderBy(F.desc("range_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    closes_later = F.col("closes_later")
    open_if_outside, open_if_inside = (
        (closes_later & F.col(f"{side}.stays_open")) for side in ("outside", "inside")
    )
    n_flips = F.zeroifnull(
        F.sum((open_if_outside & ~open_if_inside).cast("int")).over(
            preceding_ranges_window()
        )
    )
    reset_parity = F.when(
        open_if_outside == open_if_inside,
        open_if_outside.cast("int") + F.col("n_flips"),
    )
    in_quotes = (
        F.zeroifnull(F.last(reset_parity, True).over(preceding_ranges_window()))
        + F.col("n_flips")
    ) % 2 == 1
    return (
        ranges_df.withColumn(
            "closes_later", F.bool_or("closes").over(following_window).eqNullSafe(True)
        )
        .withColumn("n_flips", n_flips)
        .withColumn(
            "reading", F.when(in_quotes, F.col("inside")).otherwise(F.col("outside"))
        )
        .withColumn(
            "records",
            F.when(closes_later, F.col("reading.if_closed")).otherwise(
                F.col("reading.if_unclosed")
            ),
        )
    )


def _split_csv_files(large: FileListing) -> DataFrame:
    """Split large CSV files at record boundaries. Each chunk starts with the header, so it parses like a small file."""
    ranges_df = large.survey(
        ranges.survey_csv,
        f"closes boolean, outside {_CSV_SCAN_SCHEMA}, inside {_CSV_SCAN_SCHEMA}",
    )
    chunks_df = _resolve_record_boundaries(ranges_df).where(
        "records.count > 0 OR problem IS NOT NULL"
    )
    ordered_window = file_window().orderBy("range_start")
    end = F.col("end")
    start, second_start = (F.get("records.first_starts", index) for index in (0, 1))
    header_span = span(0, F.first(F.coalesce(second_start, end)).over(ordered_window))
    spans = F.when(F.isnull("rows_before"), F.array(span(0, end))).otherwise(
        F.array(header_span, span(start, end))
    )
    offset_columns = {
        "end": F.coalesce(F.lead(start).over(ordered_window), "size"),
        "rows_before": F.sum("records.count").over(preceding_ranges_window()) - 1,
    }
    return chunks_df.withColumns(offset_columns).withColumn(
        "spans", F.when(F.isnull("problem"), spans)
    )


def csv_rows(files: FileListing) -> DataFrame:
    """Parse each file's data rows, flagging those whose field count differs from the header as ``wrong_width``.

    Each task reads one range of a large file at a time, and no text is shuffled.
    """
    text_df = files.read(_split_csv_files, ["rows_before"]).withColumn(
        "text", decode_content()
    )
    with_headers_df = with_computed_columns(
        text_df, {"headers": parse_csv_header(F.col("text"))}
    )
    exploded = F.posexplode_outer(
        F.regexp_extract_all("text", F.lit(CSV_RECORD), 0)
    ).alias("index", "record")
    row_no = (F.zeroifnull("rows_before") + F.col("index")).cast("int")
    records_df = (
        with_headers_df.select("*", exploded)
        .where("index IS DISTINCT FROM 0")
        .withColumn("row_no", row_no)
    )
    parsed_df = with_computed_columns(records_df, {"cells": _fields(F.col("record"))})
    is_ragged = F.array_size("cells") != F.array_size("headers")
    problem = F.coalesce("problem", F.when(is_ragged, WRONG_WIDTH))
    detail = F.when(is_ragged, F.col("record")).otherwise(F.col("detail"))
    return _drop_placeholder_rows(
        parsed_df.withColumns({"problem": problem, "detail": detail})
    )


def _split_markup_files(
    dialect: Dialect, large: FileListing
) -> tuple[DataFrame, FileListing]:
    """Return chunks of large files with their row offsets (``position_before``), and the unsplittable files.

    A chunk advances the position by its row count, or resets it if a row has an explicit position. A file is
    split only if all its chunks are valid and their row positions are in increasing order.
    """
    row_offset = F.col("position_before")
    n_rows = F.col("n_rows")
    n_skipped = F.last(
        F.col("last_position") - F.col("rows_before") - n_rows, True
    ).over(preceding_ranges_window())
    is_ordered = F.coalesce(
        row_offset < F.col("latest_start"), row_offset + n_rows <= markup.LAST_POSITION
    )
    is_valid = (
        F.isnull("problem")
        & F.isnotnull("span")
        & (is_ordered | F.col("is_past_table"))
    )
    chunks_df = materialize(
        large.survey(partial(markup_ranges.survey, dialect), _MARKUP_CHUNK_SCHEMA)
        .withColumn(
            "rows_before", F.zeroifnull(F.sum(n_rows).over(preceding_ranges_window()))
        )
        .withColumn(
            "is_past_table",
            F.bool_or("ends_table").over(preceding_ranges_window()).eqNullSafe(True),
        )
        .withColumn("position_before", F.col("rows_before") + F.zeroifnull(n_skipped))
        .withColumn("is_cut", F.bool_and(is_valid).over(file_window()))
    )
    unsplittable_df = chunks_df.where("NOT is_cut AND range_start = 0").select(
        *large.files.columns
    )
    return chunks_df.where("is_cut AND NOT is_past_table AND n_rows > 0"), replace(
        large, files=unsplittable_df
    )


def _read_markup_rows(dialect: Dialect, files: FileListing) -> DataFrame:
    """Parse markup files into rows, reading large files in parallel chunks without shuffling their rows.

    Small and unsplittable files are each streamed by one task. Rows from unsplittable files are then repartitioned.
    """

    def flatten_items(decoded_df: DataFrame) -> DataFrame:
        return _drop_placeholder_rows(decoded_df.select("*", "item.*"))

    def read_whole_files(listing: FileListing) -> DataFrame:
        return flatten_items(
            listing.decode(dialect.stream_rows, _MARKUP_ROW_SCHEMA, is_text=True)
        )

    small, large = files.by_size()
    if not large:
        return read_whole_files(small)
    chunks_df, unsplittable = _split_markup_files(dialect, large)
    read_chunk = partial(markup_ranges.read_piece, dialect)
    parsed_df = flatten_items(
        large.decode_pieces(
            chunks_df,
            read_chunk,
            ["span", "size", "position_before"],
            _MARKUP_ROW_SCHEMA,
        )
    )
    return (
        read_whole_files(small)
        .union(parsed_df)
        .union(read_whole_files(unsplittable).repartition("doc_id", "row_no"))
    )


ROW_READERS: dict[str, Callable[[FileListing], DataFrame]] = {
    "csv": csv_rows,
    "xml": partial(_read_markup_rows, markup.RECORD_LIST),
    "xls": partial(_read_markup_rows, markup.WORKBOOK),
}


def scan_uniform_lists(
    spark: SparkSession, path: str, fmt: str, schema: str, **options: str
) -> DataFrame:
    """Read ``csv`` or ``xml`` files that share the same ``schema``, as input to ``conform_columns``.

    Uses Spark's built-in readers and does not assign row numbers. A malformed record fails the read
    unless the ``mode`` option is overridden.
    """
    return spark.read.load(
        path, fmt, schema, **{"mode": "FAILFAST", **_UNIFORM_OPTIONS[fmt], **options}
    )


def scan_tabular(
    spark: SparkSession, raw_dir: str, *extensions: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read a raw folder's ``csv``, ``xml`` or ``xls`` files into rows. Multiple extensions share one listing.

    Use ``filter_readable`` and ``quarantined`` to separate valid rows from invalid rows and files.
    """
    if not extensions or not set(extensions) <= set(ROW_READERS):
        raise ValueError(
            f"Tabular files end in one of {sorted(ROW_READERS)}, not {extensions}."
        )
    if len(extensions) == 1:
        return ROW_READERS[extensions[0]](
            list_files(spark, raw_dir, extensions[0], range_bytes)
        )
    files = list_files(spark, raw_dir, range_bytes=range_bytes)
    scans = (
        ROW_READERS[extension](files.where(F.col("format") == extension))
        for extension in extensions
    )
    return reduce(lambda acc, df: acc.union(df), scans)
