"""Reports on the contents of bulleted documents and how they are parsed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.lines import OTHER
from shelfwatch.functions.text import is_filled
from shelfwatch.operators.headings import (
    fill_section_year,
    is_entry,
    parse_series_headers,
)
from shelfwatch.operators.lines import drop_blank_lines
from shelfwatch.operators.outline import build_outline_items, fill_heading_context
from shelfwatch.schemas import UNKNOWN

# Page numbers are 32-bit, so a bucket has at most 2**16 pages and a document at most 2**16 buckets.
_PAGE_BUCKET_BITS = 16


def banned_series(pages: DataFrame) -> DataFrame:
    """Return one row per series heading, with its title, author, year and number of volumes."""
    series = (
        fill_heading_context(build_outline_items(pages))
        .where(F.isnotnull("series_line"))
        .groupBy(
            "doc_id",
            F.col("series_line").alias("line_no"),
            F.col("series_text").alias("text"),
            "ban_year",
        )
        .agg(F.count_if(~F.col("is_series_header")).alias("n_volumes"))
    )
    columns = (
        "doc_id",
        "line_no",
        "text",
        "ban_year",
        "series_title",
        "series_author",
        "n_volumes",
    )
    return parse_series_headers(series, "text").select(*columns)


def line_type_counts(pages: DataFrame) -> DataFrame:
    """Count each document's lines in six categories, and count the entries without a year."""
    is_blank = F.col("text") == ""
    is_recognized = (
        is_blank
        | F.col("is_year_header")
        | F.col("is_series_header")
        | F.col("is_entry")
    )
    items = fill_section_year(build_outline_items(pages)).withColumn(
        "is_entry", is_entry()
    )
    return items.groupBy("doc_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.count_if(is_blank).alias("n_blank"),
        F.sum(F.col("n_lines") - 1).alias("n_continuations"),
        F.count_if("is_year_header").alias("n_year_headers"),
        F.count_if("is_series_header").alias("n_series_headers"),
        F.count_if("is_entry").alias("n_entries"),
        F.count_if(~is_recognized).alias("n_dropped"),
        F.count_if(F.col("is_entry") & F.isnull("ban_year")).alias("n_undated"),
    )


def dropped_lines(pages: DataFrame) -> DataFrame:
    """Return the lines that produce no record, with the likely cause, to help find missed entries."""
    cause = F.when(F.col("text").startswith("•"), "deep_bullet").when(
        F.col("follows_page_break"), "page_top"
    )
    return (
        drop_blank_lines(build_outline_items(pages))
        .where((F.col("line_type") == OTHER) & ~F.col("is_year_header") & ~is_entry())
        .select(
            "doc_id",
            "line_no",
            "page_no",
            "text",
            cause.otherwise("prose").alias("cause"),
        )
    )


def page_sequence_audit(pages: DataFrame) -> DataFrame:
    """Count the missing, duplicate and blank pages in each extracted document.

    Gaps are measured within fixed-size page number buckets first, and then between buckets.
    """
    unique_pages = pages.groupBy(
        "doc_id", F.shiftright("page_no", _PAGE_BUCKET_BITS).alias("run"), "page_no"
    ).agg(F.count("*").alias("n_rows"), F.bool_or(is_filled("text")).alias("is_filled"))
    previous_page = F.lag("page_no").over(
        Window.partitionBy("doc_id", "run").orderBy("page_no")
    )
    bucket_stats = (
        unique_pages.withColumn(
            "gap", F.col("page_no").cast("long") - previous_page - 1
        )
        .groupBy("doc_id", "run")
        .agg(
            F.count("*").alias("n_pages"),
            F.sum(F.col("n_rows") - 1).alias("n_repeats"),
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.max("gap").alias("inner_gap"),
            F.count_if(~F.col("is_filled")).alias("n_blank"),
        )
    )
    previous_bucket_end = F.lag("last_page").over(
        Window.partitionBy("doc_id").orderBy("run")
    )
    doc_stats = (
        bucket_stats.withColumn(
            "gap", F.col("first_page").cast("long") - previous_bucket_end - 1
        )
        .groupBy("doc_id")
        .agg(
            F.sum("n_pages").alias("n_pages"),
            F.sum("n_repeats").alias("n_repeats"),
            F.min("first_page").alias("first_page"),
            F.max("last_page").alias("last_page"),
            (
                F.max("last_page").cast("long")
                - F.min("first_page")
                + 1
                - F.sum("n_pages")
            ).alias("n_missing"),
            F.greatest(F.max("gap"), F.max("inner_gap"), F.lit(0)).alias("longest_gap"),
            F.sum("n_blank").alias("n_blank"),
        )
    )
    is_complete = (
        (F.col("first_page") == 1) & (F.col("n_missing") == 0) & (F.col("n_blank") == 0)
    )
    return doc_stats.withColumn("is_complete", is_complete)


def entries_per_section(entries: DataFrame) -> DataFrame:
    """Count each document's entries by ban year, with the line range they span."""
    return entries.groupBy(
        "doc_id", F.coalesce("ban_year", F.lit(UNKNOWN)).alias("ban_year")
    ).agg(
        F.count("*").alias("n_entries"),
        F.count("series_line").alias("n_in_series"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
    )


def entries_per_state(records: DataFrame) -> DataFrame:
    """Count bulleted-list records and their documents by state, ban year and publication type."""
    return records.groupBy(
        "state",
        F.coalesce("date", F.lit(UNKNOWN)).alias("ban_year"),
        "publication_type",
    ).agg(F.count("*").alias("n_entries"), F.count_distinct("doc_id").alias("n_docs"))
