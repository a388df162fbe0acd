"""Intake reports that track requests and profile delivered files before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import sum_if
from shelfwatch.functions.dates import detect_date_format, parse_date, to_utc_date
from shelfwatch.functions.text import squish
from shelfwatch.operators.skew import lookup_join
from shelfwatch.operators.tabular import ROW_KEY, header_key
from shelfwatch.scratch import materialize
from shelfwatch.sources.raw_files import (
    detect_content_problem,
    decode_content,
    file_format,
)
from shelfwatch.sources.tabular import parse_csv_header


def _with_problem(source_files: DataFrame) -> DataFrame:
    return source_files.withColumn("format", file_format("file_name")).withColumn(
        "problem", detect_content_problem()
    )


def triage_files(source_files: DataFrame) -> DataFrame:
    """Report each file's format, size and status. Contents are read once and compared by SHA-256, never shuffled."""
    files = materialize(
        _with_problem(source_files).select(
            "doc_id",
            "state",
            "format",
            "problem",
            F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("n_bytes"),
            F.sha2(F.coalesce("content", F.lit(b"")), 256).alias("digest"),
        )
    )
    originals = (
        files.where("n_bytes > 0")
        .groupBy("state", "digest")
        .agg(F.min("doc_id").alias("first_doc_id"))
    )
    status = F.coalesce(
        "problem",
        F.when(F.col("first_doc_id") != F.col("doc_id"), "resent").otherwise("ready"),
    )
    return lookup_join(files, originals, ["state", "digest"]).select(
        "doc_id", "state", "format", "n_bytes", "first_doc_id", status.alias("status")
    )


def unmapped_csv_headers(source_files: DataFrame, mappings: DataFrame) -> DataFrame:
    """Find each state's unmapped CSV headers, so that renamed columns are not silently dropped."""
    header_keys = F.array_remove(
        F.array_distinct(F.transform(parse_csv_header(decode_content()), header_key)),
        "",
    )
    headers = (
        _with_problem(source_files)
        .where(F.col("format") == "csv")
        .select("state", "doc_id", F.explode(header_keys).alias("header"))
        .groupBy("state", "header")
        .agg(F.count("*").alias("n_files"), F.min("doc_id").alias("first_doc_id"))
    )
    mapped_headers = mappings.select(
        "state", header_key("source_column").alias("header")
    )
    return headers.join(mapped_headers, ["state", "header"], "left_anti")


def date_format_profile(review_rows: DataFrame) -> DataFrame:
    """Profile each state's review date formats and count the invalid calendar dates."""
    date_counts = (
        review_rows.select(*ROW_KEY, "state", "reviewed")
        .distinct()
        .groupBy("state", "reviewed")
        .count()
    )
    classified = date_counts.withColumn("reviewed", squish("reviewed")).withColumn(
        "shape", detect_date_format("reviewed")
    )
    is_invalid_date = (
        ~F.col("shape").isin("missing", "year", "other")
        & parse_date("reviewed").isNull()
    )
    format_counts = classified.groupBy("state", "shape").agg(
        F.sum("count").alias("n_rows"),
        sum_if(is_invalid_date, "count").alias("n_impossible"),
    )
    return format_counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("state"))
    )


def request_coverage(
    systems: DataFrame, deliveries: DataFrame, records: DataFrame
) -> DataFrame:
    """Summarize requests, deliveries and cleaned records per state, and flag stale manually maintained statuses."""
    count_cols = ("n_docs", "n_lists", "n_cleaned_docs", "n_records")
    delivery_stats = (
        deliveries.join(records.groupBy("doc_id").count(), "doc_id", "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_distinct("list_id").alias("n_lists"),
            F.count("count").alias("n_cleaned_docs"),
            F.sum("count").alias("n_records"),
            to_utc_date(F.min("received_at")).alias("first_received_on"),
        )
    )
    return (
        systems.join(delivery_stats, "state", "full")
        .fillna(0, list(count_cols))
        .select(
            "state",
            "state_name",
            "request_status",
            *count_cols,
            "first_received_on",
            F.datediff("first_received_on", "requested_on").alias("days_waited"),
            (
                F.col("request_status").eqNullSafe("received") != (F.col("n_docs") > 0)
            ).alias("status_stale"),
        )
    )
