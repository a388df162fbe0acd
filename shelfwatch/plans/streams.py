"""Queries that replay an input table through a streaming job in batches, restarting the job between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis.outlines import entries_per_section, entries_per_state
from shelfwatch.plans.cleaning import CLEAN_TABULAR_LISTS_SQL
from shelfwatch.plans.outlines import OUTLINE_STEPS
from shelfwatch.plans.sql_fragments import (
    KEYED_RECORDS_CTE,
    RULINGS_CTE,
    normalize_key,
    is_blank,
    is_valid_date,
    to_utc,
)
from shelfwatch.scratch import scratch_folder
from shelfwatch.sources.raw_files import file_format
from shelfwatch.sources.tables import read_table, read_tables
from shelfwatch.streaming.outlines import DocumentInbox, PageInbox
from shelfwatch.streaming.replay import replay_files, replay_table
from shelfwatch.streaming.reviews import CurrentRulings, ReviewCleaner
from shelfwatch.streaming.submissions import DailyIntake, FlagAlerts


def _allocate_stream_paths(spark: SparkSession) -> tuple[str, str]:
    return scratch_folder(spark, "inbox"), scratch_folder(spark, "stream")


def stream_outline_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean text documents as they arrive, then count their entries by state, year and type."""
    files_df, keywords_df = read_tables(
        spark, data_dir, "source_files", "periodical_keywords"
    )
    job = DocumentInbox(spark, *_allocate_stream_paths(spark), keywords_df)
    replay_files(job, files_df.where(file_format("file_name") == "txt"))
    return entries_per_state(job.records())


def stream_outline_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update documents as their pages arrive out of order, then count entries by document and year."""
    job = PageInbox(spark, *_allocate_stream_paths(spark))
    replay_table(job, read_table(spark, data_dir, "list_pages"))
    return entries_per_section(job.entries())


STREAM_OUTLINE_PAGES_SQL = f"""
WITH {OUTLINE_STEPS}
SELECT doc_id, coalesce(ban_year, 'unknown') AS ban_year, count(*) AS n_entries, count(series_line) AS n_in_series,
    min(line_no) AS first_line, max(line_no) AS last_line
FROM entries GROUP BY ALL"""


def stream_tabular_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and validate review rows as they arrive, and store the deduplicated bans."""
    job = ReviewCleaner(spark, *_allocate_stream_paths(spark))
    replay_table(job, read_table(spark, data_dir, "review_rows"))
    return job.bans()


STREAM_TABULAR_CLEANING_SQL = f"""
SELECT *, if(date IS NULL OR {is_valid_date("date")}, 'accepted', 'quarantine') AS destination
FROM ({CLEAN_TABULAR_LISTS_SQL})"""


def stream_current_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest ruling per state and publication as review rows arrive."""
    job = CurrentRulings(spark, *_allocate_stream_paths(spark))
    replay_table(job, read_table(spark, data_dir, "review_rows"))
    return job.rulings()


STREAM_CURRENT_DECISIONS_SQL = f"""
WITH {RULINGS_CTE}
SELECT state, title_key, is_banned, review_day, doc_id, row_no FROM rulings
QUALIFY row_number() OVER (
    PARTITION BY state, title_key ORDER BY review_day DESC NULLS LAST, received_at DESC, doc_id DESC, row_no DESC
) = 1"""


def stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records and validation failures per state and day."""
    job = DailyIntake(spark, *_allocate_stream_paths(spark))
    replay_table(job, read_table(spark, data_dir, "submitted_records"))
    return job.counts()


STREAM_DAILY_INTAKE_SQL = f"""
SELECT state, {to_utc("submitted_at")}::DATE AS intake_day, count(*) AS n_records,
    count(*) FILTER ({is_blank("title")}) AS n_missing_title,
    count(*) FILTER (NOT {is_blank("date")} AND NOT {is_valid_date("date")}) AS n_malformed_date,
    max({to_utc("submitted_at")}) AS last_submitted_at
FROM submitted_records GROUP BY ALL"""


def stream_flag_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise one alert per flag and state as records of flagged titles arrive."""
    records_df, flags_df = read_tables(
        spark, data_dir, "submitted_records", "flagged_titles"
    )
    job = FlagAlerts(spark, *_allocate_stream_paths(spark), flags_df)
    replay_table(job, records_df)
    return job.alerts()


STREAM_FLAG_ALERTS_SQL = f"""
WITH {KEYED_RECORDS_CTE}
SELECT flag_id, k.state, first(record_id ORDER BY submitted_at, record_id) AS record_id,
    min({to_utc("submitted_at")}) AS submitted_at, count(*) AS n_records
FROM flagged_titles f JOIN keyed k ON title_key = {normalize_key("f.title")}
WHERE submitted_at >= flagged_at AND (f.state IS NULL OR f.state = k.state) GROUP BY ALL"""
