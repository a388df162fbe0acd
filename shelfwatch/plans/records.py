"""Queries that validate, clean, publish and maintain the submitted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.analysis.reviews import reconcile_lists
from shelfwatch.jobs import browse_catalog, publishing
from shelfwatch.jobs.corrections import RecordStore
from shelfwatch.jobs.current_lists import CurrentLists, current_records
from shelfwatch.operators import records
from shelfwatch.plans.cleaning import CLEAN_TABULAR_LISTS_SQL
from shelfwatch.plans.sql_fragments import (
    RECORD_COLUMNS_SQL,
    KEYED_RECORDS_CTE,
    normalize_key,
    is_blank,
    is_valid_date,
    squish,
    to_utc,
)
from shelfwatch.plans.streams import STREAM_CURRENT_DECISIONS_SQL
from shelfwatch.schemas import RECORD_COLUMNS
from shelfwatch.scratch import scratch_folder
from shelfwatch.sources import state_csv
from shelfwatch.sources.tables import read_table, read_tables
from shelfwatch.streaming.replay import split_by_hash


def _read_submitted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "submitted_records")


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submitted records."""
    return records.count_records(_read_submitted_records(spark, data_dir))


COUNT_RECORDS_SQL = "SELECT count(*) AS n_records FROM submitted_records"


def normalize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and collapse whitespace in all five record columns."""
    normalized_df = records.normalize_whitespace(
        _read_submitted_records(spark, data_dir), RECORD_COLUMNS
    )
    return normalized_df.select("record_id", *RECORD_COLUMNS)


NORMALIZE_WHITESPACE_SQL = f"""
SELECT record_id, {", ".join(f"{squish(name)} AS {name}" for name in RECORD_COLUMNS)} FROM submitted_records"""


def drop_short_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep records whose title has at least two characters after whitespace normalization."""
    normalized_df = records.normalize_whitespace(
        _read_submitted_records(spark, data_dir), ["title"]
    )
    return records.drop_short_titles(normalized_df).select(
        "record_id", "state", *RECORD_COLUMNS
    )


DROP_SHORT_TITLES_SQL = f"""
SELECT record_id, state, {RECORD_COLUMNS_SQL}
FROM (SELECT * REPLACE ({squish("title")} AS title) FROM submitted_records) WHERE length(title) >= 2"""


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in titles and authors, then drop records whose title is too short."""
    return records.normalize_records(_read_submitted_records(spark, data_dir)).select(
        "record_id", "state", *RECORD_COLUMNS
    )


NORMALIZE_RECORDS_SQL = f"""
SELECT record_id, state, {RECORD_COLUMNS_SQL}
FROM (SELECT * REPLACE ({squish("title")} AS title, {squish("author")} AS author) FROM submitted_records)
WHERE length(title) >= 2"""


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign per-document and global row numbers in document order."""
    return records.order_records(
        _read_submitted_records(spark, data_dir).select(
            "record_id", "doc_id", "line_no", "title"
        )
    )


ORDER_RECORDS_SQL = """
SELECT record_id, doc_id, line_no, title,
    row_number() OVER (PARTITION BY doc_id ORDER BY line_no NULLS LAST, record_id) AS record_no,
    row_number() OVER (ORDER BY doc_id, line_no NULLS LAST, record_id) AS overall_no
FROM submitted_records"""


def collapse_repeated_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate bans to one row per state and publication."""
    return records.collapse_repeated_bans(_read_submitted_records(spark, data_dir))


COLLAPSE_REPEATED_BANS_SQL = f"""
WITH {KEYED_RECORDS_CTE}
SELECT state, title_key, coalesce({normalize_key("author")}, '') AS author_key,
    last(record_id ORDER BY submitted_at, record_id) AS kept_record_id, count(*) AS n_records,
    count(DISTINCT doc_id) AS n_docs, min(date) FILTER ({is_valid_date("date")}) AS first_date,
    max(date) FILTER ({is_valid_date("date")}) AS last_date
FROM keyed GROUP BY ALL"""


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into valid and invalid tables, and return their union with each record's violations."""
    tables = publishing.separate_valid_records(
        _read_submitted_records(spark, data_dir), scratch_folder(spark, "validated")
    )
    return records.union_records(*tables).select(
        "record_id", "state", "violations", "is_valid"
    )


VALIDATE_RECORDS_SQL = f"""
SELECT record_id, state,
    if({is_blank("title")}, ['missing_title'], [])
        || if({is_blank("date")} OR {is_valid_date("date")}, [], ['malformed_date']) AS violations,
    len(violations) = 0 AS is_valid
FROM submitted_records"""


def union_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the submitted lists and cleaned review logs, with each row's provenance."""
    tables = read_tables(
        spark,
        data_dir,
        "submitted_records",
        "review_rows",
        "deliveries",
        "prison_systems",
    )
    return publishing.publish_browsing_table(*tables, scratch_folder(spark, "browsing"))


UNION_RECORDS_SQL = f"""
SELECT origin, record_id, doc_id, line_no, row_no, stacked.state, state_name, file_name, {RECORD_COLUMNS_SQL}
FROM (
    SELECT 'submitted' AS origin, * FROM submitted_records
    UNION ALL BY NAME SELECT 'review_log' AS origin, * FROM ({CLEAN_TABULAR_LISTS_SQL})
) stacked LEFT JOIN prison_systems USING (state) LEFT JOIN deliveries USING (doc_id)"""


def write_state_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as state CSVs, and count total and quoted rows per state."""
    submitted_df = _read_submitted_records(spark, data_dir)
    state_csv.write_records_csv(
        submitted_df,
        scratch_folder(spark, "published"),
        records.document_order(submitted_df),
    )
    return submitted_df.groupBy("state").agg(
        F.count("*").alias("n_rows"),
        F.count_if(state_csv.needs_quotes()).alias("n_quoted_rows"),
    )


WRITE_STATE_CSV_SQL = rf"""
SELECT state, count(*) AS n_rows, count(*) FILTER (regexp_matches(concat({RECORD_COLUMNS_SQL}), '[,"\r\n]')) AS n_quoted_rows
FROM submitted_records GROUP BY state"""


def write_records_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the normalized records as state CSVs, then read them back and count rows per state."""
    output_dir = scratch_folder(spark, "published")
    state_csv.write_records_csv(
        records.normalize_records(_read_submitted_records(spark, data_dir)), output_dir
    )
    return (
        state_csv.read_records_csv(spark, output_dir)
        .groupBy("state")
        .agg(F.count("title").alias("n_rows"))
    )


WRITE_RECORDS_CSV_SQL = (
    f"SELECT state, count(*) AS n_rows FROM ({NORMALIZE_RECORDS_SQL}) GROUP BY state"
)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records as state CSVs and read them back."""
    output_dir = scratch_folder(spark, "published")
    state_csv.write_records_csv(_read_submitted_records(spark, data_dir), output_dir)
    return state_csv.read_records_csv(spark, output_dir)


CSV_ROUND_TRIP_SQL = f"""
SELECT state, {", ".join(f"nullif({name}, '') AS {name}" for name in RECORD_COLUMNS)} FROM submitted_records"""


def merge_record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge volunteers' upserts and deletes into the record store, and return the result."""
    store = RecordStore(spark, scratch_folder(spark, "records"))
    store.load(_read_submitted_records(spark, data_dir))
    store.merge(read_table(spark, data_dir, "record_corrections"))
    return store.records()


MERGE_RECORD_CORRECTIONS_SQL = f"""
WITH winners AS (
    SELECT * FROM record_corrections WHERE change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY corrected_at DESC, correction_id DESC) = 1
)
SELECT record_id, state, {RECORD_COLUMNS_SQL}, 'unchanged' AS outcome, {to_utc("submitted_at")} AS changed_at
FROM submitted_records ANTI JOIN winners USING (record_id)
UNION ALL
SELECT record_id, state, {RECORD_COLUMNS_SQL},
    if(record_id IN (SELECT record_id FROM submitted_records), 'updated', 'inserted'), {to_utc("corrected_at")}
FROM winners WHERE change_kind = 'upsert'"""


def refresh_current_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all list editions in two batches, in arbitrary order, and return the current bans."""
    submitted_df, deliveries_df = read_tables(
        spark, data_dir, "submitted_records", "deliveries"
    )
    current_lists = CurrentLists(spark, scratch_folder(spark, "current"))
    for batch_df in split_by_hash(submitted_df, ["doc_id"], 2):
        current_lists.load(batch_df, deliveries_df)
    return current_lists.records()


REFRESH_CURRENT_LISTS_SQL = f"""
SELECT record_id, list_id, doc_id, r.state, {RECORD_COLUMNS_SQL}
FROM submitted_records r LEFT JOIN deliveries USING (doc_id)
QUALIFY list_id IS NULL OR rank() OVER (PARTITION BY list_id ORDER BY received_at DESC, doc_id DESC) = 1"""


def publish_current_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the corrected, current and valid records, and report why each record was included or excluded."""
    tables = read_tables(
        spark, data_dir, "submitted_records", "record_corrections", "deliveries"
    )
    result = publishing.publish_current_bans(
        *tables, scratch_folder(spark, "published")
    )
    return result.records.drop("doc_id", "line_no")


PUBLISH_CURRENT_BANS_SQL = f"""
WITH tidy AS (
    SELECT * REPLACE ({squish("title")} AS title, {squish("author")} AS author) FROM ({MERGE_RECORD_CORRECTIONS_SQL})
    LEFT JOIN (SELECT record_id, doc_id, line_no FROM submitted_records) USING (record_id)
)
SELECT record_id, state, {RECORD_COLUMNS_SQL}, CASE
    WHEN doc_id IS NOT NULL AND record_id NOT IN (SELECT record_id FROM ({REFRESH_CURRENT_LISTS_SQL})) THEN 'superseded'
    WHEN coalesce(length(title), 0) < 2 OR NOT ({is_blank("date")} OR {is_valid_date("date")}) THEN 'invalid'
    WHEN line_no IS NOT NULL AND record_id > min(record_id) OVER (PARTITION BY doc_id, line_no, state, {RECORD_COLUMNS_SQL})
        THEN 'resent'
    ELSE 'published' END AS outcome
FROM tidy"""


def build_browse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write linked tables of publications, current bans and flags, and return the publications."""
    tables = read_tables(
        spark,
        data_dir,
        "submitted_records",
        "record_corrections",
        "deliveries",
        "flagged_titles",
    )
    return browse_catalog.build_browse_catalog(
        *tables, scratch_folder(spark, "catalog")
    ).publications


def reconcile_lists_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's current lists with its latest rulings, to find stale listings and unlisted bans."""
    submitted_df, deliveries_df, reviews_df = read_tables(
        spark, data_dir, "submitted_records", "deliveries", "review_rows"
    )
    return reconcile_lists(current_records(submitted_df, deliveries_df), reviews_df)


RECONCILE_LISTS_WITH_REVIEWS_SQL = f"""
WITH listed AS (
    SELECT state, {normalize_key("title")} AS title_key, count(*) AS n FROM ({REFRESH_CURRENT_LISTS_SQL})
    WHERE NOT {is_blank("title")} GROUP BY ALL
), latest AS ({STREAM_CURRENT_DECISIONS_SQL})
SELECT state, title_key,
    CASE WHEN n IS NULL THEN 'banned_but_unlisted' WHEN is_banned THEN 'confirmed'
         WHEN NOT is_banned THEN 'released_but_listed' ELSE 'no_ruling' END AS finding,
    coalesce(n, 0) AS n_records, review_day, doc_id AS review_doc_id, row_no AS review_row_no
FROM listed FULL JOIN latest USING (state, title_key)
WHERE (n > 0 OR is_banned) AND state IN (SELECT state FROM listed INTERSECT SELECT state FROM latest)"""
