"""Data quality and coverage queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis import intake, quality
from shelfwatch.plans.sql_fragments import (
    RECORD_COLUMNS_SQL,
    KEYED_RECORDS_CTE,
    date_shape,
    parse_date,
    normalize_key,
    is_blank,
    squish,
    to_utc,
)
from shelfwatch.sources.tables import read_table, read_tables


def suspect_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with likely title or author parsing errors."""
    return quality.suspect_records(read_table(spark, data_dir, "submitted_records"))


SUSPECT_RECORDS_SQL = rf"""
SELECT record_id, state,
    if(len(regexp_extract_all(t, '"')) % 2 = 1 OR len(regexp_extract_all(t, '“')) <> len(regexp_extract_all(t, '”')),
        ['unbalanced_quotes'], [])
    || if(a <> '' AND contains(t, ' by ' || a), ['author_in_title'], [])
    || if(regexp_matches(t, '[,;/-]$'), ['dangling_punctuation'], [])
    || if(regexp_matches(a, 'published|\d{{4}}'), ['date_in_author'], [])
    || if(length(t) > 200, ['long_title'], []) AS issues
FROM (SELECT *, coalesce({normalize_key("title")}, '') AS t, coalesce({normalize_key("author")}, '') AS a FROM submitted_records)
WHERE len(issues) > 0"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of the five record columns per state."""
    return quality.field_completeness(read_table(spark, data_dir, "submitted_records"))


FIELD_COMPLETENESS_SQL = f"""
SELECT state, field, count(*) AS n_records, count(filled) AS n_filled, count(filled) / count(*) AS filled_share,
    count(DISTINCT filled) AS n_distinct, max(length(filled))::INT AS max_chars
FROM (
    SELECT state, field, if({is_blank("value")}, NULL, value) AS filled
    FROM submitted_records UNPIVOT INCLUDE NULLS (value FOR field IN ({RECORD_COLUMNS_SQL}))
) GROUP BY ALL"""


def fill_missing_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing authors using the most common author among records with the same title."""
    return quality.suggest_missing_authors(
        read_table(spark, data_dir, "submitted_records")
    )


FILL_MISSING_AUTHORS_SQL = f"""
WITH {KEYED_RECORDS_CTE},
votes AS (
    SELECT title_key, {squish("author")} AS suggested_author, count(*) AS n_votes
    FROM keyed WHERE NOT {is_blank("author")} GROUP BY ALL
),
winners AS (
    SELECT *, n_votes / sum(n_votes) OVER (PARTITION BY title_key) AS vote_share FROM votes
    QUALIFY row_number() OVER (PARTITION BY title_key ORDER BY n_votes DESC, suggested_author) = 1
)
SELECT record_id, winners.* FROM keyed JOIN winners USING (title_key) WHERE {is_blank("author")}"""


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile review date formats per state and count invalid dates."""
    return intake.date_format_profile(read_table(spark, data_dir, "review_rows"))


DATE_FORMAT_PROFILE_SQL = f"""
WITH shaped AS (
    SELECT state, {date_shape("tidy_date")} AS shape, {parse_date("tidy_date")} AS review_day
    FROM (SELECT DISTINCT *, {squish("reviewed")} AS tidy_date FROM review_rows)
)
SELECT state, shape, count(*) AS n_rows,
    count(*) FILTER (review_day IS NULL AND shape NOT IN ('missing', 'year', 'other')) AS n_impossible,
    count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM shaped GROUP BY state, shape"""


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each state's lists were requested, received and cleaned."""
    return intake.request_coverage(
        *read_tables(
            spark, data_dir, "prison_systems", "deliveries", "submitted_records"
        )
    )


REQUEST_COVERAGE_SQL = f"""
SELECT state, state_name, request_status, count(doc_id) AS n_docs, count(DISTINCT list_id) AS n_lists,
    count(n) AS n_cleaned_docs, coalesce(sum(n), 0)::BIGINT AS n_records,
    min({to_utc("received_at")})::DATE AS first_received_on, (first_received_on - requested_on)::INT AS days_waited,
    (request_status IS NOT DISTINCT FROM 'received') <> (n_docs > 0) AS status_stale
FROM prison_systems FULL JOIN deliveries USING (state)
LEFT JOIN (SELECT doc_id, count(*) AS n FROM submitted_records GROUP BY doc_id) USING (doc_id)
GROUP BY state, state_name, request_status, requested_on"""
