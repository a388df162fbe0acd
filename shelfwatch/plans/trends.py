"""Queries on bans and rulings over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis import estimates, reviews, trends
from shelfwatch.plans.sql_fragments import (
    KEYED_RECORDS_CTE,
    RULINGS_CTE,
    normalize_key,
    is_blank,
    is_valid_date,
)
from shelfwatch.sources.tables import read_table, read_tables

_FIRST_YEARS = f"""{KEYED_RECORDS_CTE},
first_years AS (
    SELECT title_key, state, min(date[:4])::INT AS first_year
    FROM keyed WHERE {is_valid_date("date")} AND starts_with(date, '20') GROUP BY ALL
)"""


def ban_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bans by state, year and type, with subtotals and a grand total."""
    return trends.ban_counts_rollup(read_table(spark, data_dir, "submitted_records"))


BAN_COUNTS_ROLLUP_SQL = f"""
WITH listed AS (
    SELECT state AS s, if({is_valid_date("date")}, date[:4], 'unknown') AS y,
        coalesce(nullif({normalize_key("publication_type")}, ''), 'unknown') AS p, title, author
    FROM submitted_records
)
SELECT (3 - grouping(s) - grouping(y) - grouping(p))::INT AS level, coalesce(s, 'all') AS state,
    coalesce(y, 'all') AS ban_year, coalesce(p, 'all') AS publication_type, count(*) AS n_records,
    count(DISTINCT nullif({normalize_key("title")}, '')) AS n_titles, count(*) FILTER ({is_blank("author")}) AS n_without_author
FROM listed GROUP BY ROLLUP (s, y, p) HAVING count(*) > 0"""


def ban_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which state banned each title first, and how many years later the others followed."""
    return trends.ban_spread(read_table(spark, data_dir, "submitted_records"))


BAN_SPREAD_SQL = f"""
WITH {_FIRST_YEARS}
SELECT title_key, own.state, own.first_year, own.first_year - min(other.first_year) AS years_after_first,
    count(*) FILTER (other.first_year < own.first_year) AS n_earlier_states
FROM first_years own JOIN first_years other USING (title_key)
GROUP BY title_key, own.state, own.first_year HAVING count(*) > 1"""


def yearly_ban_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count newly banned titles per state and year."""
    return trends.yearly_ban_trend(read_table(spark, data_dir, "submitted_records"))


YEARLY_BAN_TREND_SQL = f"""
WITH {_FIRST_YEARS},
years AS (
    SELECT state, unnest(generate_series(min(first_year), max(first_year)))::INT AS ban_year
    FROM first_years GROUP BY state
)
SELECT state, ban_year, count(*) FILTER (first_year = ban_year) AS n_new,
    count(*) FILTER (first_year <= ban_year) AS n_total,
    if(ban_year > min(first_year), n_new - count(*) FILTER (first_year = ban_year - 1), NULL) AS change
FROM years JOIN first_years USING (state) GROUP BY state, ban_year"""


def list_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles added or removed between consecutive editions of each list."""
    return trends.edition_changes(
        *read_tables(spark, data_dir, "submitted_records", "deliveries")
    )


LIST_EDITION_CHANGES_SQL = f"""
WITH {KEYED_RECORDS_CTE},
pairs AS (
    SELECT doc_id, list_id, lag(doc_id) OVER (PARTITION BY list_id ORDER BY received_at, doc_id) AS previous_doc_id
    FROM deliveries SEMI JOIN submitted_records USING (doc_id)
    WHERE list_id IS NOT NULL QUALIFY previous_doc_id IS NOT NULL
),
newer AS (SELECT p.doc_id, title_key, list_id, previous_doc_id FROM pairs p JOIN keyed k ON k.doc_id = p.doc_id),
older AS (SELECT p.doc_id, title_key, list_id, previous_doc_id FROM pairs p JOIN keyed k ON k.doc_id = previous_doc_id)
SELECT *, 'added' AS change FROM (FROM newer EXCEPT FROM older)
UNION ALL SELECT *, 'removed' FROM (FROM older EXCEPT FROM newer)"""


def ban_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ban periods for each state and publication."""
    return reviews.ban_periods(read_table(spark, data_dir, "review_rows"))


BAN_PERIODS_SQL = f"""
WITH {RULINGS_CTE},
days AS (
    SELECT state, title_key, review_day, bool_or(is_banned) AS is_ban_day
    FROM rulings WHERE review_day IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, count(*) FILTER (NOT is_ban_day) OVER (
        PARTITION BY state, title_key ORDER BY review_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS period_no
    FROM days
)
SELECT state, title_key, min(review_day) AS start_day, max(review_day) FILTER (NOT is_ban_day) AS end_day,
    count(*) FILTER (is_ban_day) AS n_ban_days
FROM numbered GROUP BY state, title_key, period_no HAVING n_ban_days > 0"""


def conflicting_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find publications that have been both banned and allowed."""
    return reviews.conflicting_decisions(read_table(spark, data_dir, "review_rows"))


CONFLICTING_DECISIONS_SQL = f"""
WITH {RULINGS_CTE},
sides AS (
    SELECT *, bool_and(is_banned) OVER in_state AS only_bans, NOT bool_or(is_banned) OVER in_state AS only_releases
    FROM rulings WINDOW in_state AS (PARTITION BY title_key, state)
)
SELECT title_key, count(*) FILTER (is_banned) AS n_bans, count(*) FILTER (NOT is_banned) AS n_releases,
    count(DISTINCT state) FILTER (only_bans) AS n_states_ban_only,
    count(DISTINCT state) FILTER (only_releases) AS n_states_release_only,
    count(DISTINCT state) FILTER (NOT only_bans AND NOT only_releases) AS n_states_both
FROM sides GROUP BY title_key HAVING n_bans > 0 AND n_releases > 0"""


def approx_frequent_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently reviewed publications, with approximate counts."""
    return estimates.approx_frequent_publications(
        read_table(spark, data_dir, "review_rows")
    )


def approx_ban_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ban age quantiles per state, as of the time each list was received."""
    return estimates.approx_ban_age_quantiles(
        *read_tables(spark, data_dir, "submitted_records", "deliveries")
    )
