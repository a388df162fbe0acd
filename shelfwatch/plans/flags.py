"""Queries that look up the titles flagged by volunteers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis import flags
from shelfwatch.plans.sql_fragments import KEYED_RECORDS_CTE, normalize_key, words
from shelfwatch.sources.tables import read_tables


def flagged_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching ban records and states per flagged title, with the most common rejection reason."""
    return flags.flagged_title_matches(
        *read_tables(spark, data_dir, "flagged_titles", "submitted_records")
    )


FLAGGED_TITLE_MATCHES_SQL = f"""
WITH {KEYED_RECORDS_CTE},
matches AS (
    SELECT flag_id, k.state, nullif({normalize_key("rejection_reason")}, '') AS reason,
        count(reason) OVER (PARTITION BY flag_id, reason) AS n_citing
    FROM flagged_titles f JOIN keyed k ON title_key = {normalize_key("f.title")} WHERE f.state IS NULL OR f.state = k.state
)
SELECT flag_id, count(m.state) AS n_records, count(DISTINCT m.state) AS n_states,
    first(reason ORDER BY n_citing DESC, reason) AS top_reason
FROM flagged_titles LEFT JOIN matches m USING (flag_id) GROUP BY flag_id"""


def search_flagged_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each flagged title, return the five closest banned titles that contain all of its words."""
    return flags.search_flagged_titles(
        *read_tables(spark, data_dir, "flagged_titles", "submitted_records")
    )


SEARCH_FLAGGED_TITLES_SQL = f"""
WITH {KEYED_RECORDS_CTE},
titles AS (SELECT title_key, count(DISTINCT state) AS n_states, {words("title_key")} AS has FROM keyed GROUP BY ALL),
asked AS (SELECT flag_id, {words("lower(title)")} AS wanted FROM flagged_titles),
hits AS (
    SELECT flag_id, title_key, (n_has - n_wanted)::INT AS n_extra_words, n_states
    FROM (SELECT flag_id, len(wanted) AS n_wanted, unnest(wanted) AS word FROM asked)
    JOIN (SELECT title_key, n_states, len(has) AS n_has, unnest(has) AS word FROM titles) USING (word)
    GROUP BY flag_id, title_key, n_has, n_wanted, n_states HAVING count(*) = n_wanted
)
SELECT flag_id,
    (row_number() OVER (PARTITION BY flag_id ORDER BY n_extra_words, n_states DESC, title_key))::INT AS place,
    title_key, n_extra_words, n_states
FROM hits QUALIFY place <= 5"""
