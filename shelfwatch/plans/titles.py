"""Queries on which titles are banned, and where."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis import copied_lists, estimates, overlap, titles, variants
from shelfwatch.plans.sql_fragments import (
    KEYED_RECORDS_CTE,
    MONTH,
    RULINGS_CTE,
    normalize_key,
    squish,
    words,
)
from shelfwatch.scratch import scratch_folder
from shelfwatch.sources.folders import publish_table
from shelfwatch.sources.tables import read_table, read_tables


def most_banned_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 titles, ranked by the number of states that ban them."""
    return titles.most_banned_titles(read_table(spark, data_dir, "submitted_records"))


MOST_BANNED_TITLES_SQL = f"""
WITH {KEYED_RECORDS_CTE},
spellings AS (
    SELECT title_key, first(spelling ORDER BY n DESC, spelling) AS title
    FROM (SELECT title_key, {squish("title")} AS spelling, count(*) AS n FROM keyed GROUP BY ALL) GROUP BY title_key
),
reach AS (
    SELECT title_key, count(DISTINCT state) AS n_states, count(DISTINCT doc_id) AS n_docs, count(*) AS n_records,
        list_sort(list(DISTINCT state)) AS states
    FROM keyed GROUP BY title_key
)
SELECT title_key, (row_number() OVER (ORDER BY n_states DESC, n_docs DESC, title_key))::INT AS place,
    title, n_states, n_docs, n_records, states
FROM reach JOIN spellings USING (title_key) QUALIFY place <= 100"""


def single_state_bans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles banned in exactly one state, with the number of other states that allowed them."""
    return titles.single_state_bans(
        *read_tables(spark, data_dir, "submitted_records", "review_rows")
    )


SINGLE_STATE_BANS_SQL = f"""
WITH {KEYED_RECORDS_CTE}, {RULINGS_CTE},
lone AS (
    SELECT title_key, min(state) AS state, count(*) AS n_records, count(DISTINCT doc_id) AS n_docs
    FROM keyed GROUP BY title_key HAVING count(DISTINCT keyed.state) = 1
)
SELECT *, (
    SELECT count(DISTINCT r.state) FROM rulings r
    WHERE r.title_key = lone.title_key AND r.state <> lone.state AND NOT is_banned
) AS n_states_allowing
FROM lone"""


def periodical_issue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate banned issues by periodical."""
    return titles.periodical_issue_rollup(
        read_table(spark, data_dir, "submitted_records")
    )


PERIODICAL_ISSUE_ROLLUP_SQL = f"""
WITH {KEYED_RECORDS_CTE},
issues AS (
    SELECT *, trim(regexp_replace(title_key, '(?i)([,;#“-]| {MONTH}([ ,/]|$)).*', '')) AS periodical
    FROM keyed WHERE {normalize_key("publication_type")} IN ('periodical', 'magazine', 'newsletter')
)
SELECT periodical, count(DISTINCT title_key) AS n_issues, count(DISTINCT state) AS n_states, count(*) AS n_records,
    first(state ORDER BY in_state DESC, state) AS top_state
FROM (SELECT *, count(DISTINCT title_key) OVER (PARTITION BY periodical, state) AS in_state FROM issues)
WHERE periodical <> '' GROUP BY periodical"""


def series_ban_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of known volumes banned per series and state."""
    return titles.series_ban_coverage(read_table(spark, data_dir, "submitted_records"))


SERIES_BAN_COVERAGE_SQL = f"""
WITH {KEYED_RECORDS_CTE},
volumes AS (
    SELECT state, title_key, split_part(title_key, ': ', 1) AS series_key,
        count(DISTINCT title_key) OVER (PARTITION BY series_key) AS n_known
    FROM keyed WHERE contains(title_key, ': ') AND ends_with(series_key, ' series')
)
SELECT series_key, state, count(DISTINCT title_key) AS n_volumes, n_known, n_volumes / n_known AS coverage,
    n_volumes = n_known AS bans_all
FROM volumes GROUP BY series_key, state, n_known"""


def title_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of the banned titles, and return summary statistics per word."""
    postings_df = titles.title_postings(
        read_table(spark, data_dir, "submitted_records")
    ).sortWithinPartitions("word")
    return titles.summarise_titles(
        publish_table(postings_df, scratch_folder(spark, "index"), "title_words"),
        "word",
    )


TITLE_WORD_INDEX_SQL = f"""
WITH {KEYED_RECORDS_CTE},
counted AS (SELECT title_key, state, count(*) OVER (PARTITION BY title_key) AS n FROM keyed)
SELECT word, count(DISTINCT title_key) AS n_titles, count(*) AS n_records, count(DISTINCT state) AS n_states,
    first(title_key ORDER BY n DESC, title_key) AS top_title
FROM (SELECT *, unnest({words("title_key")}) AS word FROM counted) GROUP BY word"""


def state_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of banned titles for each pair of states."""
    return overlap.state_overlap(read_table(spark, data_dir, "submitted_records"))


STATE_LIST_OVERLAP_SQL = f"""
WITH {KEYED_RECORDS_CTE}, sets AS (SELECT state, list(DISTINCT title_key) AS titles FROM keyed GROUP BY state)
SELECT a.state AS state_a, b.state AS state_b, len(a.titles) AS n_a, len(b.titles) AS n_b,
    len(list_intersect(a.titles, b.titles)) AS n_shared, n_shared / (n_a + n_b - n_shared) AS jaccard
FROM sets a JOIN sets b ON a.state < b.state"""


def similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate ban lists, where one was likely copied from the other."""
    return copied_lists.similar_lists(
        *read_tables(spark, data_dir, "submitted_records", "deliveries")
    )


SIMILAR_LISTS_SQL = f"""
WITH {KEYED_RECORDS_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, list_id, title_key FROM keyed JOIN deliveries USING (doc_id)) QUALIFY size >= 5
)
SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS n_shared, n_shared / (a.size + b.size - n_shared) AS jaccard
FROM members a JOIN members b USING (title_key) WHERE a.doc_id < b.doc_id AND a.list_id <> b.list_id
GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 10 * n_shared >= 7 * (a.size + b.size - n_shared)"""


def title_variant_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants and map each title to the most frequent one in its cluster."""
    return variants.title_variant_clusters(
        read_table(spark, data_dir, "submitted_records")
    )


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct banned titles per state, per year and overall."""
    return estimates.approx_distinct_titles(
        read_table(spark, data_dir, "submitted_records")
    )
