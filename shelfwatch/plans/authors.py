"""Queries on the authors of banned publications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis import authors
from shelfwatch.plans.sql_fragments import KEYED_RECORDS_CTE, SPACE, normalize_key
from shelfwatch.sources.tables import read_table

_CREDITS = f"""{KEYED_RECORDS_CTE},
credits AS (
    SELECT DISTINCT record_id, state, title_key, trim(piece) AS author_key
    FROM (SELECT *, unnest(regexp_split_to_array({normalize_key("author")}, ';|&| and ')) AS piece FROM keyed)
    WHERE author_key <> ''
)"""


def top_authors_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors per state by number of banned titles."""
    return authors.top_authors_per_state(
        read_table(spark, data_dir, "submitted_records")
    )


TOP_AUTHORS_PER_STATE_SQL = f"""
WITH {_CREDITS}
SELECT state, author_key,
    (row_number() OVER (PARTITION BY state ORDER BY n_titles DESC, n_records DESC, author_key))::INT AS place,
    n_titles, n_records
FROM (SELECT state, author_key, count(DISTINCT title_key) AS n_titles, count(*) AS n_records FROM credits GROUP BY ALL)
QUALIFY place <= 10"""


def coauthor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group banned authors by connected component of the co-authorship graph."""
    return authors.coauthor_groups(read_table(spark, data_dir, "submitted_records"))


COAUTHOR_GROUPS_SQL = f"""
WITH RECURSIVE {_CREDITS},
links AS (SELECT DISTINCT x.author_key AS a, y.author_key AS b FROM credits x JOIN credits y USING (record_id)),
reached(author_key, origin) AS (
    SELECT a, a FROM links UNION SELECT b, origin FROM reached JOIN links ON a = author_key WHERE origin < b
),
members AS (SELECT author_key, min(origin) AS group_key FROM reached GROUP BY author_key),
sizes AS (
    SELECT group_key, count(DISTINCT author_key) AS n_authors, count(DISTINCT title_key) AS n_titles
    FROM members JOIN credits USING (author_key) GROUP BY group_key
)
SELECT * FROM members JOIN sizes USING (group_key)"""


def resolve_author_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize author names across states, handling both "Last, First" and comma-separated author lists."""
    return authors.resolve_author_names(
        read_table(spark, data_dir, "submitted_records")
    )


RESOLVE_AUTHOR_NAMES_SQL = f"""
WITH pieces AS (
    SELECT record_id, state, trim(raw, ' ,"') AS piece, [trim(part, ' ') FOR part IN string_split(piece, ',')] AS parts
    FROM (
        SELECT *, regexp_replace(nfc_normalize(lower(author)), '{SPACE}+', ' ', 'g') AS folded,
            unnest(regexp_split_to_array(folded, ';|&| and ')) AS raw
        FROM submitted_records
    )
    WHERE piece <> ''
),
known AS (SELECT coalesce(list(DISTINCT piece), []) AS names FROM pieces WHERE len(parts) = 1),
credits AS (
    SELECT DISTINCT record_id, state, unnest(CASE
        WHEN len(parts) = 2 AND list_contains(names, parts[2] || ' ' || parts[1]) THEN [parts[2] || ' ' || parts[1]]
        WHEN list_has_all(names, parts) THEN parts ELSE [piece] END) AS author_key
    FROM pieces, known
)
SELECT record_id, author_key, count(*) OVER same_name AS n_records, count(DISTINCT state) OVER same_name AS n_states
FROM credits WINDOW same_name AS (PARTITION BY author_key)"""
