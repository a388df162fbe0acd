"""Queries on the rejection reasons cited by states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis import reasons
from shelfwatch.learning.reason_themes import reason_themes
from shelfwatch.plans.sql_fragments import normalize_key
from shelfwatch.sources.tables import read_table


def rejection_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by state and rejection reason."""
    return reasons.rejection_reason_counts(
        read_table(spark, data_dir, "submitted_records")
    )


REJECTION_REASON_COUNTS_SQL = f"""
WITH cited AS (
    SELECT DISTINCT record_id, state, {normalize_key("regexp_replace(piece, '[(][^()]*[)]', '', 'g')")} AS reason
    FROM (SELECT *, unnest(string_split(rejection_reason, ';')) AS piece FROM submitted_records) WHERE reason <> ''
)
SELECT state, reason, count(*) AS n_records, count(*) / n_citing AS share
FROM (SELECT *, count(DISTINCT record_id) OVER (PARTITION BY state) AS n_citing FROM cited)
GROUP BY state, reason, n_citing"""


def cluster_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each state's rejection reasons into themes shared across states."""
    return reason_themes(read_table(spark, data_dir, "submitted_records"))
