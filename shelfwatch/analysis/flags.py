"""Match titles flagged by volunteers against ban records.

Frequently flagged titles also tend to be frequently banned, so these jobs avoid row-level
many-to-many joins between flags and records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import top_value
from shelfwatch.functions.text import (
    fingerprint,
    normalize_text,
    null_to_empty,
    empty_to_null,
    words,
)
from shelfwatch.operators.records import union_records, with_title_key
from shelfwatch.operators.skew import (
    MINIMUM,
    SUM,
    lookup_join,
    compute_running_totals,
    top_n_per_group,
)
from shelfwatch.scratch import materialize

# When more than this many searches share a rarest word, their second-rarest word is added to the join key.
_MAX_SEARCHES_PER_WORD = 8


def _flagged_records(flags: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records whose title has been flagged, with ``title_key`` added."""
    flagged_titles = with_title_key(flags).select("title_key").distinct()
    return lookup_join(
        with_title_key(records), flagged_titles, ["title_key"], "left_semi"
    )


def _state_join_key(state: Column) -> Column:
    """Build a join key for a specific state, or for all states when ``state`` is null."""
    return F.coalesce(F.concat(F.lit("in "), state), F.lit("anywhere"))


def flagged_title_matches(flags: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records and states that ban each flag's title, and find the most common rejection reason.

    Each title is pre-aggregated per state and across all states, then joined to the flags.
    """
    counts = (
        _flagged_records(flags, records)
        .groupBy("title_key", "state", "rejection_reason")
        .count()
    )
    counts = materialize(
        counts.withColumn(
            "rejection_reason", empty_to_null(normalize_text("rejection_reason"))
        )
    )
    scoped = counts.withColumn(
        "scope",
        F.explode(
            F.array(_state_join_key(F.col("state")), _state_join_key(F.lit(None)))
        ),
    )
    keys = ["title_key", "scope"]
    totals = scoped.groupBy(*keys).agg(
        F.sum("count").alias("n_records"), F.count_distinct("state").alias("n_states")
    )
    top_reasons = (
        scoped.groupBy(*keys, "rejection_reason")
        .agg(F.sum("count").alias("count"))
        .groupBy(*keys)
        .agg(top_value("rejection_reason", "count").alias("top_reason"))
    )
    keyed_flags = flags.select(
        "flag_id",
        null_to_empty(normalize_text("title")).alias("title_key"),
        _state_join_key(F.col("state")).alias("scope"),
    )
    return (
        lookup_join(keyed_flags, totals.join(top_reasons, keys), keys)
        .fillna(0, ["n_records", "n_states"])
        .drop(*keys)
    )


def flag_alerts(flags: DataFrame, records: DataFrame) -> DataFrame:
    """For each flag and state, count the matching records submitted since the flag and return the earliest.

    Flags and records are unioned into one timeline per title and state. In reverse chronological order,
    the running totals at a flag cover exactly the records submitted at or after it.
    """
    keys = ["title_key", "state"]
    submissions = materialize(
        _flagged_records(flags, records)
        .groupBy(*keys, F.col("submitted_at").alias("moment"))
        .agg(F.count("*").alias("n_records"), F.min("record_id").alias("record_id"))
        .select(
            *keys,
            "moment",
            "n_records",
            F.struct("moment", "record_id").alias("earliest"),
        )
    )
    flag_events = with_title_key(flags).withColumnsRenamed(
        {"state": "state_meant", "flagged_at": "moment"}
    )
    latest_submissions = submissions.groupBy(*keys).agg(
        F.max("moment").alias("last_arrival")
    )
    matched_flags = lookup_join(flag_events, latest_submissions, ["title_key"], "inner")
    triggered_flags = matched_flags.where(
        "moment <= last_arrival and (state_meant is null or state_meant = state)"
    )
    timeline = union_records(
        submissions, triggered_flags.select(*keys, "moment", "flag_id")
    )
    newest_first = [F.desc("moment"), F.asc_nulls_first("flag_id")]
    return (
        compute_running_totals(
            timeline, keys, newest_first, {"n_records": SUM, "earliest": MINIMUM}
        )
        .where(F.isnotnull("flag_id"))
        .select(
            "flag_id",
            "state",
            "earliest.record_id",
            F.col("earliest.moment").alias("submitted_at"),
            "n_records",
        )
    )


def _with_rarest_words(searches: DataFrame, postings: DataFrame) -> DataFrame:
    """Find each search's rarest ``word`` and ``second`` rarest. Searches with an unindexed word are dropped."""
    search_terms = searches.select(
        "search_id",
        F.size("wanted").alias("n_wanted"),
        F.explode("wanted").alias("word"),
    )
    return (
        lookup_join(search_terms, postings.groupBy("word").count(), ["word"], "inner")
        .groupBy("search_id", "n_wanted")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "by_rarity"
            )
        )
        .where(F.size("by_rarity") == F.col("n_wanted"))
        .select(
            "search_id",
            F.get("by_rarity", 0).alias("word"),
            F.coalesce(F.get("by_rarity", 1), F.get("by_rarity", 0)).alias("second"),
        )
    )


def _candidate_titles(searches: DataFrame, titles: DataFrame) -> DataFrame:
    """Join each search to titles on its rarest word, or on its two rarest if many searches share the first."""
    postings = titles.select("title_id", F.explode("words").alias("word"))
    search_keys = materialize(_with_rarest_words(searches, postings))
    hot_words = (
        search_keys.groupBy("word")
        .count()
        .where(F.col("count") > _MAX_SEARCHES_PER_WORD)
        .select("word")
    )
    by_one_word = lookup_join(
        postings,
        lookup_join(search_keys, hot_words, ["word"], "left_anti"),
        ["word"],
        "inner",
    )

    hot_searches = lookup_join(search_keys, hot_words, ["word"], "left_semi")
    first_postings = lookup_join(postings, hot_words, ["word"], "left_semi")
    second_postings = lookup_join(
        postings.toDF("title_id", "second"),
        hot_searches.select("second").distinct(),
        ["second"],
        "inner",
    )
    by_two_words = lookup_join(
        first_postings.join(second_postings, "title_id"),
        hot_searches,
        ["word", "second"],
        "inner",
    )
    return by_one_word.unionByName(by_two_words).select("search_id", "title_id")


def search_flagged_titles(
    flags: DataFrame, records: DataFrame, n: int = 5
) -> DataFrame:
    """For each flag, return the ``n`` closest banned titles that contain all of its words, in any order.

    Flags with the same words are deduplicated into one search, and each title is checked only against
    the few searches whose rarest words it contains.
    """
    flag_searches = flags.select(
        "flag_id", F.sort_array(words(F.lower(null_to_empty("title")))).alias("wanted")
    )
    flag_searches = materialize(
        flag_searches.withColumn("search_id", fingerprint("wanted"))
    )
    searches = flag_searches.select("search_id", "wanted").distinct()
    title_stats = (
        with_title_key(records)
        .groupBy("title_key")
        .agg(F.count_distinct("state").alias("n_states"))
    )
    titles = materialize(
        title_stats.withColumns(
            {"title_id": F.monotonically_increasing_id(), "words": words("title_key")}
        )
    )

    candidates = lookup_join(
        _candidate_titles(searches, titles), searches, ["search_id"], "inner"
    )
    hits = (
        lookup_join(candidates, titles, ["title_id"], "inner")
        .where(F.size(F.array_except("wanted", "words")) == 0)
        .select(
            "search_id",
            "title_key",
            (F.size("words") - F.size("wanted")).alias("n_extra_words"),
            "n_states",
        )
    )
    top_hits = top_n_per_group(
        hits, ["search_id"], ["n_extra_words", F.desc("n_states"), "title_key"], n
    )
    results = lookup_join(flag_searches, top_hits, ["search_id"], "inner")
    return results.select("flag_id", "place", "title_key", "n_extra_words", "n_states")
