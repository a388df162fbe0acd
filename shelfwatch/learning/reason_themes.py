"""Cluster differently worded rejection reasons into themes, without a predefined number of clusters.

Reasons are linked when they share terms or when a state cites them under the same rule code.
This forms a bipartite graph of rules and terms, over which theme labels spread by weighted voting (label
propagation; Raghavan, Albert and Kumara, 2007). Every step is a join and an aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analysis.reasons import cited_reasons
from shelfwatch.functions.aggregates import top_value
from shelfwatch.functions.text import fingerprint, empty_to_null, remove
from shelfwatch.operators.skew import lookup_join
from shelfwatch.schemas import UNKNOWN
from shelfwatch.scratch import materialize, store

# Matches "rule 32.9", "b1" or "§ 4.2" at the start of a normalized reason.
_RULE_CODE = r"\A(?:(?:rule|policy|section|§) ?)?[a-z]{0,3}[0-9][0-9a-z.]*"
# Matches a quotation and its introductory clause, which describe the publication rather than the rule.
_QUOTED_NOTE = r',[^,"“]*+["“][^"”]*+["”]?'

_RULE_KEY = ("state", "rule")


def _reasons_with_terms(records: DataFrame) -> DataFrame:
    """Return each state's reasons with their ``terms`` and their ``wording`` and ``rule`` fingerprints.

    A reason with no rule code is treated as its own rule.
    """
    wording = F.regexp_replace(remove("reason", _RULE_CODE), _QUOTED_NOTE, " ")
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    content_words = F.array_except(
        F.regexp_extract_all(wording, F.lit(r"\p{L}{2,}"), 0), stop_words
    )
    stems = F.array_distinct(
        F.transform(content_words, lambda word: remove(word, r"(?<=..[^isu])s\z"))
    )
    rule = fingerprint(
        F.coalesce(empty_to_null(F.regexp_extract("reason", _RULE_CODE, 0)), "reason")
    )
    reasons = (
        cited_reasons(records)
        .drop("n_first")
        .withColumns({"rule": rule, "terms": stems})
    )
    return reasons.withColumn("wording", fingerprint("terms"))


def _weighted_links(reasons: DataFrame) -> DataFrame:
    """Build rule-to-term edges with their ``weight`` and the term's ``reach`` (its total weight over all rules).

    An edge's weight is its citation count, discounted by how common the term is in a state's reasons.
    Boilerplate such as "contains" appears in all of them and gets almost no weight. Weights are integers,
    so vote totals do not depend on aggregation order.
    """
    reason_terms = reasons.withColumn("term", F.explode("terms"))
    edges = reason_terms.groupBy(*_RULE_KEY, "term").agg(
        F.sum("n_records").alias("n_cited")
    )
    state_totals = reasons.groupBy("state").agg(F.sum("n_records").alias("n_all"))
    term_counts = lookup_join(
        reason_terms.groupBy("state", "term").agg(F.sum("n_records").alias("n")),
        state_totals,
        ["state"],
    )
    specificity = F.floor(100 * (1 - F.sum("n") / F.sum("n_all")) ** 2) + 1
    term_weights = term_counts.groupBy("term").agg(
        specificity.alias("worth"), (specificity * F.sum("n")).alias("reach")
    )
    return lookup_join(edges, term_weights, ["term"]).selectExpr(
        *_RULE_KEY, "term", "n_cited * worth as weight", "reach"
    )


def _weighted_vote(votes: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's highest-weighted ``theme``, with its percentage of the vote as ``majority``."""
    totals = votes.groupBy(*group_keys, "theme").agg(F.sum("weight").alias("weight"))
    vote_share = F.ceil(100 * F.max("weight") / F.sum("weight"))
    return totals.groupBy(*group_keys).agg(
        top_value("theme", "weight").alias("theme"), vote_share.alias("majority")
    )


def _propagate_themes(edges: DataFrame) -> DataFrame:
    """Seed each rule with its top term by ``weight * reach``, then alternately update term and rule themes.

    Iteration stops at the first repeated assignment, which indicates convergence or a cycle.
    """
    seed_score = F.col("weight").cast("double") * F.col("reach")
    rule_themes = edges.groupBy(*_RULE_KEY).agg(
        top_value("term", seed_score).alias("theme")
    )
    seen_checksums = set()
    while True:
        term_themes = store(
            _weighted_vote(lookup_join(edges, rule_themes, _RULE_KEY), ["term"]),
            "term-themes",
        )
        checksum = term_themes.agg(F.bit_xor(F.xxhash64(*term_themes.columns))).first()
        if checksum in seen_checksums:
            return term_themes
        seen_checksums.add(checksum)
        votes = lookup_join(edges, term_themes, ["term"]).withColumn(
            "weight", F.col("weight") * F.col("majority")
        )
        rule_themes = _weighted_vote(votes, _RULE_KEY)


def reason_themes(records: DataFrame) -> DataFrame:
    """Return one row per ``state`` and ``reason`` with its ``n_records`` and its ``theme``, named after a keyword.

    A reason's theme is determined by its terms, so identical wording gets the same theme in every state.
    Terms that are split across themes are down-weighted.
    """
    reasons = materialize(_reasons_with_terms(records))
    term_themes = _propagate_themes(materialize(_weighted_links(reasons)))
    terms = reasons.select("wording", F.explode("terms").alias("term")).distinct()
    votes = lookup_join(terms, term_themes, ["term"]).withColumn(
        "weight", F.col("majority") * F.col("majority")
    )
    with_themes = lookup_join(
        reasons, _weighted_vote(votes, ["wording"]), ["wording"]
    ).fillna({"theme": UNKNOWN})
    return with_themes.select("state", "reason", "theme", "n_records")
