"""Quality filters with a statistical bound on the false rejection rate.

Each rule rejects documents whose signal exceeds a cutoff. Cutoffs are calibrated per stratum on a dedicated
labelled holdout set. Its n good documents partition the signal space into n + 1 statistically equivalent
blocks (Wald 1943; Tukey, "Non-parametric estimation II", 1947). The probability that b blocks cover more than
a fraction r of all good text is the binomial tail P(Bin(n, r) < b). Calibration has three steps:

1. Divide the allowed failure probability among the strata (Bonferroni correction).
2. Compute each stratum's block budget from the exact binomial tail.
3. Allocate the blocks to the rules. A rule with j blocks must reject fewer than j good labelled
   documents, which accounts for testing multiple rules on the same labels.

The bound holds simultaneously for all rules, strata and eligible cutoffs, so the best cutoff can be selected.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import let
from shelfwatch.functions.text import (
    ColumnOrName,
    to_column,
    fingerprint,
    null_to_empty,
)
from shelfwatch.llm.expressions import (
    SPACE,
    WORD,
    int_div,
    total,
    sliding_ngrams,
    words,
)
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize, materialize_and_count, store

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Signals are ratios quantized to this many steps, which keeps the histogram small for any number of labels.
LEVELS = 1000
LONG_TEXT_BYTES = 512 << 10

_SYMBOL = r"[#*$%&|<>]"
# Long texts are split into chunks of this many words, and separately into chunks of this many lines.
_CHUNK_ITEMS = 1024


class RiskBound(NamedTuple):
    """Limit every stratum's false rejection rate to ``false_rejection``, with probability ``confidence``.

    The bound applies to good documents that pass the base rules and assumes the labelled ones are a random sample.
    Within the bound, ``good_worth`` is the cost of rejecting a good document relative to accepting a bad one.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    good_worth: float = 25.0


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_trigrams, i - 1)["run"] == entry["run"]) | (
                F.get(sorted_trigrams, i + 1)["run"] == entry["run"]
            )

        positions = F.transform(
            F.filter(sorted_trigrams, is_duplicate),
            lambda entry: F.sequence(entry["at"], entry["at"] + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    def count_from_trigrams(trigrams: Column) -> Column:
        sorted_trigrams = F.sort_array(
            F.transform(
                trigrams,
                lambda trigram, i: F.struct(trigram.alias("run"), i.alias("at")),
            )
        )
        # Distinct hashes imply distinct trigrams, so most texts can skip the sort.
        all_unique = F.size(
            F.array_distinct(F.transform(trigrams, lambda trigram: F.xxhash64(trigram)))
        ) == F.size(trigrams)
        return F.when(all_unique, 0).otherwise(
            let(sorted_trigrams, count_covered_words)
        )

    return let(sliding_ngrams(tokens, 3, F.size(tokens) - 2), count_from_trigrams)


def _counts(text: Column, tokens: Column) -> dict[str, Column]:
    """Return the metrics that are additive across chunks, given a text and its word ``tokens``."""
    return {
        "n_words": F.size(tokens),
        "word_chars": total(F.transform(tokens, lambda word: F.length(word))),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
    }


def _non_blank_lines(text: ColumnOrName) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _measure_in_row(rows: DataFrame) -> DataFrame:
    def compute_metrics(tokens: Column) -> Column:
        metrics = {
            **_counts(F.col("text"), tokens),
            "n_dup_lines": let(
                _non_blank_lines("text"),
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": _count_repeated_words(tokens),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return rows.select(
        "doc_id",
        "stratum",
        F.inline(F.transform(F.array(words("text")), compute_metrics)),
    )


def _count_unrepeated_words(chunks: DataFrame, totals: DataFrame) -> DataFrame:
    """Return ``n_lone`` for each text: the number of words covered only by trigrams that occur once."""
    trigrams = let(
        words(F.concat("piece", "onward")),
        lambda tokens: sliding_ngrams(tokens, 3, F.size(tokens) - 2),
    )
    trigram_rows = chunks.select(
        "key", "piece_no", F.posexplode(trigrams).alias("at", "run")
    )
    start = F.min(F.col("piece_no") * _CHUNK_ITEMS + F.col("at")).alias("start")
    unique_trigrams = (
        trigram_rows.groupBy("key", "run")
        .agg(start, F.count("*").alias("n"))
        .where("n = 1")
    )
    covered_words = unique_trigrams.select(
        "key", F.explode(F.sequence("start", F.col("start") + 2)).alias("word")
    )
    coverage_counts = lookup_join(
        covered_words.groupBy("key", "word").count(), totals, ["key"]
    )
    unrepeated_words = coverage_counts.where(
        "count = least(word, n_words - 3) - greatest(word - 2, 0) + 1"
    )
    return unrepeated_words.groupBy("key").agg(F.count("*").alias("n_lone"))


def _measure_exploded(rows: DataFrame) -> DataFrame:
    """Compute the ``_measure_in_row`` metrics on exploded lines and trigrams, so work is distributed and can spill."""

    def split_into_chunks(pattern: str, *group_names: str) -> DataFrame:
        matches = (
            F.regexp_extract_all("text", F.lit(pattern), n).alias(name)
            for n, name in enumerate(group_names)
        )
        chunks = rows.select(
            "key", F.posexplode(F.arrays_zip(*matches)).alias("piece_no", "groups")
        )
        return materialize(chunks.select("key", "piece_no", "groups.*").distinct())

    quantifier = f"{{1,{_CHUNK_ITEMS}}}+"
    chunks = split_into_chunks(
        rf"\G(?:{SPACE}*+{WORD}+){quantifier}(?=((?:{SPACE}++{WORD}+){{0,2}}))",
        "piece",
        "onward",
    )
    sums = (
        F.sum(count).alias(name)
        for name, count in _counts(F.col("piece"), F.col("found")).items()
    )
    totals = materialize(
        chunks.withColumn("found", words("piece")).groupBy("key").agg(*sums)
    )
    lines = split_into_chunks(rf"(?:[^\n]++\n*+){quantifier}", "piece").select(
        "key", F.explode(_non_blank_lines("piece")).alias("line")
    )
    dup_line_counts = lines.groupBy("key").agg(
        (F.count("*") - F.count_distinct("line")).alias("n_dup_lines")
    )
    counts = totals.join(dup_line_counts, "key").join(
        _count_unrepeated_words(chunks, totals), "key", "left"
    )
    counts = counts.withColumn(
        "n_repeat_words", F.expr("if(n_words < 3, 0, n_words - zeroifnull(n_lone))")
    )
    metrics = lookup_join(rows.drop("text"), counts.drop("n_lone"), ["key"]).drop("key")
    return metrics.fillna(0, metrics.columns[2:])


def compute_quality_metrics(
    docs: DataFrame, stratum: ColumnOrName = "lang", long_bytes: int = LONG_TEXT_BYTES
) -> DataFrame:
    """Compute quality metrics and ``base_failed`` on each row's full ``text``. Counts are 0 for null or blank text.

    Texts up to ``long_bytes`` are processed within their row, without a shuffle. Longer texts would need too much
    memory for that, so they are split into chunks. Both paths produce the same metrics.
    """
    rows = docs.select(
        "doc_id",
        to_column(stratum).alias("stratum"),
        null_to_empty("text").alias("text"),
    )
    is_long = F.octet_length("text") > long_bytes
    metrics = _measure_in_row(rows.where(~is_long))
    long_rows, n_long = materialize_and_count(
        rows.where(is_long).withColumn("key", fingerprint("text"))
    )
    if n_long:
        metrics = metrics.unionByName(_measure_exploded(long_rows))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _quantized_signals() -> dict[str, Column]:
    """Return each rule's signal, quantized from 0 to ``LEVELS``. Earlier rules get priority when labels are scarce."""
    ratios = {
        "symbols": (F.col("n_symbols"), "word_chars"),
        "repeated_words": (F.col("n_repeat_words"), "n_words"),
        "duplicate_lines": (F.col("n_dup_lines"), "n_words"),
        "long_words": (F.col("word_chars") - F.col("n_words"), "word_chars"),
        "short_words": (F.col("n_words"), "word_chars"),
    }
    return {
        rule: int_div(LEVELS * numerator, F.greatest(denominator, F.lit(1)))
        for rule, (numerator, denominator) in ratios.items()
    }


def binomial_tolerance_rank(n: Column, p: float, alpha: float) -> Column:
    """Return the largest b with P(Bin(n, p) < b) <= alpha, summing the exact terms in log space."""

    def make_state(count: Column, log_pmf: Column, log_cdf: Column) -> Column:
        return F.struct(
            count.cast("bigint").alias("count"),
            log_pmf.alias("term"),
            log_cdf.alias("tail"),
        )

    def add_term(acc: Column, _: Column) -> Column:
        log_pmf = acc["term"] + F.log(
            (n - acc["count"]) / (acc["count"] + 1) * p / (1 - p)
        )
        next_state = make_state(
            acc["count"] + 1,
            log_pmf,
            acc["tail"] + F.log1p(F.exp(log_pmf - acc["tail"])),
        )
        return F.when(acc["tail"] <= math.log(alpha), next_state).otherwise(acc)

    # The CDF passes 0.5 by the mean. Two nested loops iterate that far without allocating an array of that length.
    steps = F.sequence(F.lit(0), F.ceil(F.sqrt(n * p + 1)))
    initial_state = make_state(F.lit(0), n * math.log1p(-p), n * math.log1p(-p))
    return F.aggregate(
        steps, initial_state, lambda acc, _: F.aggregate(steps, acc, add_term)
    )["count"]


def select_cutoffs(
    metrics: DataFrame, labels: DataFrame, risk: RiskBound = RiskBound()
) -> DataFrame:
    """Select cutoffs from ``(doc_id, quality)`` labels and return ``stratum, rule, cutoff`` with supporting counts.

    Quality 1 is good and 0 is bad. Other labels are ignored, and an ID with both labels counts as good. A rule is
    omitted for a stratum if there are too few labels to satisfy the risk bound or they show no gain. Ties go to
    the most lenient cutoff. Each cutoff is the midpoint between two adjacent labelled signal values.
    """
    doc_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    holdout = lookup_join(
        metrics.where(~F.col("base_failed")), doc_labels, ["doc_id"], "inner"
    ).distinct()
    levels = _quantized_signals()
    signals = holdout.select(
        "stratum",
        "good",
        F.posexplode(F.array(*levels.values())).alias("rule_no", "level"),
    )
    counts = [
        F.count_if("good").alias("goods"),
        F.count_if(~F.col("good")).alias("bads"),
    ]
    histogram = materialize(signals.groupBy("stratum", "rule_no", "level").agg(*counts))

    # Wrap the stratum in a struct to make a null-safe join key.
    histogram = histogram.withColumn("key", F.struct("stratum"))
    sample_sizes = (
        histogram.where("rule_no = 0")
        .groupBy("key")
        .agg(F.sum("goods").alias("n_good"))
    )
    stratum_alpha = (1 - risk.confidence) / max(sample_sizes.count(), 1)
    budgets = sample_sizes.withColumn(
        "n_blocks",
        binomial_tolerance_rank(F.col("n_good"), risk.false_rejection, stratum_alpha),
    )

    by_level_desc = Window.partitionBy("key", "rule_no").orderBy(F.desc("level"))
    candidates = histogram.withColumns(
        {
            "n_good_rejected": F.sum("goods").over(by_level_desc),
            "n_bad_rejected": F.sum("bads").over(by_level_desc),
            "cutoff": int_div(F.col("level") + F.lead("level").over(by_level_desc), 2),
        }
    ).join(budgets, "key")
    rule_budget = F.ceil((F.col("n_blocks") - F.col("rule_no")) / len(levels))
    gain = F.col("n_bad_rejected") - risk.good_worth * F.col("n_good_rejected")
    eligible = candidates.where((F.col("n_good_rejected") < rule_budget) & (gain > 0))
    best = F.max_by(
        F.struct("cutoff", "n_good", "n_good_rejected", "n_bad_rejected"),
        F.struct(gain, "cutoff"),
    )
    rule = F.get(F.lit(list(levels)), "rule_no").alias("rule")
    return (
        eligible.groupBy("stratum", rule)
        .agg(best.alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the ``kept`` flag and ``failed_rules``, the rules whose signal exceeds the cutoff for the row's stratum."""
    join_key = F.struct("stratum").alias("key")
    cutoff_map = F.map_from_entries(F.collect_list(F.struct("rule", "cutoff")))
    by_stratum = cutoffs.groupBy(join_key).agg(cutoff_map.alias("limits"))
    rows = lookup_join(
        metrics.select("*", join_key), store(by_stratum, "quality-cutoffs"), ["key"]
    )
    rule_checks = [
        F.when(level > F.col("limits")[rule], rule)
        for rule, level in _quantized_signals().items()
    ]
    failed_rules = F.array_compact(F.array(*rule_checks))
    passes_all_rules = ~F.col("base_failed") & (F.size(failed_rules) == 0)
    return rows.select(
        *metrics.columns,
        passes_all_rules.alias("kept"),
        failed_rules.alias("failed_rules"),
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: ColumnOrName = "lang",
    risk: RiskBound = RiskBound(),
) -> DataFrame:
    """Return the ``compute_quality_metrics`` output with ``kept`` and ``failed_rules`` for each input row.

    A text fails the base rules if it has fewer than 50 words (including null or empty text) or if more than half
    its words are in repeated trigrams. Null is treated as its own stratum. Strata with too few labels use only
    the base rules. Duplicate rows are preserved in the output but count once for calibration. Empty input yields
    empty output. Text is never truncated. Other columns are ignored regardless of name.
    """
    metrics = materialize(compute_quality_metrics(docs, stratum))
    return apply_cutoffs(metrics, select_cutoffs(metrics, labels, risk))
