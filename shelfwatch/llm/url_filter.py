"""Classify URLs as allowed or blocked using rules, with gradient-boosted trees as the fallback.

The model uses only lexical URL features and per-suffix label statistics, so a page can
be classified before it is fetched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import nested_literal
from shelfwatch.functions.text import fingerprint, null_to_empty
from shelfwatch.llm.expressions import ascii_lower, entropy, total
from shelfwatch.llm.tables import bounded_sample
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize, store

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "verdict string, host string, path string"

_URL_PARTS_REGEX = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_N_FOLDS = 5
# Pseudo-count used to smooth each suffix's block rate towards the overall rate.
_PRIOR_WEIGHT = 10


class Rule(NamedTuple):
    """A verdict for the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


# A list of rules, or a DataFrame of any size with the columns of ``RULES_SCHEMA``.
Rules = Sequence[Rule] | DataFrame


class EvaluationResult(NamedTuple):
    """The number of URLs evaluated, the model's accuracy, and the majority-class baseline accuracy."""

    n_urls: int
    accuracy: float | None
    baseline: float | None


def _with_url_parts(urls: DataFrame) -> DataFrame:
    host, path, query = (
        F.regexp_extract(null_to_empty("url"), _URL_PARTS_REGEX, group)
        for group in (1, 2, 3)
    )
    return urls.withColumns({"host": ascii_lower(host), "path": path, "query": query})


def _build_rule_table(spark: SparkSession, rules: Rules) -> DataFrame:
    """Deduplicate rules by ``suffix`` and ``prefix``. Block takes precedence over allow."""
    if not isinstance(rules, DataFrame):
        rules_array = nested_literal(
            [rule._asdict() for rule in rules], f"array<struct<{RULES_SCHEMA}>>"
        )
        rules = spark.range(0, 1, 1, 1).select(F.inline(rules_array))
    verdict_error = F.raise_error(
        F.concat(F.lit(f"A rule's verdict is {ALLOW} or {BLOCK}, not "), "verdict")
    )
    verdict = F.when(F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict")).otherwise(
        verdict_error
    )
    keys = ascii_lower("host").alias("suffix"), F.col("path").alias("prefix")
    return (
        rules.select(*Rule._fields)
        .dropna()
        .groupBy(*keys)
        .agg(F.max(verdict).alias("rule_verdict"))
    )


def _find_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``rule_verdict`` for each ``place`` that matches a rule.

    The first join uses host suffixes, up to the depth of the deepest rule, to look up the rules' path prefix
    lengths. The second joins on prefixes of only those lengths, so a URL is never paired with a non-matching rule.
    """
    max_depth = rules.agg(F.max(F.regexp_count("suffix", F.lit(r"\.")))).first()[0] or 0
    suffixes = F.array_distinct(
        F.array(
            *(
                F.substring_index("host", ".", -1 - depth)
                for depth in range(max_depth + 1)
            )
        )
    )
    lengths = store(
        rules.groupBy("suffix").agg(F.collect_set(F.length("prefix")).alias("lengths")),
        "url-rule-hosts",
    )
    host_matches = lookup_join(
        urls.withColumn("suffix", F.explode(suffixes)), lengths, ["suffix"], "inner"
    )
    prefixes = F.explode(
        F.transform("lengths", lambda length: F.left("path", length))
    ).alias("prefix")
    rule_matches = lookup_join(
        host_matches.select("place", "suffix", prefixes),
        rules,
        ["suffix", "prefix"],
        "inner",
    )
    rule = F.concat("suffix", "prefix")
    best_rule = F.max(
        F.struct(F.length(rule), F.length("suffix"), "rule_verdict", rule.alias("rule"))
    )
    return (
        rule_matches.groupBy("place")
        .agg(best_rule.alias("best"))
        .select("place", "best.rule", "best.rule_verdict")
    )


def apply_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Return each ``(page_id, url)`` with its ``host``, ``path``, matching ``rule`` and ``rule_verdict``.

    Precedence is longest rule, then longest host, then block over allow. Both rule columns are null if no rule
    matches. A null URL, or one without ``://``, has an empty host and path. Rules with a null field are ignored.
    """
    urls = _with_url_parts(pages.select("page_id", "url")).withColumn(
        "place", fingerprint("host", "path")
    )
    best_rules = _find_best_rules(
        urls, store(_build_rule_table(pages.sparkSession, rules), "url-rules")
    )
    return lookup_join(urls, best_rules, ["place"]).select(
        "page_id", "url", "host", "path", "rule", "rule_verdict"
    )


def _lexical_features() -> list[Column]:
    url = null_to_empty("url")

    def count_matches(text: Column | str, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column | str) -> Column:
        return count_matches(text, "[0-9]") / F.greatest(F.length(text), F.lit(1))

    lengths = [F.length(part) for part in (url, "host", "path", "query")]
    depths = [count_matches("path", "[^/]+"), count_matches("host", r"[^.]+")]
    param_counts = [count_matches("query", "[^&;]+"), count_matches("query", "=[^&;]")]
    special_char_counts = [count_matches("host", "-"), count_matches(url, "[%@~_]")]
    randomness = [digit_ratio(url), digit_ratio("host"), entropy(url), entropy("host")]
    return [*lengths, *depths, *randomness, *param_counts, *special_char_counts]


def _hash_suffixes() -> dict[str, Column]:
    """Hash the top-level domain, the last two host labels, the file extension, and the site section.

    The section is those two labels plus the first path segment, which handles sites that are only partly blocked.
    """
    suffixes = {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "section": F.concat(
            F.substring_index("host", ".", -2), F.substring_index("path", "/", 2)
        ),
        "ending": F.lower(F.regexp_extract("path", r"\.([^./]*+)\z", 1)),
    }
    return {
        suffix_type: F.xxhash64(F.lit(suffix_type), suffix)
        for suffix_type, suffix in suffixes.items()
    }


def _assign_fold() -> Column:
    return F.pmod(F.hash("url"), F.lit(_N_FOLDS))


def _compute_suffix_statistics(labelled: DataFrame) -> DataFrame:
    """Count the labelled and blocked URLs per fold for each ``suffix``."""
    suffixes = F.explode(F.array(*_hash_suffixes().values())).alias("suffix")
    fold_conditions = [F.col("fold") == fold for fold in range(_N_FOLDS)]
    return (
        _with_url_parts(labelled)
        .select(suffixes, _assign_fold().alias("fold"), "blocked")
        .groupBy("suffix")
        .agg(
            F.array(*(F.count_if(in_fold) for in_fold in fold_conditions)).alias(
                "n_seen"
            ),
            F.array(
                *(F.count_if(in_fold & F.col("blocked")) for in_fold in fold_conditions)
            ).alias("n_blocked"),
        )
    )


def _with_features(
    urls: DataFrame, statistics: DataFrame, block_rate: float
) -> DataFrame:
    """Add the ``features`` vector. Suffix statistics are computed out-of-fold to prevent target leakage."""
    df = _with_url_parts(urls)
    n_seen, n_blocked = (
        F.zeroifnull(total(F.col(name)) - F.get(name, _assign_fold()))
        for name in ("n_seen", "n_blocked")
    )
    suffix_features = F.array(
        (n_blocked + _PRIOR_WEIGHT * block_rate) / (n_seen + _PRIOR_WEIGHT),
        F.log1p(n_seen),
    )
    for suffix_type, suffix in _hash_suffixes().items():
        df = lookup_join(df.withColumn("suffix", suffix), statistics, ["suffix"])
        df = df.withColumn(suffix_type, suffix_features).drop(*statistics.columns)
    features = F.concat(F.array(*_lexical_features()), *_hash_suffixes())
    return df.select(*urls.columns, array_to_vector(features).alias("features"))


def _deduplicate_examples(labelled: DataFrame) -> DataFrame:
    return materialize(
        labelled.select("url", "blocked")
        .dropna()
        .groupBy("url")
        .agg(F.max("blocked").alias("blocked"))
    )


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree classifier and the suffix statistics used to build its features."""

    trees: GBTClassificationModel | None
    suffix_statistics: DataFrame
    block_rate: float

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_examples: int = 100_000,
        n_trees: int = 15,
        max_depth: int = 4,
    ) -> UrlModel:
        """Train a model on ``(url, blocked)`` rows.

        Suffix statistics use all rows; the trees are trained on a sample of ``max_examples``. Rows
        with a null are ignored. Duplicate URLs count once, as blocked if any duplicate is blocked.
        Unless both classes are present, no trees are trained and every URL gets the overall block rate.
        """
        deduplicated = _deduplicate_examples(labelled)
        block_rate = (
            deduplicated.agg(F.avg(F.col("blocked").cast("int"))).first()[0] or 0.0
        )
        statistics = store(_compute_suffix_statistics(deduplicated), "url-suffixes")
        if block_rate in (0.0, 1.0):
            return cls(None, statistics, block_rate)

        examples = _with_features(
            bounded_sample(deduplicated, "url", max_examples), statistics, block_rate
        )
        # Split candidates are sampled per partition, so fix the partitioning and row order for reproducibility.
        examples = examples.repartition(1).sortWithinPartitions("url")
        examples = materialize(
            examples.select("features", F.col("blocked").cast("double").alias("label"))
        )
        classifier = GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            minInstancesPerNode=5,
            seed=1,
        )
        return cls(classifier.fit(examples), statistics, block_rate)

    def score(self, urls: DataFrame) -> DataFrame:
        """Set ``block_score``, from 0 to 1, for the ``url`` of each row. A null URL is scored as an empty string."""
        if self.trees is None:
            return urls.withColumn("block_score", F.lit(self.block_rate))
        packed = urls.drop("block_score").select(F.struct("*").alias("row"), "url")
        scored = self.trees.transform(
            _with_features(packed, self.suffix_statistics, self.block_rate)
        )
        return scored.select(
            "row.*", vector_to_array(F.col("probability"))[1].alias("block_score")
        )


def evaluate_on_unseen_hosts(
    labelled: DataFrame, threshold: float = 0.5, **fit_params: int
) -> EvaluationResult:
    """Fit a model with ``fit_params`` on about 80% of hosts and evaluate it on all labelled URLs of the rest.

    URLs from one host are similar, so splitting by URL would overestimate accuracy. If the holdout set is empty,
    both metrics are None.
    """
    examples = _with_url_parts(_deduplicate_examples(labelled))
    is_held_out = F.crc32("host") % _N_FOLDS == 0
    scored = UrlModel.fit(examples.where(~is_held_out), **fit_params).score(
        examples.where(is_held_out)
    )
    is_correct = (F.col("block_score") > threshold) == F.col("blocked")
    block_rate = F.avg(F.col("blocked").cast("int"))
    metrics = F.avg(is_correct.cast("int")), F.greatest(block_rate, 1 - block_rate)
    return EvaluationResult(*scored.agg(F.count("*"), *metrics).first())


def label_by_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Derive ``(url, blocked)`` training examples from rules; ``blocked`` is null if no rule matches."""
    return apply_rules(pages, rules).select(
        "url", (F.col("rule_verdict") == BLOCK).alias("blocked")
    )


def filter_urls(
    pages: DataFrame, rules: Rules, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Classify each ``(page_id, url)`` row, including duplicates and rows with nulls.

    Returns ``page_id, host, path, rule, verdict, block_score, url``. A matching rule determines the verdict;
    otherwise the URL is blocked if its score exceeds the threshold. URLs are never truncated.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("rule_verdict", model_verdict).alias("verdict")
    scored = model.score(apply_rules(pages, rules))
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "block_score", "url"
    )
