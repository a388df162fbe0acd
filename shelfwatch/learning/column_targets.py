"""Infer column mappings from cell values, so that a new state's headers need not be mapped manually.

A naive Bayes model counts the words and shapes of the cells for each target column. Counts are additive,
so the leave-one-state-out model is the global model minus that state's counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import normalize_text, is_filled
from shelfwatch.operators.skew import lookup_join
from shelfwatch.operators.tabular import MAPPING_TARGETS, header_key
from shelfwatch.scratch import materialize

NO_TARGET = "none"

_TARGETS = (NO_TARGET, *MAPPING_TARGETS)
_COLUMN_KEY = ("state", "header")
# Sentinel feature that totals all other features, so its counts are the class sizes.
_WILDCARD = ""
_PRIOR_COUNT, _PRIOR_SIZE = 0.05, 1000


def _extract_features(value: Column) -> Column:
    """Return the tokens of a normalized value, with digits masked as 9, plus the shape of the whole value."""
    masked = F.regexp_replace(value, "[0-9]", "9")
    shape = F.concat(F.lit("shape "), F.regexp_replace(masked, r"[\p{L}\p{M}]+", "a"))
    return F.array_append(
        F.regexp_extract_all(masked, F.lit(r"[\p{L}\p{M}]+|9+|[^ ]"), 0), shape
    )


def _feature_counts(rows: DataFrame) -> DataFrame:
    """Count each ``feature`` per column as ``n``. On the wildcard row, ``n_values`` is the non-blank cell count."""
    pairs = F.arrays_zip(
        F.transform("headers", header_key).alias("header"), F.col("cells").alias("cell")
    )
    cells = rows.select("state", F.inline(pairs)).where(
        is_filled("cell") & (F.col("header") != "")
    )
    featurized = cells.select(
        *_COLUMN_KEY, _extract_features(normalize_text("cell")).alias("features")
    )
    with_size = featurized.withColumn("size", F.size("features"))
    exploded = with_size.withColumn(
        "feature", F.explode(F.array_append("features", _WILDCARD))
    )
    weight = F.when(F.col("feature") == _WILDCARD, F.col("size")).otherwise(1)
    return exploded.groupBy(*_COLUMN_KEY, "feature").agg(
        F.sum(weight).alias("n"), F.count("*").alias("n_values")
    )


def suggest_targets(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Return ``state, header, n_values, mapped_target, suggested_target`` for rows of ``headers`` and ``cells``.

    Training labels come from the other states' mappings; unmapped columns of a mapped state are labelled
    ``none``. Header text is not used as a feature. With no evidence, the suggestion defaults to ``none``.
    """
    counts = materialize(_feature_counts(rows))
    grouped_mappings = mappings.groupBy(
        "state", header_key("source_column").alias("header")
    )
    counts = lookup_join(
        counts,
        grouped_mappings.agg(F.min("target_column").alias("mapped_target")),
        _COLUMN_KEY,
    )

    label = F.coalesce("mapped_target", F.lit(NO_TARGET))
    target_indices = range(len(_TARGETS))
    target_sums = (
        F.sum(F.when(label == _TARGETS[k], F.col("n")).otherwise(0)).alias(f"own{k}")
        for k in target_indices
    )
    labelled = lookup_join(
        counts, mappings.select("state").distinct(), ["state"], "left_semi"
    )
    state_counts = materialize(labelled.groupBy("state", "feature").agg(*target_sums))
    global_counts = state_counts.groupBy("feature").agg(
        *(F.sum(f"own{k}").alias(f"all{k}") for k in target_indices)
    )
    joined_counts = lookup_join(
        lookup_join(counts, state_counts, ["state", "feature"]),
        global_counts,
        ["feature"],
    )

    other_state_counts = [
        F.zeroifnull(f"all{k}") - F.zeroifnull(f"own{k}") for k in target_indices
    ]
    weight = F.when(
        (F.col("feature") != _WILDCARD) & (F.greatest(*other_state_counts) > 0),
        F.col("n"),
    )

    def score_target(k: int) -> Column:
        # Scale logarithms to integer thousandths so the sum does not depend on aggregation order.
        class_size = F.max(other_state_counts[k])
        log_count_sum = F.sum(
            weight * F.floor(1000 * F.log(other_state_counts[k] + _PRIOR_COUNT))
        )
        score = log_count_sum - F.sum(weight) * F.floor(
            1000 * F.log(class_size + _PRIOR_SIZE)
        )
        return F.when(
            (class_size > 0) & score.isNotNull(),
            F.struct(score.alias("score"), F.lit(_TARGETS[k]).alias("name")),
        )

    best_target = F.coalesce(
        F.greatest(*map(score_target, target_indices))["name"], F.lit(NO_TARGET)
    )
    n_values = F.max(F.when(F.col("feature") == _WILDCARD, F.col("n_values")))
    return joined_counts.groupBy(*_COLUMN_KEY).agg(
        n_values.alias("n_values"),
        F.max("mapped_target").alias("mapped_target"),
        best_target.alias("suggested_target"),
    )


def mapping_agreement_rate(
    suggestions: DataFrame, min_values: int = 20
) -> float | None:
    """Return the fraction of mapped columns with at least ``min_values`` whose suggestion matches the mapping."""
    is_match = (F.col("suggested_target") == F.col("mapped_target")).cast("int")
    return (
        suggestions.where(F.col("n_values") >= min_values)
        .agg(F.avg(is_match))
        .first()[0]
    )


def proposed_mappings(suggestions: DataFrame) -> DataFrame:
    """Return the suggestions for unmapped headers as ``column_mappings`` rows for manual review."""
    unmapped_columns = suggestions.where(
        F.isnull("mapped_target") & (F.col("suggested_target") != NO_TARGET)
    )
    return unmapped_columns.selectExpr(
        "state", "header as source_column", "suggested_target as target_column"
    )
