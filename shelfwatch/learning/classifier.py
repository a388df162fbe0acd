"""Logistic regression on hashed features, with tokenization helpers for feature extraction."""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName
from shelfwatch.scratch import materialize

TRAIN = "train"
HELD_OUT = "held_out"
UNLABELLED = "unlabelled"

FEATURE_BUCKETS = 1 << 16
_EXAMPLES_PER_TASK = 50_000

# A token is a word, a number or a single symbol. ʼ is a Unicode letter but is used as an apostrophe.
_LETTER = r"[\p{L}\p{M}&&[^ʼ]]"
TOKEN = rf"(?U)\s*+({_LETTER}++|\d++|\S)"


def tokens(text: ColumnOrName, with_space: bool = False) -> Column:
    """Tokenize text. ``with_space`` keeps each token's leading whitespace so the text can be reconstructed."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0 if with_space else 1)


def token_shapes(text: ColumnOrName) -> Column:
    """Like ``tokens``, with ``Xx`` for a capitalised word, ``X`` for a single capital and 9 for each digit."""
    masked = F.regexp_replace(text, rf"(?<!{_LETTER})\p{{Lu}}{_LETTER}++", "Xx")
    return tokens(
        F.regexp_replace(F.regexp_replace(masked, r"\p{Lu}", "X"), r"(?U)\d", "9")
    )


def label_split() -> Column:
    """Return an entry's dataset split from its ``held_out`` flag, which is null for unlabelled entries."""
    return (
        F.when(F.col("held_out"), HELD_OUT)
        .when(~F.col("held_out"), TRAIN)
        .otherwise(UNLABELLED)
    )


@dataclass(frozen=True)
class Classifier:
    """A binary classifier with one weight per feature bucket and an intercept."""

    weights: tuple[float, ...]
    intercept: float

    @classmethod
    def fit(cls, examples: DataFrame, iterations: int) -> Classifier:
        """Train on rows with an array of 64-bit ``features`` and a boolean ``label``.

        If either class has no examples, the model always predicts the majority class.
        """
        hasher = HashingTF(
            inputCol="features", outputCol="vector", numFeatures=FEATURE_BUCKETS
        )
        examples = materialize(
            hasher.transform(examples).select("vector", F.col("label").cast("double"))
        )
        n_total, n_positive = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_positive in (0, n_total):
            return cls(
                (0.0,), math.log((n_positive + 1) / (n_total - n_positive + 1.5))
            )
        # Regularization represents a fixed prior on the weights, so it decreases as the training set grows.
        estimator = LogisticRegression(
            featuresCol="vector",
            regParam=0.3 / n_total,
            maxIter=iterations,
            standardization=False,
            family="binomial",
        )
        model = estimator.fit(
            examples.coalesce(math.ceil(n_total / _EXAMPLES_PER_TASK))
        )
        # Round to four decimals to hide floating-point noise from the order in which task gradients are summed.
        return cls(
            tuple(model.coefficients.toArray().round(4).tolist()),
            round(model.intercept, 4),
        )

    def log_odds(self, features: ColumnOrName) -> Column:
        """Return the positive-class log odds as an expression. Weights are embedded in the plan as a constant array."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")

        def add_weight(acc: Column, feature: Column) -> Column:
            # This matches the bucket that HashingTF assigns to a 64-bit term.
            return acc + F.get(
                weights, F.pmod(F.hash(feature), F.lit(len(self.weights)))
            )

        return F.aggregate(features, F.lit(self.intercept), add_weight)
