"""Classify entry text as a book or a periodical with a model trained on manually labelled data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.periodicals import BOOK, PERIODICAL
from shelfwatch.functions.text import null_to_empty
from shelfwatch.learning.classifier import Classifier, token_shapes, tokens
from shelfwatch.operators.barrier import with_computed_columns


def usable_labels(labels: DataFrame) -> DataFrame:
    """Filter to labels whose type is book or periodical."""
    return labels.where(F.col("label_type").isin(BOOK, PERIODICAL)).select(
        "entry_id", "label_type", "held_out"
    )


def _with_features(entries: DataFrame) -> DataFrame:
    """Add hashed ``features``: words, (word, next shape) pairs, and shape trigrams such as ``, Xx 9999``."""

    def get_shape(index: Column) -> Column:
        return null_to_empty(F.get("shapes", index))

    text = null_to_empty("text")
    features = F.concat(
        F.transform("words", lambda word: F.xxhash64(word)),
        F.transform("words", lambda word, i: F.xxhash64(word, get_shape(i + 1))),
        F.transform(
            "shapes",
            lambda shape, i: F.xxhash64(get_shape(i - 1), shape, get_shape(i + 1)),
        ),
    )
    tokenized = with_computed_columns(
        entries, {"words": tokens(F.lower(text)), "shapes": token_shapes(text)}
    )
    return tokenized.withColumn("features", features).drop("words", "shapes")


@dataclass(frozen=True)
class TypeModel:
    """Classifies ``(entry_id, text)`` entries as books or periodicals without a keyword list."""

    classifier: Classifier

    @classmethod
    def fit(
        cls, entries: DataFrame, labels: DataFrame, iterations: int = 20
    ) -> TypeModel:
        """Train on the labels that are not held out."""
        examples = _with_features(
            entries.join(usable_labels(labels).where("not held_out"), "entry_id")
        )
        return cls(
            Classifier.fit(
                examples.withColumn("label", F.col("label_type") == PERIODICAL),
                iterations,
            )
        )

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add ``p_periodical`` and ``predicted_type``."""
        probability = 1 / (1 + F.exp(-self.classifier.log_odds("features")))
        scored = _with_features(entries).select(
            *entries.columns, probability.alias("p_periodical")
        )
        return scored.withColumn(
            "predicted_type",
            F.when(F.col("p_periodical") >= 0.5, PERIODICAL).otherwise(BOOK),
        )

    def held_out_accuracy(self, entries: DataFrame, labels: DataFrame) -> float | None:
        """Return the accuracy on the held-out labels, or None if there are none."""
        predictions = self.predict(
            entries.join(usable_labels(labels).where("held_out"), "entry_id")
        )
        return predictions.agg(
            F.avg((F.col("predicted_type") == F.col("label_type")).cast("int"))
        ).first()[0]
