"""Extract the author from an entry with a model trained on manually labelled data.

A classifier uses each token's context to score the log odds that it is part of the author's name.
The predicted author is the token span with the maximum sum, provided that sum is positive.
Runtime is linear in the length of the text, and names may be of any length.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import is_filled, null_to_empty, trim
from shelfwatch.learning.classifier import Classifier, token_shapes, tokens
from shelfwatch.operators.barrier import with_computed_columns

# Shapes of tokens that may be part of a name. Any other token is a *cue*, and cues split an entry into runs.
_NAME_SHAPES = ("Xx", "X", ".", "-")

# Each feature is a combination of attributes defined in ``_token_attributes``.
_FEATURES = (
    ("word",),
    ("word-1",),
    ("word-2", "shape-1"),
    ("word+1",),
    ("shape+1", "word+2"),
    ("shape-1", "shape", "shape+1"),
    ("shape-2", "shape-1", "shape"),
    ("shape", "shape+1", "shape+2"),
    ("shape", "cue-1"),
    ("shape", "cue+1"),
    ("shape", "cue-1", "cue+1"),
    ("shape", "cue-2", "cue-1"),
    ("shape", "cue+1", "cue+2"),
    ("cue-1", "cue+1", "run_length"),
    ("cue-1", "cue+1", "cue+2", "cue+3"),
    ("cue-2", "cue-1", "cue+1", "cue+2"),
    ("cue-3", "cue-2", "cue-1"),
    ("run_first",),
    ("run_last",),
    ("cue-1", "cue+1", "after_cue"),
    ("cue-1", "cue+1", "final_shape"),
    ("cue+1", "cue+3", "cue+4"),
    ("ending",),
)


class HeldOutMetrics(NamedTuple):
    """Exact-match rate for entries with an author, and null rate for those without. None for an empty group."""

    found: float | None
    left_empty: float | None


def _token_attributes() -> dict[str, Column]:
    """Return the attribute expressions for token ``index`` in run ``run``, which lies between two ``cues``."""
    index, run = F.col("index"), F.col("run")
    run_start = F.get("cues", run) + 1
    run_end = F.get("cues", run + 1)

    def get_word(position: Column) -> Column:
        return null_to_empty(F.get("words", position))

    def get_shape(position: Column) -> Column:
        return null_to_empty(F.get("shapes", position))

    return {
        "word": get_word(index),
        "shape": get_shape(index),
        "ending": F.right(get_word(index), F.lit(3)),
        **{f"word{offset:+}": get_word(index + offset) for offset in (-2, -1, 1, 2)},
        **{f"shape{offset:+}": get_shape(index + offset) for offset in (-2, -1, 1, 2)},
        **{
            f"cue-{offset}": get_shape(F.get("cues", run + (1 - offset)))
            for offset in (1, 2, 3)
        },
        **{
            f"cue+{offset}": get_shape(F.get("cues", run + offset))
            for offset in (1, 2, 3, 4)
        },
        "run_first": get_word(run_start),
        "run_last": get_word(run_end - 1),
        "run_length": run_end - run_start,
        "after_cue": get_word(run_end + 1),
        "final_shape": get_shape(F.size("shapes") - 1),
    }


def _token_rows(entries: DataFrame) -> DataFrame:
    """Explode non-blank entries into one row per token, with its zero-based ``index`` and its ``features``."""
    tokenized = with_computed_columns(
        entries.where(is_filled("text")),
        {"words": tokens(F.lower("text")), "shapes": token_shapes("text")},
    )
    n_tokens, run = F.size("shapes"), F.col("run")
    cues = F.filter(
        F.sequence(F.lit(-1), n_tokens),
        lambda i: ~null_to_empty(F.get("shapes", i)).isin(*_NAME_SHAPES),
    )
    features = F.array(
        *(
            F.xxhash64(F.lit(feature_id), *attributes)
            for feature_id, attributes in enumerate(_FEATURES)
        )
    )
    rows = (
        with_computed_columns(tokenized, {"cues": cues})
        .withColumn("run", F.explode(F.sequence(F.lit(0), F.size("cues") - 2)))
        .withColumn(
            "index",
            F.explode(F.sequence(F.get("cues", run) + 1, F.get("cues", run + 1))),
        )
        .where(F.col("index") < n_tokens)
        .transform(with_computed_columns, _token_attributes())
    )
    return with_computed_columns(rows, {"features": features}).select(
        *entries.columns, "index", "features"
    )


def _best_spans(scored: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` token index of the span with the largest positive sum in each entry."""
    running_window = (
        Window.partitionBy("entry_id")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.struct(
        (F.col("total") - F.col("log_odds")).alias("total_before"), "index"
    )
    span = F.struct(
        (F.col("total") - F.col("start.total_before")).alias("sum"),
        F.col("start.index").alias("first"),
        F.col("index").alias("last"),
    )
    return (
        scored.withColumn("total", F.sum("log_odds").over(running_window))
        .where("log_odds > 0")
        .withColumn("start", F.min(start).over(running_window))
        .groupBy("entry_id")
        .agg(F.max(span).alias("best"))
        .select("entry_id", "best.first", "best.last")
    )


@dataclass(frozen=True)
class AuthorModel:
    """Extracts the author from ``(entry_id, text)`` entries."""

    classifier: Classifier

    @classmethod
    def fit(
        cls, entries: DataFrame, labels: DataFrame, iterations: int = 30
    ) -> AuthorModel:
        """Train on the labels that are not held out, skipping any whose author does not appear in the text."""
        labelled = entries.join(
            labels.where("not held_out").select("entry_id", "label_author"), "entry_id"
        )
        before_author = F.left("text", F.position("label_author", "text") - 1)
        with_spans = with_computed_columns(
            labelled.where(
                F.isnull("label_author") | F.contains("text", "label_author")
            ),
            {
                "n_before": F.array_size(tokens(before_author)),
                "n_in_name": F.array_size(tokens("label_author")),
            },
        )
        is_author_token = (F.col("index") - F.col("n_before")).between(
            0, F.col("n_in_name") - 1
        )
        examples = _token_rows(with_spans).withColumn(
            "label", F.coalesce(is_author_token, F.lit(False))
        )
        return cls(Classifier.fit(examples, iterations))

    def predict(self, entries: DataFrame) -> DataFrame:
        """Add ``predicted_author``: an exact substring of the text, or null."""
        rows = _token_rows(entries.select("entry_id", "text").repartition("entry_id"))
        scored = rows.select(
            "entry_id", "index", self.classifier.log_odds("features").alias("log_odds")
        )
        author_tokens = F.slice(
            tokens("text", with_space=True),
            F.col("first") + 1,
            F.col("last") - F.col("first") + 1,
        )
        with_spans = entries.join(_best_spans(scored), "entry_id", "left")
        return with_spans.select(
            *entries.columns,
            trim(F.array_join(author_tokens, "")).alias("predicted_author"),
        )

    def held_out_rates(self, entries: DataFrame, labels: DataFrame) -> HeldOutMetrics:
        """Evaluate the model on the held-out labels."""
        predictions = self.predict(
            entries.join(
                labels.where("held_out").select("entry_id", "label_author"), "entry_id"
            )
        )
        is_match = F.equal_null("predicted_author", "label_author").cast("int")
        rates = (
            F.avg(F.when(predicate("label_author"), is_match))
            for predicate in (F.isnotnull, F.isnull)
        )
        return HeldOutMetrics(*predictions.agg(*rates).first())
