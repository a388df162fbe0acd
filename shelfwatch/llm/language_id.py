"""Compression-based language identification.

Text compresses best when the compressor is primed with the same language. Each language has a Zstandard
dictionary of raw sample passages, and the language that gives the smallest output is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName
from shelfwatch.llm.tasks import compression
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.skew import lookup_join, top_n_per_group
from shelfwatch.scratch import store

# Passages end at sentence boundaries, so text shared by many documents is split the same way in each.
_PASSAGE = r"\p{L}[^.\n]{0,159}"
_SHORTEST_TYPICAL_PASSAGE = 16


def _sample_documents(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """Sample up to ``docs_per_language`` distinct texts per language, shuffling only hashes to select them."""
    hashed = labelled.withColumn("ticket", F.xxhash64("text"))
    sample_keys = top_n_per_group(
        hashed.select("lang", "ticket").distinct(),
        ["lang"],
        ["ticket"],
        docs_per_language,
    )
    return lookup_join(
        hashed, store(sample_keys, "language-sample"), ["lang", "ticket"], "left_semi"
    ).distinct()


def _dictionary_texts(sample: DataFrame, n_bytes: int) -> DataFrame:
    """Concatenate distinct passages for each language until they reach ``n_bytes``.

    Passages seen under several labels are boilerplate, used only when a language has no other passages.
    """
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0)).alias(
        "passage"
    )
    is_shared = (F.count("*").over(Window.partitionBy("passage")) > 1).alias(
        "is_shared"
    )
    passages = sample.select("lang", passage).distinct().select("*", is_shared)
    sort_keys = ["is_shared", F.xxhash64("passage"), "passage"]
    ranked = top_n_per_group(
        passages, ["lang"], sort_keys, n_bytes // _SHORTEST_TYPICAL_PASSAGE + 1
    )
    window = Window.partitionBy("lang").orderBy("place")
    size = F.octet_length("passage") + 1
    fits = (F.sum(size).over(window) - size < n_bytes) & (
        F.col("is_shared") == F.first("is_shared").over(window)
    )
    sorted_passages = F.sort_array(F.collect_list(F.struct("place", "passage")))[
        "passage"
    ]
    return (
        ranked.withColumn("fits", fits)
        .where("fits")
        .groupBy("lang")
        .agg(F.concat_ws(" ", sorted_passages))
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language."""

    dictionaries: dict[str, bytes]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        docs_per_language: int = 1000,
        dictionary_bytes: int = 256 << 10,
    ) -> LanguageModel:
        """Build a dictionary for every language, however rare, from a sample of ``(text, lang)`` rows.

        Each dictionary holds at most ``dictionary_bytes`` from at most ``docs_per_language`` distinct texts, and
        its size is independent of the other languages. Rows without a language or a letter are ignored, and
        duplicates count once. Fitting is deterministic, and empty input gives a model with no languages.
        """
        labelled = docs.select("text", "lang").where(
            F.isnotnull("lang") & _has_letter()
        )
        texts = _dictionary_texts(
            _sample_documents(labelled, docs_per_language), dictionary_bytes
        )
        return cls(
            {
                lang: compression.normalise(text)[:dictionary_bytes]
                for lang, text in sorted(texts.collect())
            }
        )

    def judge(self, text: ColumnOrName, min_margin: float = 0.01) -> Column:
        """Predict the language of the full text, as a struct of ``lang_pred``, ``score`` and ``rejected``.

        The score, from 0 to 1, is the fraction of bytes that the best dictionary saves over the second
        best. A text scoring below ``min_margin`` is rejected, but still reports the best language. Ties are
        broken in code point order. If the text is null or has no letters, or the model has no languages,
        the result is ``und`` with a score of 0 and is rejected.
        """
        dictionaries = self.dictionaries

        @F.arrow_udf("lang_pred string, score double, rejected boolean")
        def judge_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return compression.judge(batches, dictionaries, min_margin)

        return judge_language(text)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, rejected`` for each ``(doc_id, text)`` row, without a shuffle.

    See ``LanguageModel.judge`` for null handling and tie-breaking. Duplicate rows are kept, and other
    columns are ignored regardless of name. Empty input gives empty output.
    """
    return docs.select(
        "doc_id", model.judge("text", min_margin).alias("verdict")
    ).select("doc_id", "verdict.*")


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.01
) -> DataFrame:
    """Keep rows whose ``text`` is not rejected, setting ``lang`` to the predicted language.

    Texts that are null or have no letters are dropped. Duplicate rows are kept, as are other columns regardless
    of name. Empty input gives empty output. Raises ``ValueError`` if the model has no languages and any text
    contains a letter, since the entire corpus would be rejected.
    """
    if not model.dictionaries and not docs.where(_has_letter()).isEmpty():
        raise ValueError(
            "No language was learned, so every text would be dropped. Give some documents a lang."
        )
    rows = docs.select(F.struct("*").alias("row"))
    predictions = with_computed_columns(
        rows, {"verdict": model.judge("row.text", min_margin)}
    )
    accepted = predictions.where(~F.col("verdict.rejected"))
    return accepted.select(
        F.col("row").withField("lang", F.col("verdict.lang_pred")).alias("row")
    ).select("row.*")
