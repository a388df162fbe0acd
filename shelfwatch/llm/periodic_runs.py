"""Detect and collapse periodic runs (consecutive repeats) in text, such as the output of a looping generator.

Each text is split into blocks of 8, 16, 32, ... words. An exact convolution searches for each block in the window
that follows it. Each match distance is a candidate period, from which a run is extended. A text of n words takes
about O(n log^2 n) time, however repetitive it is. The search runs within each partition and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName, null_to_empty
from shelfwatch.llm.tasks import run_search
from shelfwatch.operators.barrier import with_computed_columns

MIN_WORDS = 24
MIN_REPEATS = 3


def _analyze_runs(text: ColumnOrName, min_words: int, min_repeats: int) -> Column:
    if min_repeats < 3:
        raise ValueError(
            f"A run has at least three repeats, not min_repeats={min_repeats}."
        )

    @F.arrow_udf(
        "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    )
    def describe_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return run_search.analyze_repeats(batches, min_words, min_repeats)

    return describe_runs(null_to_empty(text))


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return ``doc_id, n_words, runs, collapsed`` for each ``(doc_id, text)`` row, without truncating the text.

    A run is a maximal span whose words repeat every ``period`` words, using the smallest such period. It must
    cover at least ``min_words`` words and ``min_repeats`` periods. ``runs`` lists each run's zero-based ``start``,
    ``length`` and ``period``, sorted by start and then period. Runs may overlap. ``collapsed`` drops the words
    after the first period of each run and joins the remaining words with spaces.

    Null or blank text has no words and collapses to the empty string. Duplicate rows and rows with a null ID
    are preserved. Other columns are ignored regardless of name. Empty input yields empty output.
    """
    analyzed = with_computed_columns(
        docs.select("doc_id", "text"),
        {"found": _analyze_runs("text", min_words, min_repeats)},
    )
    return analyzed.select("doc_id", "found.*")


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Collapse runs in ``text``, keeping all rows and columns. Null text and text without runs are unchanged."""
    rows = docs.select(F.struct("*").alias("row"))
    analyzed = with_computed_columns(
        rows, {"found": _analyze_runs("row.text", min_words, min_repeats)}
    )
    text = F.when(F.size("found.runs") > 0, F.col("found.collapsed")).otherwise(
        F.col("row.text")
    )
    return analyzed.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def most_repeated(runs: ColumnOrName) -> Column:
    """Return the run with the highest exact length-to-period ratio (earliest on a tie), or null if there is none."""

    def pick_more_repeated(best: Column, run: Column) -> Column:
        return F.when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repeated)
