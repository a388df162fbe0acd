"""Pairwise overlap of banned titles between states."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analysis.titles import title_listings
from shelfwatch.scratch import materialize


def _shared_title_counts(memberships: DataFrame) -> DataFrame:
    """Aggregate ``(states, count)`` rows into a state co-occurrence matrix, with per-state totals on the diagonal.

    Each task computes the Gram matrix of its slice of the title-by-state matrix and emits only the
    upper triangle, which avoids exploding each title into state pairs.
    """

    def count_cooccurrences(batches):
        for batch in batches:
            states = batch["states"].flatten().dictionary_encode()
            incidence = np.zeros((batch.num_rows, len(states.dictionary)))
            incidence[batch["states"].value_parent_indices(), states.indices] = 1
            product = incidence.T @ (incidence * batch["count"].to_numpy()[:, None])
            a, b = np.nonzero(np.triu(product))
            columns = [
                states.dictionary.take(a),
                states.dictionary.take(b),
                pa.array(product[a, b].astype("int64")),
            ]
            yield pa.record_batch(columns, names=["a", "b", "count"])

    return (
        memberships.mapInArrow(count_cooccurrences, "a string, b string, count bigint")
        .groupBy(
            F.least("a", "b").alias("state_a"), F.greatest("a", "b").alias("state_b")
        )
        .agg(F.sum("count").alias("n_shared"))
    )


def state_overlap(records: DataFrame) -> DataFrame:
    """Compute the shared title count and Jaccard similarity for every state pair, including those with no overlap."""
    shared_counts = materialize(
        _shared_title_counts(title_listings(records).groupBy("states").count())
    )
    sizes = shared_counts.where("state_a = state_b").select(
        F.struct("state_a", "n_shared").alias("size")
    )
    sorted_states = sizes.agg(F.sort_array(F.collect_list("size")).alias("roster"))
    all_pairs = (
        sorted_states.select("roster", F.posexplode("roster").alias("index", "a"))
        .select(
            "a",
            F.explode(F.slice("roster", F.col("index") + 2, F.size("roster"))).alias(
                "b"
            ),
        )
        .selectExpr(
            "a.state_a",
            "b.state_a as state_b",
            "a.n_shared as n_a",
            "b.n_shared as n_b",
        )
    )
    pair_counts = all_pairs.join(shared_counts, ["state_a", "state_b"], "left").fillna(
        0, ["n_shared"]
    )
    return pair_counts.withColumn(
        "jaccard", F.col("n_shared") / (F.col("n_a") + F.col("n_b") - F.col("n_shared"))
    )
