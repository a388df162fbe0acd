"""Connected components by randomized contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration ranks nodes randomly and merges every node into the lowest-ranked among itself and its neighbours.
The graph shrinks by a constant factor per iteration, so even a long chain converges quickly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize, materialize_and_count


def _choose_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the ``parent`` it is merged into.

    The first iteration ranks nodes by ID, which immediately resolves any component whose nodes
    are all adjacent to its smallest node.
    """

    def rank_node(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(iteration), endpoint) if iteration else F.col(endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("id"))

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank_node("a"), rank_node("b")).alias("choice"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("choice.id", "choice.rank").alias("parent")
    )


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each endpoint with its parent, then drop self-loops and duplicate edges."""
    for endpoint in "ab":
        edges = lookup_join(
            edges, parents.toDF(endpoint, f"{endpoint}_parent"), [endpoint]
        )
    parent_cols = ("a_parent", "b_parent")
    remaining_edges = edges.where(F.col("a_parent") != F.col("b_parent"))
    return remaining_edges.select(
        F.least(*parent_cols).alias("a"), F.greatest(*parent_cols).alias("b")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the undirected edges ``(a, b)`` with its ``component``, identified by a member node."""
    edges = materialize(edges.select("a", "b"))
    levels = []
    while True:
        levels.append(materialize(_choose_parents(edges, len(levels))))
        edges, n_edges = materialize_and_count(_contract_edges(edges, levels[-1]))
        if not n_edges:
            break

    # Propagate component labels from parent to child, from the most contracted graph back to the original.
    components = levels.pop()
    for parents in reversed(levels):
        with_roots = lookup_join(parents, components.toDF("parent", "root"), ["parent"])
        components = with_roots.select("node", F.coalesce("root", "parent"))
    return components.toDF("node", "component")


def with_component(df: DataFrame, col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``col``. An isolated node is its own component."""
    labelled = lookup_join(df, components.toDF(col, "component"), [col])
    return labelled.withColumn("component", F.coalesce("component", col))
