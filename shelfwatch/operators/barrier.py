"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but prevent predicate pushdown from re-evaluating them.

    Catalyst pushes a filter below a projection by inlining the projection's expressions into it.
    That doubles the work, and over a chain of conditional rewrites the plan grows exponentially.
    A filter on a generator's output cannot be pushed below it, and a single-row generator adds little overhead.
    """
    if len(columns) == 1:
        ((name, expr),) = columns.items()
        return df.withColumn(name, F.explode(F.array(expr)))
    struct_col = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    exploded = df.select("*", F.explode(F.array(struct_col)).alias("_computed"))
    return exploded.withColumns(
        {name: F.col("_computed")[name] for name in columns}
    ).drop("_computed")
