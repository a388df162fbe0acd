"""Aggregate expressions with map-side partial aggregation, so a hot key's rows are never shuffled to one task."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName, to_column


def top_value(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the non-null value with the highest count; ties go to the first in code point order."""
    sort_key = F.struct(
        (-to_column(count)).alias("rank"), to_column(value).alias("value")
    )
    return F.min(F.when(F.isnotnull(value), sort_key))["value"]


def sum_if(condition: Column, amount: ColumnOrName) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    return F.sum(F.when(condition, to_column(amount)).otherwise(0))
