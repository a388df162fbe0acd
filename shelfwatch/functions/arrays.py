"""Helpers for building expressions with higher-order array functions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or its lambdas reference it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return an array of the integers from 0 (inclusive) to ``count`` (exclusive)."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def slice_range(items: Column, start: Column, end: Column) -> Column:
    """Return ``items[start:end]``. Avoids ``slice``, which copies the whole array inside a higher-order function."""
    return F.transform(index_range(end - start), lambda offset: items[start + offset])


def first_match(numbers: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first integer in an array that satisfies ``predicate``, or null. Short-circuits on a match."""
    return F.aggregate(
        numbers,
        F.lit(None).cast("int"),
        lambda acc, x: F.coalesce(acc, F.when(predicate(x), x)),
    )


def nested_literal(value: object, schema: str) -> Column:
    """Embed a nested value in the query plan as a single literal instead of one expression per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)
