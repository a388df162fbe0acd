"""Registry of named queries."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.plans import (
    authors,
    cleaning,
    entries,
    files,
    flags,
    models,
    outlines,
    quality,
    reasons,
    records,
    streams,
    titles,
    trends,
)

_CLEANING_MODULES = (cleaning, files, outlines, entries, records)
_REPORT_MODULES = (quality, titles, trends, authors, reasons, flags)


class NamedQuery(NamedTuple):
    """A query function with its one-line summary and optional equivalent SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def named_queries() -> dict[str, NamedQuery]:
    """Return a ``NamedQuery`` for each public function in the query modules, keyed by function name."""
    return {
        name: NamedQuery(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in (*_CLEANING_MODULES, *_REPORT_MODULES, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
