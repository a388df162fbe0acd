"""Recover review dates that the standard cleaning step cannot parse.

``7/3/2019`` is ambiguous on its own, so day/month order is inferred from the other dates in the same log.
Also handles spreadsheet artifacts: serial dates, appended times and years formatted as decimals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import (
    DATE_FORMAT_PATTERNS,
    MONTH_NAMES,
    parse_date_with_formats,
    parse_date,
    try_cast_date,
)
from shelfwatch.functions.text import null_to_empty, empty_to_null, squish
from shelfwatch.operators.skew import lookup_join
from shelfwatch.operators.tabular import ROW_KEY

UNREADABLE = "unreadable"

_NUMERIC_DATE_REGEX = r"\A([0-9]{1,2})([/.])([0-9]{1,2})\2((?:[0-9]{2}){1,2})\z"
_YEAR_FIRST_REGEX = (
    r"\A([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_MONTH_REGEX = "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)
_YEAR_ONLY_REGEX = rf"(?i)\A(?:[0-9]{{4}}(?:\.0)?|(?:{_MONTH_REGEX}) [0-9]{{4}})\z"
_SPREADSHEET_EPOCH = date(1899, 12, 30)


def _parse_numeric_date(text: Column, day_first: bool) -> Column:
    first, second, year = (
        empty_to_null(F.regexp_extract(text, _NUMERIC_DATE_REGEX, group))
        for group in (1, 3, 4)
    )
    month, day = (second, first) if day_first else (first, second)
    return try_cast_date(
        F.concat(F.lpad(year, 4, "20"), F.lit("-"), month, F.lit("-"), day)
    )


def _parse_unambiguous_date(text: Column) -> Column:
    return (
        F.when(
            text.rlike(_YEAR_FIRST_REGEX),
            try_cast_date(F.regexp_extract(text, _YEAR_FIRST_REGEX, 1)),
        )
        .when(text.rlike(DATE_FORMAT_PATTERNS["month_name"]), parse_date(text))
        .when(
            text.rlike(r"\A[0-9]{5}\z"),
            F.date_add(F.lit(_SPREADSHEET_EPOCH), text.try_cast("int")),
        )
    )


def resolve_review_dates(
    review_rows: DataFrame, formats: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Parse each distinct row's ``reviewed`` into a ``date`` and a ``status`` (day, year, missing or unreadable).

    A document is ``day_first`` if more of its dates are valid only as day-first than only as month-first.
    ``formats`` optionally maps states to Spark datetime patterns, which take precedence over inference.
    """
    rows = (
        review_rows.select(*ROW_KEY, "state", "reviewed")
        .distinct()
        .withColumn("text", squish(null_to_empty("reviewed")))
    )
    text = F.col("text")
    rows = rows.withColumns(
        {
            "if_day_first": _parse_numeric_date(text, True),
            "if_month_first": _parse_numeric_date(text, False),
        }
    )
    # Dates that are valid in both orders add to both counts, so they cancel out.
    date_orders = rows.groupBy("doc_id").agg(
        (F.count("if_day_first") > F.count("if_month_first")).alias("day_first")
    )

    explicit_dates = [
        F.when(F.col("state") == state, parse_date_with_formats(text, patterns))
        for state, patterns in (formats or {}).items()
    ]
    inferred_date = F.when(F.col("day_first"), F.col("if_day_first")).otherwise(
        F.col("if_month_first")
    )
    year = F.when(text.rlike(_YEAR_ONLY_REGEX), F.regexp_extract(text, "[0-9]{4}", 0))
    full_date = F.coalesce(
        *explicit_dates, inferred_date, _parse_unambiguous_date(text)
    ).cast("string")
    parsed = lookup_join(rows, date_orders, ["doc_id"]).withColumns(
        {"day": full_date, "year": year}
    )
    status = (
        F.when(F.isnotnull("day"), "day")
        .when(F.isnotnull("year"), "year")
        .when(text == "", "missing")
    )
    resolved_cols = [
        F.coalesce("day", "year").alias("date"),
        status.otherwise(UNREADABLE).alias("status"),
    ]
    return parsed.select(*ROW_KEY, "day_first", *resolved_cols, "state", "reviewed")


def select_unreadable_dates(resolved: DataFrame) -> DataFrame:
    """Return the raw values of unparseable dates for manual review."""
    return resolved.where(F.col("status") == UNREADABLE).select(
        *ROW_KEY, "state", "reviewed"
    )
