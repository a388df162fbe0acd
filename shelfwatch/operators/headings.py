"""Detect year and series headings and propagate them to their entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import patterns
from shelfwatch.functions.authors import author_by_rule, first_fitting_rule
from shelfwatch.functions.lines import (
    BULLET,
    OTHER,
    SUB_BULLET,
    is_series_header,
    series_header_context,
    year_header_value,
)
from shelfwatch.functions.styles import (
    DEFAULT_STYLE,
    Style,
    matches_style,
    strip_marker,
)
from shelfwatch.functions.text import ColumnOrName, empty_to_null, remove, trim
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.blocks import forward_fill


def strip_markers(
    df: DataFrame, col: str = "text", style: Style = DEFAULT_STYLE
) -> DataFrame:
    """Add ``clean``: the text with at most one leading list marker removed."""
    return df.withColumn("clean", strip_marker(col, style))


def tag_year_headers(
    df: DataFrame, col: str = "clean", style: Style = DEFAULT_STYLE
) -> DataFrame:
    """Add ``is_year_header``: by default, true if the entire text is a year from 2000 to 2099."""
    return df.withColumn("is_year_header", matches_style(col, style, "year_header"))


def tag_series_headers(items: DataFrame, style: Style = DEFAULT_STYLE) -> DataFrame:
    """Add ``is_series_header``: true for a bullet that contains the word "series" and no publication date."""
    return items.withColumn(
        "is_series_header", is_series_header(F.col("line_type"), F.col("clean"), style)
    )


def _year_context() -> dict[str, Column]:
    return {"ban_year": year_header_value(F.col("is_year_header"), F.col("clean"))}


def _series_context() -> dict[str, Column]:
    series = series_header_context(
        F.col("is_series_header"), F.col("line_no"), F.col("clean")
    )
    return {
        "series": F.when(
            F.col("is_year_header") | (F.col("line_type") == BULLET), series
        )
    }


def _unpack_series(items: DataFrame) -> DataFrame:
    series = F.when(
        F.col("is_series_header") | (F.col("line_type") == SUB_BULLET), F.col("series")
    )
    return items.withColumns(
        {"series_line": series["line"], "series_text": series["text"]}
    ).drop("series")


def fill_section_year(items: DataFrame) -> DataFrame:
    """Forward-fill ``ban_year`` from the document's year headers. It is null before the first header."""
    return forward_fill(items, _year_context())


def fill_series_context(items: DataFrame) -> DataFrame:
    """Add each series header's ``series_line`` and ``series_text`` to the header and its sub-bullets.

    A series ends at the next bullet or year header. All other items get nulls.
    """
    return _unpack_series(forward_fill(items, _series_context()))


def fill_headings(items: DataFrame) -> DataFrame:
    """Combine ``fill_section_year`` and ``fill_series_context`` in a single pass."""
    return _unpack_series(forward_fill(items, {**_year_context(), **_series_context()}))


def series_title(heading: ColumnOrName) -> Column:
    """Return the part of a series heading before a colon or "by", or null if that part is empty."""
    return empty_to_null(trim(remove(heading, patterns.SERIES_CREDIT)))


def parse_series_headers(
    items: DataFrame, col: str = "series_text", style: Style = DEFAULT_STYLE
) -> DataFrame:
    """Extract ``series_title`` and ``series_author`` from the series heading. Missing values are null.

    If no author rule matches, the heading is parsed as "Title: Author".
    """
    after_colon = trim(F.regexp_extract(col, patterns.AFTER_COLON, 1))
    author = F.coalesce(author_by_rule("heading", "heading_rule"), after_colon)
    return (
        items.withColumn("heading", strip_marker(col, style))
        .withColumn("lowered", F.lower("heading"))
        .transform(
            with_computed_columns,
            {"heading_rule": first_fitting_rule("heading", "lowered")},
        )
        .transform(with_computed_columns, {"series_author": author})
        .withColumns(
            {
                "series_title": series_title(col),
                "series_author": empty_to_null("series_author"),
            }
        )
        .drop("heading", "lowered", "heading_rule")
    )


def is_entry(style: Style = DEFAULT_STYLE) -> Column:
    """Return true for non-heading list items, and for non-list text whose ``clean`` value still starts with a marker."""
    is_list_item = (F.col("line_type") != OTHER) | matches_style(
        "clean", style, "marker"
    )
    return is_list_item & ~F.col("is_year_header") & ~F.col("is_series_header")


def select_entries(items: DataFrame, style: Style = DEFAULT_STYLE) -> DataFrame:
    """Filter items to publication entries. Call this after the headings have been forward-filled."""
    return items.where(is_entry(style))
