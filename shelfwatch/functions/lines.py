"""Classify the lines of a bulleted list and extract the header context inherited by subsequent items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import patterns
from shelfwatch.functions.styles import Style, matches_style
from shelfwatch.functions.text import null_to_empty

BULLET = "bullet"
SUB_BULLET = "sub_bullet"
OTHER = "other"


def line_type(raw_line: Column, style: Style) -> Column:
    """Classify a line as ``bullet``, ``sub_bullet`` or ``other``. The line must retain its indentation."""
    is_bullet = matches_style(raw_line, style, "bullet")
    is_sub_bullet = matches_style(raw_line, style, "sub_bullet")
    return F.when(is_bullet, BULLET).when(is_sub_bullet, SUB_BULLET).otherwise(OTHER)


def is_boundary(
    kind: Column, text: Column, previous_text: Column, style: Style
) -> Column:
    """Return true if a line, given its type and trimmed text, cannot continue the previous item.

    Boundaries are lines with a bullet marker, blank lines and year headers. A year that follows a
    trailing comma completes a date and is not a header.
    """
    is_year_header = matches_style(text, style, "year_header") & ~null_to_empty(
        previous_text
    ).endswith(",")
    return (kind != OTHER) | (text == "") | is_year_header


def is_series_header(kind: Column, clean_text: Column, style: Style) -> Column:
    """Return true for a bullet that has a series keyword and no publication date of its own."""
    return (
        (kind == BULLET)
        & matches_style(clean_text, style, "series_word")
        & ~clean_text.rlike(patterns.FULL_DATE)
    )


def year_header_value(is_year_header: Column, clean_text: Column) -> Column:
    """Extract the four-digit year from a year header, or return null for any other item."""
    return F.when(is_year_header, F.regexp_substr(clean_text, F.lit("[0-9]{4}")))


def series_header_context(
    is_header: Column, line_no: Column, clean_text: Column
) -> Column:
    """Build the series context that a bullet or year header propagates to subsequent items.

    Unless the item is a series header, the fields are null, which ends the current series.
    """
    return F.struct(
        F.when(is_header, line_no).alias("line"),
        F.when(is_header, clean_text).alias("text"),
    )
