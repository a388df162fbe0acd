"""Parse date strings and convert timestamps to dates. These expressions never raise on invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName, to_column

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Date formats used in review logs. Each pattern must match the whole value.
DATE_FORMAT_PATTERNS = {
    "year": r"\A[0-9]{4}\z",
    "iso": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "slash": r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z",
    "dot": r"\A([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})\z",
    "month_name": rf"(?i)\A({'|'.join(MONTH_NAMES)}) ([0-9]{{1,2}}), ([0-9]{{4}})\z",
}

SECONDS_PER_DAY = 86_400


def detect_date_format(text: ColumnOrName) -> Column:
    """Return the ``DATE_FORMAT_PATTERNS`` key matching whitespace-normalized text, else ``missing`` or ``other``."""
    text = to_column(text)
    format_name = F.when(text.isNull() | (text == ""), "missing")
    for name, pattern in DATE_FORMAT_PATTERNS.items():
        format_name = format_name.when(text.rlike(pattern), name)
    return format_name.otherwise("other")


def try_cast_date(year_month_day: Column) -> Column:
    """Cast a yyyy-M-d string to a date, returning null for invalid dates, including year 0."""
    return F.replace(year_month_day, F.lit("0000-"), F.lit("?")).try_cast("date")


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd date, returning null if it is invalid."""
    text = to_column(text)
    return F.when(text.rlike(DATE_FORMAT_PATTERNS["iso"]), try_cast_date(text))


def parse_date(text: ColumnOrName) -> Column:
    """Parse whitespace-normalized text as a full date in any of the ``DATE_FORMAT_PATTERNS``, or return null."""
    text = to_column(text)
    month_no = F.find_in_set(
        F.lower(F.substring_index(text, " ", 1)), F.lit(",".join(MONTH_NAMES).lower())
    )
    day_no = F.regexp_extract(text, DATE_FORMAT_PATTERNS["month_name"], 2)
    return try_cast_date(
        F.when(text.rlike(DATE_FORMAT_PATTERNS["iso"]), text)
        .when(
            text.rlike(DATE_FORMAT_PATTERNS["slash"]),
            F.regexp_replace(text, DATE_FORMAT_PATTERNS["slash"], "$3-$1-$2"),
        )
        .when(
            text.rlike(DATE_FORMAT_PATTERNS["dot"]),
            F.regexp_replace(text, DATE_FORMAT_PATTERNS["dot"], "$3-$1-$2"),
        )
        .when(
            day_no != "",
            F.concat_ws("-", F.substring_index(text, " ", -1), month_no, day_no),
        )
    )


def parse_date_with_formats(text: ColumnOrName, formats: Sequence[str]) -> Column:
    """Parse a date with the first matching Spark datetime pattern, such as ``d/M/yyyy``, or return null."""
    return F.coalesce(
        *(F.try_to_date(text, pattern) for pattern in formats), F.lit(None).cast("date")
    )


def is_valid_date(text: ColumnOrName) -> Column:
    """Return true for values allowed in the ``date`` column: yyyy or a valid yyyy-MM-dd. Null yields false."""
    return F.coalesce(
        to_column(text).rlike(DATE_FORMAT_PATTERNS["year"])
        | parse_iso_date(text).isNotNull(),
        F.lit(False),
    )


def valid_year(text: ColumnOrName) -> Column:
    """Extract the four-digit year from a valid date, or return null."""
    return F.when(is_valid_date(text), F.substring(text, 1, 4))


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
