"""Title extraction from free-text entries. Every step only removes characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import patterns
from shelfwatch.functions.text import WHITE_SPACE, ColumnOrName, to_column, remove


def strip_date_suffix(text: ColumnOrName) -> Column:
    """Remove everything from the first date onward, including the preceding comma and whitespace."""
    return remove(text, patterns.DATE_SUFFIX)


def strip_possessive_and_quotes(text: ColumnOrName) -> Column:
    """Remove a leading "Name's", then quotes around the whole text or around the part before a hyphen."""
    return F.regexp_replace(
        remove(text, patterns.POSSESSIVE_PREFIX), patterns.OPENING_QUOTE, "$1$2"
    )


def strip_colon_credit(text: ColumnOrName) -> Column:
    """Remove ": Name published ...", unless the text after the colon looks like a subtitle."""
    is_subtitle = F.regexp_extract(text, patterns.COLON_CLAUSE, 1).rlike(
        patterns.SUBTITLE
    )
    return F.when(is_subtitle, to_column(text)).otherwise(
        F.regexp_replace(text, patterns.COLON_CREDIT, "$1")
    )


def strip_byline(text: ColumnOrName) -> Column:
    """Remove ", by Name", "- author Name" or " by First Last", and everything after it."""
    return F.regexp_replace(
        remove(text, patterns.PUNCTUATED_BYLINE), patterns.BARE_BYLINE, "$1"
    )


def strip_separators(text: ColumnOrName) -> Column:
    """Trim whitespace and remove trailing separators left by earlier steps."""
    return F.rtrim(F.ltrim(text, F.lit(WHITE_SPACE)), F.lit(";,/-" + WHITE_SPACE))


def strip_trailing_name(text: ColumnOrName) -> Column:
    """Remove the last comma-separated segment if it looks like a name, along with any trailing parenthetical.

    The parenthetical must open after the second-to-last closing parenthesis. One backward search finds that, and
    every "(" before it is masked as ")", so the regex never has to scan for the end of a parenthetical.
    """
    suffix = F.when(
        to_column(text).endswith(")"), F.substring_index(text, ")", -2)
    ).otherwise("")
    masked_prefix = F.replace(
        F.left(text, F.length(text) - F.length(suffix)), F.lit("("), F.lit(")")
    )
    stripped = F.left(
        text,
        F.length(remove(F.concat(masked_prefix, suffix), patterns.FINAL_NAME_SEGMENT)),
    )
    return F.when(to_column(text).contains("("), stripped).otherwise(
        remove(text, patterns.FINAL_NAME_SEGMENT)
    )


def strip_trailing_quotes(text: ColumnOrName) -> Column:
    """Remove trailing commas and straight double quotes."""
    return F.rtrim(text, F.lit(',"'))
