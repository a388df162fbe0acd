"""Column functions for whitespace handling, text normalization and tokenization.

Whitespace always means Unicode whitespace, including tabs, line breaks and non-breaking spaces.
Spark's built-in ``trim`` only removes ASCII spaces.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def trim(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def squish(text: ColumnOrName) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"(?U)\s+", " "))


def normalize_text(text: ColumnOrName) -> Column:
    """Build a comparison key by trimming, collapsing whitespace and lowercasing."""
    return F.lower(squish(text))


def normalize_nfc(text: ColumnOrName) -> Column:
    """Normalize the text to Unicode NFC using the ICU library bundled with Spark."""
    normalized = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(
        to_column(text)
    )


def is_filled(text: ColumnOrName) -> Column:
    """Return whether the text contains a non-whitespace character; false for null."""
    return F.isnotnull(text) & to_column(text).rlike(r"(?U)\S")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def remove(text: ColumnOrName, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(text, pattern, "")


def contains_any(text: ColumnOrName, *substrings: str) -> Column:
    """Return whether the text contains any of the substrings. Much cheaper than a regular expression."""
    return reduce(or_, map(to_column(text).contains, substrings))


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into distinct runs of letters and decimal digits, in order of first appearance."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Hash long values into a compact 128-bit key. The risk of accidental collisions is negligible at any scale."""
    return F.struct(
        *(F.xxhash64(F.lit(seed), *columns).alias(f"hash{seed}") for seed in (1, 2))
    )
