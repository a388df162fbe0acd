"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import let, index_range
from shelfwatch.functions.text import ColumnOrName, null_to_empty

# Words are delimited by ASCII whitespace only.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_CHARS = 1024


def words(text: ColumnOrName) -> Column:
    """Split text into words, in order. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD), 0)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def document_key() -> Column:
    """Build a compact join key that distinguishes rows even when ``doc_id`` is null or shared by several texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def int_div(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def sliding_ngrams(tokens: Column, n: int, count: Column) -> Column:
    """Return the first ``count`` space-joined n-grams. Those that run past the end of the array are truncated."""
    return F.transform(
        index_range(count),
        lambda pos: F.concat_ws(" ", *(F.get(tokens, pos + i) for i in range(n))),
    )


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def chunk_text(text: ColumnOrName) -> Column:
    """Split text into chunks of ``CHUNK_CHARS`` characters plus a remainder, to process long texts incrementally."""
    return F.regexp_extract_all(
        null_to_empty(text), F.lit(f"(?s).{{1,{CHUNK_CHARS}}}+"), 0
    )


def entropy(text: ColumnOrName) -> Column:
    """Compute the text's Shannon entropy in bits per character; 0 for null or empty text."""

    def compute_entropy(value: Column) -> Column:
        def entropy_term(char: Column) -> Column:
            count = (
                F.octet_length(value) - F.octet_length(F.replace(value, char))
            ) / F.octet_length(char)
            return let(count / F.length(value), lambda p: -p * F.log2(p))

        chars_per_chunk = F.transform(
            chunk_text(value), lambda chunk: F.array_distinct(F.split(chunk, ""))
        )
        return total(
            F.transform(
                F.sort_array(F.array_distinct(F.flatten(chars_per_chunk))), entropy_term
            ),
            "double",
        )

    return let(F.make_valid_utf8(null_to_empty(text)), compute_entropy)
