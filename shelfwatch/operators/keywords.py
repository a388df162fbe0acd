"""Case-insensitive matching of a text column against many literal keywords.

Small keyword sets use inline substring checks. Larger sets are indexed by *anchor*, a prefix with one of a few fixed
lengths, and texts are probed only at the lengths in use. Up to a size limit, the index is a hash table embedded in
the query plan, which avoids a shuffle. Above it, anchor hashes are joined. All three strategies give the same results.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import nested_literal, let, index_range
from shelfwatch.functions.text import fingerprint, null_to_empty
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize_and_measure

MAX_INLINE_KEYWORDS = 200
# Size limit for keywords embedded in a query plan, counting each keyword's bytes plus its hash table slots.
MAX_TABLE_BYTES = 2 << 20

_HASH_SLOTS_PER_KEYWORD = 8
_SLOT_BYTES = 8
# Collect matches in batches, because the JVM does not compile generated methods that are too large.
_KEYWORDS_PER_STEP = 40
# A keyword's anchor is its longest prefix of one of these lengths, in bytes.
_ANCHOR_LENGTHS = (16, 8, 4, 2, 1)


@dataclass(frozen=True)
class PreparedKeywords:
    """Distinct, lower-cased keywords: sorted in ``listed`` if they fit in a query plan, otherwise in ``table``."""

    listed: Sequence[str] = ()
    table: DataFrame | None = None
    anchor_lengths: Sequence[int] = ()


# A list of strings, a DataFrame with a ``keyword`` column, or the result of ``prepare_keywords``.
Keywords = Sequence[str] | DataFrame | PreparedKeywords


def distinct_keywords(keywords: DataFrame) -> DataFrame:
    """Return the distinct lower-cased, non-empty keywords."""
    return (
        keywords.where(F.col("keyword") != "")
        .select(F.lower("keyword").alias("keyword"))
        .distinct()
    )


def _anchor_length() -> Column:
    return F.coalesce(
        *(
            F.when(F.octet_length("keyword") >= length, length)
            for length in _ANCHOR_LENGTHS
        )
    )


def prepare_keywords(
    spark: SparkSession,
    keywords: Keywords,
    max_inline: int = MAX_INLINE_KEYWORDS,
    max_table_bytes: int = MAX_TABLE_BYTES,
) -> PreparedKeywords:
    """Deduplicate keywords and choose a matching strategy by size. The result can be reused across searches.

    Keywords are lower-cased in Spark, like the texts, because Python's Unicode case mappings differ from Spark's.
    """
    if isinstance(keywords, PreparedKeywords):
        return keywords
    if not isinstance(keywords, DataFrame):
        keywords = spark.range(0, 1, 1, 1).select(
            F.explode(nested_literal(list(keywords), "array<string>")).alias("keyword")
        )
    rows = distinct_keywords(keywords).take(max_inline + 1)
    if len(rows) <= max_inline:
        return PreparedKeywords(sorted(row.keyword for row in rows))

    n_bytes = F.sum(F.octet_length("keyword") + _HASH_SLOTS_PER_KEYWORD * _SLOT_BYTES)
    table, metrics = materialize_and_measure(
        distinct_keywords(keywords), size=n_bytes, lengths=F.bit_or(_anchor_length())
    )
    lengths = [length for length in _ANCHOR_LENGTHS if length & metrics["lengths"]]
    if metrics["size"] > max_table_bytes:
        return PreparedKeywords(table=table, anchor_lengths=lengths)
    return PreparedKeywords(
        sorted(row.keyword for row in table.collect()), anchor_lengths=lengths
    )


def _to_sql_literal(text: str) -> str:
    """Hex-encode a SQL string to avoid escaping. Hundreds of predicates are much faster to build as SQL than as Columns."""
    return f"string(x'{text.encode().hex()}')"


def _contains_any_keyword(keywords: Sequence[str]) -> Column:
    """Build an OR of substring checks, which with codegen is faster than a single regex of all keywords.

    Keywords that share a trigram are guarded by a single check for that trigram.
    """
    remaining, predicates = keywords, ["false"]
    while remaining:
        trigrams = (
            trigram
            for k in remaining
            for trigram in {k[i : i + 3] for i in range(max(len(k) - 2, 1))}
        )
        ((top_trigram, _),) = Counter(sorted(trigrams)).most_common(1)
        group_sql = " or ".join(
            f"contains(lowered, {_to_sql_literal(keyword)})"
            for keyword in remaining
            if top_trigram in keyword
        )
        predicates.append(
            f"contains(lowered, {_to_sql_literal(top_trigram)}) and ({group_sql})"
        )
        remaining = [keyword for keyword in remaining if top_trigram not in keyword]
    return F.expr(" or ".join(predicates))


def _match_inline(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    result = with_computed_columns(
        df,
        {
            "keywords": F.array().cast("array<string>"),
            "matched": _contains_any_keyword(keywords),
        },
    )
    for batch in batched(map(_to_sql_literal, keywords), _KEYWORDS_PER_STEP):
        matches_sql = ", ".join(
            f"if(contains(lowered, {keyword}), {keyword}, '')" for keyword in batch
        )
        updated_keywords = F.expr(
            f"if(matched, concat(keywords, array_remove(array({matches_sql}), '')), keywords)"
        )
        result = with_computed_columns(result, {"keywords": updated_keywords})
    return result


def _hash_anchor(data: Column, offset: Column | int, length: Column | int) -> Column:
    """Hash ``length`` bytes at ``offset``. Unlike character offsets, byte offsets need no scan of the preceding text."""
    return F.crc32(F.substring(data, offset + 1, length))


def _probe_anchors(
    lengths: Sequence[int], probe: Callable[[Column, Column, int], Column]
) -> Column:
    """Call ``probe(bytes, offsets, length)`` for each anchor length, then concatenate and deduplicate the results."""

    def probe_all(data: Column) -> Column:
        return F.array_distinct(
            F.concat(
                *(probe(data, index_range(F.length(data) - n + 1), n) for n in lengths)
            )
        )

    return let(F.col("lowered").cast("binary"), probe_all)


def _match_by_lookup(df: DataFrame, keywords: PreparedKeywords) -> DataFrame:
    slots = [[] for _ in range(_HASH_SLOTS_PER_KEYWORD * len(keywords.listed) + 1)]
    for keyword in keywords.listed:
        data = keyword.encode()
        length = max(
            length for length in keywords.anchor_lengths if length <= len(data)
        )
        slots[zlib.crc32(data[:length]) % len(slots)].append(keyword)
    n_slots = F.lit(len(slots))

    def lookup_keywords(hash_table: Column) -> Column:
        def find_matches(data: Column, offsets: Column, length: int) -> Column:
            def match_at(offset: Column) -> Column:
                slot = hash_table[
                    (_hash_anchor(data, offset, length) % n_slots).cast("int")
                ]
                return F.filter(
                    slot,
                    lambda kw: F.substring(data, offset + 1, F.octet_length(kw))
                    == kw.cast("binary"),
                )

            return F.flatten(
                F.transform(
                    F.filter(
                        offsets, lambda offset: F.array_size(match_at(offset)) > 0
                    ),
                    match_at,
                )
            )

        return F.sort_array(_probe_anchors(keywords.anchor_lengths, find_matches))

    hash_table = nested_literal(
        [slot or None for slot in slots], "array<array<string>>"
    )
    return with_computed_columns(df, {"keywords": let(hash_table, lookup_keywords)})


def _match_by_join(df: DataFrame, keywords: PreparedKeywords) -> DataFrame:
    def hash_anchors(data: Column, offsets: Column, length: int) -> Column:
        return F.transform(offsets, lambda offset: _hash_anchor(data, offset, length))

    texts = df.withColumn("text_id", fingerprint("lowered"))
    text_anchors = texts.select(
        "text_id",
        F.explode(_probe_anchors(keywords.anchor_lengths, hash_anchors)).alias(
            "anchor"
        ),
    )
    keyword_anchors = keywords.table.withColumn(
        "anchor", _hash_anchor(F.col("keyword").cast("binary"), 0, _anchor_length())
    )
    anchor_matches = lookup_join(text_anchors, keyword_anchors, ["anchor"], "inner")
    candidates = anchor_matches.groupBy("text_id").agg(
        F.sort_array(F.collect_set("keyword")).alias("keywords")
    )
    matches = F.filter(
        F.coalesce("keywords", F.array()),
        lambda keyword: F.contains("lowered", keyword),
    )
    return (
        lookup_join(texts.drop("keywords"), candidates, ["text_id"])
        .withColumn("keywords", matches)
        .drop("text_id")
    )


def _dispatch_match(df: DataFrame, keywords: PreparedKeywords) -> DataFrame:
    if not keywords.anchor_lengths:
        return _match_inline(df, keywords.listed)
    match_fn = _match_by_lookup if keywords.table is None else _match_by_join
    return match_fn(df, keywords).withColumn("matched", F.size("keywords") > 0)


def flag_keywords(df: DataFrame, keywords: Keywords) -> DataFrame:
    """Add only the ``matched`` flag. Expects lower-cased, non-null text in the ``lowered`` column."""
    keywords = prepare_keywords(df.sparkSession, keywords)
    if keywords.anchor_lengths:
        return _dispatch_match(df, keywords).drop("keywords")
    return df.withColumn("matched", _contains_any_keyword(keywords.listed))


def match_keywords(df: DataFrame, col: str, keywords: Keywords) -> DataFrame:
    """Add ``keywords``, the sorted lower-cased keywords found in the text, and a ``matched`` flag.

    Keywords match as literal substrings, regardless of word boundaries. Null text matches nothing.
    """
    lowercased = with_computed_columns(df, {"lowered": F.lower(null_to_empty(col))})
    return _dispatch_match(
        lowercased, prepare_keywords(df.sparkSession, keywords)
    ).drop("lowered")
