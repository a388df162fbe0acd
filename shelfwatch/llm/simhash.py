"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

Follows Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002), and Pagh,
"Locality-sensitive hashing without false negatives" (SODA 2016). Fingerprints are bucketed by a family of bit
masks, built so that every pair within the maximum Hamming distance shares a bucket. There are no false negatives.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import let
from shelfwatch.llm.expressions import ascii_lower, document_key, sliding_ngrams, words
from shelfwatch.llm.tables import deduplicate_by_key
from shelfwatch.llm.tasks import close_pairs
from shelfwatch.operators.components import connected_components
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize

_LOW_32_BITS_MASK = (1 << 32) - 1


def build_covering_masks(max_distance: int) -> list[int]:
    """Build signed 64-bit masks such that, for any ``max_distance`` bit positions, some mask is 0 at all of them.

    Each position is assigned a nonzero vector of ``max_distance + 1`` bits, and the mask for a vector v keeps
    the positions whose vector has an odd dot product with v. Any ``max_distance`` vectors are too few to
    span the space, so some v has an even dot product with all of them.
    """
    n_masks = 2 ** (max_distance + 1) - 1
    masks = [
        sum(((bit % n_masks + 1) & v).bit_count() % 2 << bit for bit in range(64))
        for v in range(1, n_masks + 1)
    ]
    return [mask - (mask >> 63 << 64) for mask in masks]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute a 64-bit ``fingerprint`` per distinct ``document``: the bits set in over half of its shingle hashes.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text under ``shingle_words`` words is one
    shingle, and a text with no words has fingerprint 0. Bit counts are aggregated map-side, before the shuffle.
    """

    def hash_shingles(tokens: Column) -> Column:
        count = F.greatest(
            F.size(tokens) - shingle_words + 1, F.least(F.size(tokens), F.lit(1))
        )
        return F.transform(
            sliding_ngrams(tokens, shingle_words, count),
            lambda shingle: F.xxhash64(shingle),
        )

    keyed = docs.select(
        document_key().alias("document"),
        let(words(ascii_lower("text")), hash_shingles).alias("hashes"),
    )
    hashes = keyed.select("document.*", F.explode_outer("hashes").alias("hash"))
    # Each sum packs two counters: bit i in the low 32 bits and bit i + 32 in the high 32 bits.
    sums = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(1 << 32 | 1)).alias(f"votes{bit}")
        for bit in range(32)
    ]
    votes = hashes.groupBy("doc_id", "text_hash").agg(
        F.count("hash").alias("n_shingles"), *sums
    )
    counts = [F.col(f"votes{bit}").bitwiseAND(_LOW_32_BITS_MASK) for bit in range(32)]
    counts += [F.shiftright(f"votes{bit}", 32) for bit in range(32)]
    bits = [
        F.shiftleft((2 * count > F.col("n_shingles")).cast("bigint"), bit)
        for bit, count in enumerate(counts)
    ]
    fingerprint = F.zeroifnull(reduce(lambda left, right: left.bitwiseOR(right), bits))
    return votes.select(
        F.struct("doc_id", "text_hash").alias("document"),
        fingerprint.alias("fingerprint"),
    )


def find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, tile_rows: int = 4096
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all ``fingerprint`` pairs within ``max_distance``.

    Buckets larger than ``tile_rows`` are hash-partitioned, and each pair of parts is compared in its own
    tile, so no task holds a whole hot bucket and no pair is missed. Tasks emit a spanning forest
    instead of all matching pairs.
    """
    buckets = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in build_covering_masks(max_distance)
    ]
    entries = distinct_fingerprints.select(
        "fingerprint", F.explode(F.array(*buckets)).alias("bucket")
    )
    candidate_buckets = entries.groupBy("bucket").count().where("count > 1")
    part_counts = candidate_buckets.select(
        "bucket", F.ceil(F.col("count") / tile_rows).cast("int").alias("n_parts")
    )
    replicated = lookup_join(entries, part_counts, ["bucket"], "inner").select(
        "fingerprint",
        "bucket",
        F.pmod(F.hash("fingerprint"), "n_parts").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("other"),
    )
    tile = F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
    tiles = (
        replicated.select(tile.alias("tile"), "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return tiles.mapInArrow(
        lambda batches: close_pairs.find_edges_in_tiles(batches, max_distance),
        "a bigint, b bigint",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return ``document``, ``fingerprint`` and ``leader``, the first document in its connected component."""
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    # Deduplicate first, so the search only sees distinct fingerprints regardless of the number of copies.
    sort_key = F.struct(F.isnull("document.doc_id").alias("is_nameless"), "document")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, tile_rows)
    )
    labelled = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    leaders = labelled.groupBy("component").agg(
        F.min("first")["document"].alias("leader")
    )
    leader_by_fingerprint = lookup_join(labelled, leaders, ["component"]).select(
        "fingerprint", "leader"
    )
    return lookup_join(fingerprints, leader_by_fingerprint, ["fingerprint"])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 4096,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each distinct ``(doc_id, text)``.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts are read in full. Null and blank
    texts have fingerprint 0 and are linked as usual. Null ids are linked too, but ``component_id`` is only null
    if all ids in the component are. Other columns are ignored, regardless of name. Empty input gives empty output.
    """
    assignments = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return assignments.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_rows: int = 4096,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per group from ``find_near_duplicate_groups``.

    All columns are preserved, regardless of name. Null and blank texts share a group, as do duplicate rows.
    Empty input gives empty output.
    """
    leaders = (
        _assign_components(docs, shingle_words, max_distance, tile_rows)
        .where("document = leader")
        .select("document")
    )
    return (
        deduplicate_by_key(docs, document_key())
        .join(leaders, "document", "left_semi")
        .select("row.*")
    )
