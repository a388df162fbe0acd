"""Find lists that share most of their titles, using an exact set-similarity join.

Similar sets must share one of their rarest elements (prefix and positional filtering;
Xiao, Wang, Lin and Yu, WWW 2008). Titles banned nearly everywhere therefore never generate
candidate pairs, and neither do editions of the same list or exact duplicates of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.operators.records import with_title_key
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize

# Titles in the same power-of-two frequency band are hashed into this many rank buckets (steps).
_STEPS_PER_DOUBLING = 16

# A title in the prefixes of more than this many owners is salted across multiple tasks.
_OWNERS_PER_SALT = 64


def _build_prefix_index(
    titles: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's prefix (its rarest titles), with ``n_left``: its title count in this bucket and later ones.

    There are about a thousand rank buckets, so a set's window partition holds only its per-bucket counts.
    """
    tie_break = F.pmod(F.xxhash64("title"), F.lit(_STEPS_PER_DOUBLING))
    buckets = titles.groupBy("title").agg(
        (F.floor(F.log2(F.count("*"))) * _STEPS_PER_DOUBLING + tie_break).alias("step")
    )
    ranked = materialize(lookup_join(titles, buckets, ["title"]))
    n_remaining = F.sum("count").over(
        Window.partitionBy("set_id").orderBy(F.desc("step"))
    )
    prefix_buckets = (
        ranked.where(
            F.col("step") >= _STEPS_PER_DOUBLING
        )  # Titles in lower buckets occur in only one set.
        .groupBy("set_id", "step")
        .count()
        .withColumn("n_left", n_remaining)
        .join(sets, "set_id")
        .where(F.col("n_left") / F.col("size") >= threshold)
    )
    prefixes = lookup_join(ranked, prefix_buckets, ["set_id", "step"], "inner")
    return prefixes.select("title", "owner", "set_id", "size", "n_left")


def _join_prefixes_salted(prefixes: DataFrame) -> DataFrame:
    """Pair distinct owners whose prefixes share a title. One side is salted and the other replicated per salt."""
    owners = prefixes.select("title", "owner").distinct()
    shared_titles = owners.groupBy("title").count().where("count > 1")
    owners = lookup_join(owners, shared_titles, ["title"], "inner")
    n_salts = F.ceil(F.col("count") / _OWNERS_PER_SALT)
    join_keys = ["title", "salt"]
    salted = owners.select("title", F.pmod(F.xxhash64("owner"), n_salts), "owner").toDF(
        *join_keys, "owner_a"
    )
    replicated = owners.select(
        "title", F.explode(F.sequence(F.lit(0), n_salts - 1)), "owner"
    ).toDF(*join_keys, "owner_b")
    return salted.join(replicated.hint("merge"), join_keys).where("owner_a < owner_b")


def _candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return set pairs that could reach ``threshold``, assuming the matched title is the rarest one they share."""
    pairs = _join_prefixes_salted(prefixes)
    for side in "ab":
        side_prefixes = prefixes.toDF(
            "title", *(f"{name}_{side}" for name in ("owner", "set", "size", "n_left"))
        )
        pairs = lookup_join(pairs, side_prefixes, ["title", f"owner_{side}"], "inner")
    max_overlap = F.least("n_left_a", "n_left_b")
    candidates = pairs.where(
        max_overlap / (F.col("size_a") + F.col("size_b") - max_overlap) >= threshold
    )
    return candidates.select("set_a", "set_b", "size_a", "size_b").distinct()


def _verify_candidate_pairs(
    candidates: DataFrame, titles: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidate pairs by exact Jaccard similarity, using joins to avoid collecting a set into one row."""
    probes = lookup_join(titles.toDF("set_a", "title"), candidates, ["set_a"], "inner")
    shared_titles = probes.join(
        titles.toDF("set_b", "title"), ["set_b", "title"], "left_semi"
    )
    jaccard = F.col("n_shared") / (
        F.col("size_a") + F.col("size_b") - F.col("n_shared")
    )
    return (
        shared_titles.groupBy(*candidates.columns)
        .agg(F.count("*").alias("n_shared"))
        .select("set_a", "set_b", "n_shared", jaccard.alias("jaccard"))
        .where(F.col("jaccard") >= threshold)
    )


def _expand_to_document_pairs(set_pairs: DataFrame, doc_sets: DataFrame) -> DataFrame:
    """Expand set pairs to list pairs, then to document pairs, so documents of the same list are never paired."""
    lists = doc_sets.select("set_id", "list_id").distinct()
    pairs = set_pairs
    for side in "ab":
        pairs = lookup_join(
            pairs, lists.toDF(f"set_{side}", f"list_{side}"), [f"set_{side}"], "inner"
        )
    pairs = pairs.where("list_a < list_b or (list_a > list_b and set_a != set_b)")
    for side in "ab":
        join_keys = [f"set_{side}", f"list_{side}"]
        pairs = lookup_join(
            pairs, doc_sets.toDF(*join_keys, f"copy_{side}"), join_keys, "inner"
        )
    id_cols = ("copy_a", "copy_b")
    return pairs.select(
        F.least(*id_cols).alias("doc_a"),
        F.greatest(*id_cols).alias("doc_b"),
        "n_shared",
        "jaccard",
    )


def _deduplicate_title_sets(documents: DataFrame) -> DataFrame:
    """Return one row per distinct title set, using its smallest ``doc_id`` as the ``set_id``.

    The ``owner`` is the set's list if it occurs in only one list, and otherwise the set itself.
    """
    is_shared = F.min("list_id") != F.max("list_id")
    owner_id = F.when(is_shared, F.min("doc_id")).otherwise(F.min("list_id"))
    owner = F.struct(is_shared.alias("is_shared"), owner_id.alias("id"))
    return documents.groupBy("fingerprint", "size").agg(
        F.min("doc_id").alias("set_id"), owner.alias("owner")
    )


def similar_lists(
    records: DataFrame,
    deliveries: DataFrame,
    threshold: float = 0.7,
    min_titles: int = 5,
) -> DataFrame:
    """Return all document pairs from different lists whose title sets have Jaccard similarity >= ``threshold``."""
    doc_titles = materialize(
        with_title_key(records)
        .select("doc_id", F.col("title_key").alias("title"))
        .distinct()
    )
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "title")) for seed in (1, 2))
    )
    documents = (
        doc_titles.groupBy("doc_id")
        .agg(F.count("*").alias("size"), fingerprint.alias("fingerprint"))
        .where(F.col("size") >= min_titles)
        .join(deliveries.select("doc_id", "list_id").dropna(), "doc_id")
    )
    doc_sets = materialize(
        lookup_join(
            documents, _deduplicate_title_sets(documents), ["fingerprint", "size"]
        )
    )
    sets = doc_sets.where("doc_id = set_id").select("set_id", "size", "owner")
    titles = lookup_join(
        doc_titles.toDF("set_id", "title"),
        sets.select("set_id"),
        ["set_id"],
        "left_semi",
    )

    candidates = _candidate_pairs(
        materialize(_build_prefix_index(titles, sets, threshold)), threshold
    )
    exact_matches = sets.where("owner.is_shared").selectExpr(
        "set_id as set_a", "set_id as set_b", "size", "1d"
    )
    similar_pairs = _verify_candidate_pairs(candidates, titles, threshold).union(
        exact_matches
    )
    return _expand_to_document_pairs(
        similar_pairs, doc_sets.select("set_id", "list_id", "doc_id")
    )
