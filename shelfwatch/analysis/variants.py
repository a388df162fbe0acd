"""Cluster spelling variants of titles by edit distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.analysis.titles import summarise_titles, title_listings
from shelfwatch.functions.text import fingerprint
from shelfwatch.operators.components import connected_components, with_component
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import materialize

# Titles are split into chunks of this many characters. The text outside a chunk is hashed once per
# chunk rather than once per position, which keeps very long titles cheap to process.
_CHUNK_CHARS = 64


def _wildcard_variants(titles: DataFrame) -> DataFrame:
    """Hash every variant of a title with one wildcard, either replacing a character (``width`` 1) or inserted (0).

    Two titles are one edit apart if and only if they share a variant. Digits are never replaced by
    a wildcard, which keeps numbered volumes and issues separate.
    """
    width = F.col("width")
    start = F.col("start")
    offset = F.col("offset")
    context_hash = fingerprint(
        F.left("title_key", start),
        F.substr("title_key", start + width + _CHUNK_CHARS + 1),
    )
    chunk = F.substr("title_key", start + 1, width + _CHUNK_CHARS)
    chunks = (
        titles.withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn(
            "start",
            F.explode(
                F.sequence(F.lit(0), F.length("title_key") - width, F.lit(_CHUNK_CHARS))
            ),
        )
        .select("title_id", "width", chunk.alias("piece"), context_hash.alias("around"))
    )
    last_offset = F.least(F.length("piece") - width, F.lit(_CHUNK_CHARS - 1))
    variant_hash = fingerprint(
        "around", F.left("piece", offset), F.substr("piece", offset + width + 1)
    )
    return (
        chunks.withColumn("offset", F.explode(F.sequence(F.lit(0), last_offset)))
        .where(~F.substr("piece", offset + 1, width).between("0", "9"))
        .select("title_id", variant_hash.alias("form"))
        .select("title_id", "form.*")
    )


def single_edit_links(titles: DataFrame) -> DataFrame:
    """Return edges ``(a, b)`` between the ids of titles that differ by one insertion, deletion or substitution.

    Titles that share a wildcard variant, at most one per character of the alphabet, are linked to
    the smallest id in the group rather than pairwise.
    """
    min_id = F.min("title_id").over(Window.partitionBy("hash1", "hash2"))
    return (
        _wildcard_variants(titles)
        .select(min_id.alias("a"), F.col("title_id").alias("b"))
        .where("a != b")
        .distinct()
    )


def title_variant_clusters(records: DataFrame, min_chars: int = 8) -> DataFrame:
    """Cluster title keys connected by single edits and map each to its cluster's most listed spelling.

    Titles shorter than ``min_chars`` are not clustered, since one edit usually makes them a different word.
    """
    titles = materialize(
        title_listings(records).withColumn("title_id", F.monotonically_increasing_id())
    )
    edges = single_edit_links(titles.where(F.length("title_key") >= min_chars))
    titles = materialize(
        with_component(titles, "title_id", connected_components(edges))
    )
    clusters = summarise_titles(titles, "component").selectExpr(
        "component",
        "top_title as canonical_title",
        "n_titles as n_variants",
        "n_states",
    )
    return lookup_join(
        titles.select("component", "title_key", "n_records"), clusters, ["component"]
    ).drop("component")
