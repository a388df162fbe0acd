"""Reports on the authors of banned publications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.authors import author_keys
from shelfwatch.functions.text import normalize_nfc, is_filled
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.components import connected_components, with_component
from shelfwatch.operators.records import with_title_key
from shelfwatch.operators.skew import lookup_join, top_n_per_group
from shelfwatch.scratch import materialize, store


def top_authors_per_state(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` authors with the most banned titles in each state. A title counts for every co-author."""
    author_counts = (
        with_title_key(records.where(is_filled("author")))
        .withColumn("author_key", F.explode(author_keys("author")))
        .groupBy("state", "author_key")
        .agg(
            F.count_distinct("title_key").alias("n_titles"),
            F.count("*").alias("n_records"),
        )
    )
    ranked = top_n_per_group(
        author_counts,
        ["state"],
        [F.desc("n_titles"), F.desc("n_records"), "author_key"],
        n,
    )
    return ranked.select("state", "author_key", "place", "n_titles", "n_records")


def coauthor_groups(records: DataFrame) -> DataFrame:
    """Assign each author to a connected component of the co-author graph, with its author and title counts.

    An edge from a work's first author to each co-author is enough to connect them all.
    """
    title_authors = (
        records.where(is_filled("author")).select("title", "author").distinct()
    )
    works = materialize(
        with_title_key(title_authors).select(
            "title_key", author_keys("author").alias("names")
        )
    )
    works = works.where(F.size("names") > 0).withColumn("lead", F.get("names", 0))
    edges = works.select("lead", F.explode("names").alias("author_key"))
    components = materialize(
        connected_components(
            edges.where("lead != author_key").toDF("a", "b").distinct()
        )
    )

    authors = with_component(
        edges.select("author_key").distinct(), "author_key", components
    )
    sizes = authors.groupBy("component").agg(
        F.min("author_key").alias("group_key"), F.count("*").alias("n_authors")
    )
    titles = with_component(works.select("lead", "title_key"), "lead", components)
    groups = sizes.join(
        titles.groupBy("component").agg(
            F.count_distinct("title_key").alias("n_titles")
        ),
        "component",
    )
    return lookup_join(authors, groups, ["component"]).drop("component")


def _resolve_comma_names(segments: DataFrame, known_names: DataFrame) -> DataFrame:
    """Resolve each ``piece`` containing a comma to author ``names`` by matching against ``known_names``."""
    parts = F.transform(F.split("piece", ","), lambda part: F.trim(part))
    reversed_name = F.when(
        F.size("parts") == 2, F.array(F.concat_ws(" ", F.reverse("parts")))
    )
    parsed = with_computed_columns(segments, {"parts": parts}).withColumn(
        "turned", reversed_name
    )
    candidates = parsed.select(
        "piece", F.posexplode(F.array("turned", "parts")).alias("reading", "names")
    )
    candidates = candidates.select("piece", "reading", F.explode("names").alias("name"))
    joined = lookup_join(
        candidates, known_names.withColumn("is_known", F.lit(True)), ["name"]
    )
    checked_parses = joined.groupBy("piece", "reading").agg(
        F.bool_and(F.isnotnull("is_known")).alias("fits")
    )
    best_parses = (
        checked_parses.where("fits")
        .groupBy("piece")
        .agg(F.min("reading").alias("reading"))
    )
    names = F.coalesce(F.get(F.array("turned", "parts"), "reading"), F.array("piece"))
    return parsed.join(best_parses, "piece", "left").select(
        "piece", names.alias("names")
    )


def resolve_author_names(records: DataFrame) -> DataFrame:
    """Map each record to one canonical ``author_key`` per author, with that key's ``n_records`` and ``n_states``.

    A comma can mean "last, first" or separate two authors. Names listed anywhere without a comma disambiguate:
    "quill, nora" becomes "nora quill" if that is known, else two authors if both are known, else stays unchanged.
    Names are resolved once per distinct ``author`` value, regardless of how many records share it.
    """
    state_counts = (
        records.where(F.isnotnull("author")).groupBy("author", "state").count()
    )
    raw_authors = state_counts.groupBy("author").agg(
        F.collect_list(F.struct("state", "count")).alias("listings")
    )
    normalized = F.regexp_replace(F.lower("author"), r"(?U)\s+", " ")
    raw_segments = F.split(normalize_nfc("folded"), ";|&| and ")
    segments = F.array_remove(
        F.transform(raw_segments, lambda segment: F.btrim(segment, F.lit(' ,"'))), ""
    )
    segmented = raw_authors.withColumn("folded", normalized).withColumn(
        "pieces", segments
    )
    segmented = store(
        segmented.select("author", "listings", F.explode("pieces").alias("piece")),
        "author-pieces",
    )

    unique_segments = segmented.select("piece").distinct()
    has_comma = F.col("piece").contains(",")
    resolved = _resolve_comma_names(
        unique_segments.where(has_comma), unique_segments.where(~has_comma).toDF("name")
    )
    key = F.explode(F.coalesce("names", F.array("piece"))).alias("author_key")
    keyed = (
        lookup_join(segmented, resolved, ["piece"])
        .select("author", "listings", key)
        .dropDuplicates(["author", "author_key"])
    )
    keyed = materialize(keyed)
    totals = keyed.select("author_key", F.inline("listings")).groupBy("author_key")
    totals = totals.agg(
        F.sum("count").alias("n_records"), F.count_distinct("state").alias("n_states")
    )
    author_lookup = lookup_join(keyed.drop("listings"), totals, ["author_key"])
    return lookup_join(
        records.select("record_id", "author"), author_lookup, ["author"], "inner"
    ).drop("author")
