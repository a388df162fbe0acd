"""Linked tables for browsing the current bans: publications, their bans, and the flags raised on them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analysis.variants import title_variant_clusters
from shelfwatch.functions.aggregates import top_value
from shelfwatch.functions.text import normalize_text
from shelfwatch.jobs.publishing import publishing_outcomes
from shelfwatch.operators.records import with_title_key
from shelfwatch.operators.skew import lookup_join
from shelfwatch.schemas import RECORD_COLUMNS
from shelfwatch.scratch import store
from shelfwatch.sources.folders import HadoopFolder

PUBLICATION_KEY = "canonical_title"


class BrowseCatalog(NamedTuple):
    """The three catalog tables, each stored under its field name. The join key is ``canonical_title``."""

    publications: DataFrame
    bans: DataFrame
    flags: DataFrame


def _aggregate_publications(bans: DataFrame, title_variants: DataFrame) -> DataFrame:
    """Summarize bans per publication, pre-aggregating by author so that widely banned titles do not cause skew."""
    year = F.regexp_substr("date", F.lit("[0-9]{4}"))
    author_stats = bans.groupBy(
        PUBLICATION_KEY, F.nullif("author", F.lit("")).alias("author")
    ).agg(
        F.count("*").alias("n_bans"),
        F.collect_set("state").alias("states"),
        F.min(year).alias("first_year"),
    )
    totals = author_stats.groupBy(PUBLICATION_KEY).agg(
        top_value("author", "n_bans").alias("author"),
        F.sum("n_bans").alias("n_bans"),
        F.min("first_year").alias("first_year"),
    )
    exploded_states = author_stats.select(
        PUBLICATION_KEY, F.explode_outer("states").alias("state")
    )
    states = exploded_states.groupBy(PUBLICATION_KEY).agg(
        F.sort_array(F.collect_set("state")).alias("states")
    )
    variant_counts = title_variants.groupBy(PUBLICATION_KEY).agg(
        F.count("*").alias("n_variants")
    )
    joined = totals.join(states, PUBLICATION_KEY).join(variant_counts, PUBLICATION_KEY)
    return joined.select(
        PUBLICATION_KEY, "author", "n_variants", "n_bans", "states", "first_year"
    )


def _link_flags(
    flags: DataFrame, title_variants: DataFrame, publications: DataFrame
) -> DataFrame:
    """Left join flags to publications by title. A flag with a state only matches a publication banned there."""
    title_lookup = lookup_join(
        title_variants,
        publications.select(PUBLICATION_KEY, "states"),
        [PUBLICATION_KEY],
    )
    joined = lookup_join(
        flags.withColumn("title_key", normalize_text("title")),
        title_lookup,
        ["title_key"],
    )
    state_matches = F.isnull("state") | F.array_contains("states", F.col("state"))
    return joined.select(
        *flags.columns,
        F.when(state_matches, F.col(PUBLICATION_KEY)).alias(PUBLICATION_KEY),
    )


def build_browse_catalog(
    submitted: DataFrame,
    corrections: DataFrame,
    deliveries: DataFrame,
    flags: DataFrame,
    output_dir: str,
) -> BrowseCatalog:
    """Write the catalog of the records that ``publish_current_bans`` would publish.

    Title variants transitively linked by single edits form one publication, named after the most frequent variant.
    Its author is the most frequent one, with ties broken by code point order. Existing tables are replaced
    only after all three are written, so a failed run leaves the previous catalog and its references intact.
    """
    spark = submitted.sparkSession
    folder = HadoopFolder(submitted.sparkSession, output_dir)
    published = publishing_outcomes(submitted, corrections, deliveries).where(
        "outcome = 'published'"
    )
    records = store(
        published.select("record_id", "state", *RECORD_COLUMNS), "current-bans"
    )
    title_variants = store(
        title_variant_clusters(records).select("title_key", PUBLICATION_KEY),
        "spellings",
    )

    with folder.publishing() as staging_dir:

        def stage_table(name: str, df: DataFrame) -> DataFrame:
            df.write.parquet(f"{folder.path}/{staging_dir}/{name}")
            return spark.read.schema(df.schema).parquet(
                f"{folder.path}/{staging_dir}/{name}"
            )

        bans = stage_table(
            "bans",
            lookup_join(with_title_key(records), title_variants, ["title_key"]).drop(
                "title_key"
            ),
        )
        publications = store(
            _aggregate_publications(bans, title_variants), "publications"
        )
        linked_flags = stage_table(
            "flags", _link_flags(flags, title_variants, publications)
        )
        flag_counts = linked_flags.groupBy(PUBLICATION_KEY).agg(
            F.count("*").alias("n_flags")
        )
        publications = stage_table(
            "publications",
            publications.join(flag_counts, PUBLICATION_KEY, "left").fillna(
                0, "n_flags"
            ),
        )
    tables = BrowseCatalog(publications, bans, linked_flags)._asdict().items()
    return BrowseCatalog(
        *(
            spark.read.schema(df.schema).parquet(f"{folder.path}/{name}")
            for name, df in tables
        )
    )
