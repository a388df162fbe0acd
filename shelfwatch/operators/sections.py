"""Parse outlines incrementally in *sections* (page ranges), so a new page only requires reparsing its section.

A bullet starts a new item and ends any series, so the *inner* lines between a block's first and last
bullets depend on the rest of the document only for a line offset and the current year. Their entries are
parsed once and stored with section-relative line numbers. The few *edge* lines around them are stored
unparsed. The edge lines from a block's last bullet to the next bullet form a boundary segment (``seam``
in column names). Only boundary segments are parsed when sections are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.lines import BULLET
from shelfwatch.functions.styles import DEFAULT_STYLE, ListStyle
from shelfwatch.operators import headings, lines
from shelfwatch.operators.blocks import BLOCK_KEY, preceding_blocks_window, forward_fill
from shelfwatch.operators.outline import tagged_items, fill_heading_context
from shelfwatch.scratch import materialize

PAGES_PER_SECTION = 64
SECTION_KEY = ("doc_id", "section")
PARSED_SCHEMA = (
    "doc_id bigint, section bigint, block bigint, is_inner boolean, line_no bigint, line_type string, text string, "
    "ban_year string, series_line bigint, series_title string"
)


def with_section(
    pages: DataFrame, pages_per_section: int = PAGES_PER_SECTION
) -> DataFrame:
    """Add each page's ``section``, dropping pages with a null ``doc_id`` or ``page_no``."""
    return pages.dropna(subset=["doc_id", "page_no"]).withColumn(
        "section", F.floor(F.col("page_no") / pages_per_section)
    )


def _bullet_line_no() -> Column:
    return F.when(F.col("line_type") == BULLET, F.col("line_no"))


def _entry_columns(text: Column) -> list[Column | str]:
    series_title = headings.series_title("series_text").alias("series_title")
    return [
        "line_no",
        "line_type",
        text.alias("text"),
        "ban_year",
        "series_line",
        series_title,
    ]


def parse_sections(
    pages: DataFrame,
    pages_per_section: int = PAGES_PER_SECTION,
    style: ListStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Parse complete sections into inner entries and edge lines. Every section has at least one edge line.

    ``ban_year`` is the latest year heading among the inner lines of the row's own block.
    """
    section_pages = with_section(pages, pages_per_section).select(
        F.struct(*SECTION_KEY).alias("doc_id"), "page_no", "text"
    )
    line_no = F.col("line_no")
    is_inner = F.col("is_inner")
    block_window = Window.partitionBy(*BLOCK_KEY)
    between_bullets = (line_no >= F.min(_bullet_line_no()).over(block_window)) & (
        line_no < F.max(_bullet_line_no()).over(block_window)
    )
    return (
        lines.classify_lines(
            lines.pages_to_lines(section_pages, pages_per_section, style, one_run=True),
            style,
        )
        .transform(lines.group_continuations, style)
        .withColumn("is_inner", between_bullets.eqNullSafe(True))
        .withColumn("item_no", F.when(is_inner, F.col("item_no")).otherwise(line_no))
        .transform(tagged_items, style)
        .withColumn("is_year_header", is_inner & F.col("is_year_header"))
        .drop("inherited")
        .transform(headings.fill_headings)
        .where(~is_inner | (headings.is_entry(style) & (F.col("text") != "")))
        .select(
            *("doc_id.*", "block", "is_inner"),
            *_entry_columns(F.when(is_inner, F.col("clean")).otherwise(F.col("text"))),
        )
    )


def _compute_block_offsets(edge_lines: DataFrame, version: Sequence[str]) -> DataFrame:
    """Compute each block's line offset (``shift``), the boundary segment open at its start, and the one it opens.

    A boundary segment is identified by its bullet's line number, or 0 at the start of a document.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("block")
    preceding_window = preceding_blocks_window()
    ends_section = F.lead("section").over(doc_window) != F.col("section")
    return (
        edge_lines.groupBy(*SECTION_KEY, "block", *version)
        .agg(
            F.max("line_no").alias("last_line"),
            F.max(_bullet_line_no()).alias("last_bullet"),
        )
        .withColumn("section_lines", F.when(ends_section, F.col("last_line")))
        .withColumn(
            "shift", F.zeroifnull(F.sum("section_lines").over(preceding_window))
        )
        .withColumn("own_seam", F.col("last_bullet") + F.col("shift"))
        .withColumn("open_seam", F.zeroifnull(F.max("own_seam").over(preceding_window)))
        .select("doc_id", "block", *version, "shift", "own_seam", "open_seam")
    )


def _build_boundary_items(
    edge_lines: DataFrame, block_offsets: DataFrame, style: ListStyle
) -> DataFrame:
    """Parse each boundary segment as its own ``block``, using its latest year or else the preceding block's."""
    line_no = F.col("line_no") + F.col("shift")
    segment_id = F.when(line_no >= F.col("own_seam"), F.col("own_seam")).otherwise(
        F.col("open_seam")
    )
    segment_lines = edge_lines.join(block_offsets, ["doc_id", "block"]).select(
        *(
            "doc_id",
            segment_id.alias("block"),
            segment_id.alias("run"),
            line_no.alias("line_no"),
        ),
        *("line_type", "text", F.col("ban_year").alias("inner_year")),
    )
    items = fill_heading_context(
        tagged_items(lines.group_continuations(segment_lines, style), style)
    )
    return items.withColumn("ban_year", F.coalesce("ban_year", "inner_year"))


def _forward_fill_years(items: DataFrame) -> DataFrame:
    """Forward-fill ``ban_year`` per document. Each boundary segment inherits the last year of the preceding ones."""
    last_year = F.max_by(
        "ban_year", F.when(F.isnotnull("ban_year"), F.col("line_no"))
    ).alias("ban_year")
    inherited = F.struct(
        F.last("ban_year", ignorenulls=True)
        .over(preceding_blocks_window())
        .alias("ban_year")
    )
    initial_years = (
        items.groupBy(*BLOCK_KEY)
        .agg(last_year)
        .select(*BLOCK_KEY, inherited.alias("inherited"))
    )
    return forward_fill(
        items.join(initial_years.hint("shuffle_hash"), list(BLOCK_KEY)),
        {"ban_year": F.col("ban_year")},
    )


def merge_sections(
    parsed: DataFrame,
    style: ListStyle = DEFAULT_STYLE,
    revisions: DataFrame | None = None,
) -> DataFrame:
    """Merge the ``parse_sections`` output for whole documents into the same entries as ``extract_outline_entries``.

    ``revisions`` may hold multiple parses of a section, each with a different ``revision``. In that case ``parsed``
    only needs the edge lines of the active revisions, and their inner entries are read from ``revisions``.
    """
    stored, version = (parsed, []) if revisions is None else (revisions, ["revision"])
    edge_lines = materialize(parsed.where("not is_inner"))
    block_offsets = _compute_block_offsets(edge_lines, version)
    # A placeholder row at the start of each boundary segment captures the initial year of the preceding inner lines.
    placeholders = block_offsets.where(F.isnotnull("own_seam")).selectExpr(
        "doc_id",
        "own_seam AS run",
        "own_seam AS block",
        "0L AS line_no",
        "block AS asking_block",
        "shift",
        *version,
    )
    with_years = _forward_fill_years(
        materialize(
            _build_boundary_items(edge_lines, block_offsets, style).unionByName(
                placeholders, allowMissingColumns=True
            )
        )
    )

    block_context = with_years.where("line_no = 0").selectExpr(
        "doc_id", "asking_block AS block", *version, "shift", "ban_year AS first_year"
    )
    shifted_cols = {
        name: F.col(name) + F.col("shift") for name in ("line_no", "series_line")
    }
    inner_entries = stored.where("is_inner").join(
        block_context.hint("shuffle_hash"), ["doc_id", "block", *version]
    )
    inner_entries = inner_entries.withColumns(
        {**shifted_cols, "ban_year": F.coalesce("ban_year", "first_year")}
    )
    boundary_entries = headings.select_entries(
        with_years.where("line_no > 0"), style
    ).select("doc_id", *_entry_columns(F.col("clean")))
    return boundary_entries.union(inner_entries.select(*boundary_entries.columns))
