"""Split pages into lines and group the lines into list items, per document block."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.lines import OTHER, is_boundary, line_type
from shelfwatch.functions.styles import DEFAULT_STYLE, Style
from shelfwatch.functions.text import trim
from shelfwatch.operators.blocks import (
    BLOCK_KEY,
    PAGES_PER_BLOCK,
    block_window,
    running_block_window,
    build_linked_blocks,
    with_items,
)

_MAX_LINES = 1 << 30


def pages_to_lines(
    pages: DataFrame,
    pages_per_block: int = PAGES_PER_BLOCK,
    style: Style = DEFAULT_STYLE,
    documents: DataFrame | None = None,
    one_run: bool = False,
) -> DataFrame:
    """Split ``(doc_id, page_no, text)`` into lines numbered from 1 per document, including blank lines.

    Returns the ``BLOCK_KEY`` columns, ``document`` (the matching ``documents`` row), ``inherited`` (headings from
    preceding blocks), ``line_no``, ``page_no``, ``raw`` and ``follows_page_break``, which flags the first non-blank
    line of every page except a document's first. Pages are deduplicated, and null text is treated as an empty page.
    See ``build_linked_blocks`` for ``one_run``.
    """
    leading_blank_count = F.regexp_count(
        F.regexp_extract("text", r"(?U)\A\s*", 0), F.lit("\n")
    )
    follows_page_break = (F.col("lines_before") > 0) & (F.col("index") == F.col("top"))
    return (
        build_linked_blocks(pages, pages_per_block, style, documents, one_run)
        .select("*", F.inline("pages"))
        .withColumn("top", leading_blank_count)
        .select("*", F.posexplode(F.split("text", "\n")).alias("index", "raw"))
        .withColumns(
            {
                "line_no": F.col("lines_before") + F.col("index") + 1,
                "follows_page_break": follows_page_break,
            }
        )
        .where("line_no >= first_line")
        .select(
            *BLOCK_KEY,
            *style.columns,
            "document",
            "inherited",
            "line_no",
            "page_no",
            "raw",
            "follows_page_break",
        )
    )


def classify_lines(lines: DataFrame, style: Style = DEFAULT_STYLE) -> DataFrame:
    """Add the trimmed ``text`` and the ``line_type``, which depends on the indentation in ``raw``."""
    return lines.withColumns(
        {"text": trim("raw"), "line_type": line_type(F.col("raw"), style)}
    )


def group_continuations(lines: DataFrame, style: Style = DEFAULT_STYLE) -> DataFrame:
    """Add ``item_no``: the ``line_no`` of the bullet or sub-bullet a line continues, otherwise its own."""
    line_no = F.col("line_no")
    type_col = F.col("line_type")
    running_window = running_block_window()
    last_boundary = F.max(F.when(F.col("is_boundary"), line_no)).over(running_window)
    last_marker = F.max(F.when(type_col != OTHER, line_no)).over(running_window)
    return (
        lines.withColumn(
            "is_boundary",
            is_boundary(
                type_col, F.col("text"), F.lag("text").over(block_window()), style
            ),
        )
        .withColumn(
            "item_no",
            F.when(last_marker == last_boundary, last_marker).otherwise(line_no),
        )
        .drop("is_boundary")
    )


def merge_continuations(lines: DataFrame) -> DataFrame:
    """Return the first row of each item, with all ``n_lines`` lines joined by spaces in ``text``."""
    # Continuation lines are all renumbered to ``item_no + 1``, so a range frame one number ahead collects them.
    # This leaves the items ordered by ``line_no``, so downstream windows avoid another sort.
    is_continuation = F.col("line_no") != F.col("item_no")
    continuation = F.when(is_continuation, F.struct("line_no", "text"))
    merged_text = F.concat_ws(" ", "text", F.sort_array("rest")["text"])
    return (
        lines.withColumns(
            {
                "continuation": continuation,
                "line_no": F.col("item_no") + is_continuation.cast("int"),
            }
        )
        .withColumn(
            "rest",
            F.collect_list("continuation").over(block_window().rangeBetween(1, 1)),
        )
        .where(F.isnull("continuation"))
        .withColumns({"text": merged_text, "n_lines": F.size("rest").cast("long") + 1})
        .drop("raw", "item_no", "continuation", "rest")
    )


def pages_to_items(
    pages: DataFrame,
    pages_per_block: int = PAGES_PER_BLOCK,
    style: Style = DEFAULT_STYLE,
    documents: DataFrame | None = None,
    listed_only: bool = False,
) -> DataFrame:
    """Compute the same ``line_no``, ``line_type`` and ``text`` per item as the steps above, at much lower cost.

    Each block's lines stay in one array, which avoids sorts and windows. Page numbers are not tracked.
    """
    start_position = (F.col("first_line") - F.col("pages")[0]["lines_before"]).cast(
        "int"
    )
    return (
        build_linked_blocks(
            pages, pages_per_block, style, documents, listed_only=listed_only
        )
        .withColumn(
            "lines",
            F.slice(
                F.split(F.concat_ws("\n", "pages.text"), "\n"),
                start_position,
                _MAX_LINES,
            ),
        )
        .transform(with_items, style)
        # A plain ``inline`` would make Spark filter out empty arrays first, evaluating the array expression twice.
        .select("*", F.inline_outer("items"))
        .where("at IS NOT NULL")
        .selectExpr(
            *BLOCK_KEY,
            *style.columns,
            "document",
            "inherited",
            "first_line + at AS line_no",
            "line_type",
            "text",
        )
    )


def drop_blank_lines(items: DataFrame) -> DataFrame:
    """Remove blank lines. Call this after merging, because blank lines terminate items."""
    return items.where(F.col("text") != "")
