"""Parse pages of bulleted lists into five-column records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.periodicals import DEFAULT_KEYWORDS
from shelfwatch.functions.styles import DEFAULT_STYLE, Style
from shelfwatch.functions.text import squish
from shelfwatch.operators import headings, lines
from shelfwatch.operators.blocks import PAGES_PER_BLOCK
from shelfwatch.operators.entries import parse_entries
from shelfwatch.operators.keywords import Keywords
from shelfwatch.operators.records import drop_short_titles, has_usable_title


def tag_headings(items: DataFrame, style: Style = DEFAULT_STYLE) -> DataFrame:
    """Add each item's ``clean`` text and flag year and series headings."""
    return (
        headings.strip_markers(items, style=style)
        .transform(headings.tag_year_headers, style=style)
        .transform(headings.tag_series_headers, style)
    )


def tagged_items(grouped: DataFrame, style: Style = DEFAULT_STYLE) -> DataFrame:
    """Merge lines by ``item_no`` and tag the items that are headings."""
    return tag_headings(lines.merge_continuations(grouped), style)


def build_outline_items(
    pages: DataFrame,
    pages_per_block: int = PAGES_PER_BLOCK,
    style: Style = DEFAULT_STYLE,
    documents: DataFrame | None = None,
) -> DataFrame:
    """Return all items with their page number, line count and heading flags, including blank lines."""
    return (
        lines.pages_to_lines(pages, pages_per_block, style, documents)
        .transform(lines.classify_lines, style)
        .transform(lines.group_continuations, style)
        .transform(tagged_items, style)
    )


def fill_heading_context(items: DataFrame) -> DataFrame:
    """Drop blank items and forward-fill the year and series headings."""
    return headings.fill_headings(lines.drop_blank_lines(items))


def extract_outline_entries(
    pages: DataFrame,
    pages_per_block: int = PAGES_PER_BLOCK,
    style: Style = DEFAULT_STYLE,
    documents: DataFrame | None = None,
    listed_only: bool = False,
) -> DataFrame:
    """Return the items that name a publication, with ``text`` stripped of list markers but not yet parsed."""
    items = tag_headings(
        lines.pages_to_items(pages, pages_per_block, style, documents, listed_only),
        style,
    )
    entries = headings.select_entries(fill_heading_context(items), style)
    document_cols = (
        []
        if documents is None
        else [f"document.{name}" for name in documents.drop("doc_id").columns]
    )
    context_cols = (
        "ban_year",
        "series_line",
        "series_text",
        headings.series_title("series_text").alias("series_title"),
    )
    return entries.select(
        "doc_id",
        *document_cols,
        "block",
        "line_no",
        "line_type",
        F.col("clean").alias("text"),
        *context_cols,
    )


def inherit_series(entries: DataFrame) -> DataFrame:
    """Prefix each volume's title with the series title, and use the series author when present."""
    return entries.withColumns(
        {
            "title": F.concat_ws(": ", "series_title", "title"),
            "author": F.coalesce("series_author", "author"),
        }
    )


def parse_outline_entries(
    entries: DataFrame,
    keywords: Keywords = DEFAULT_KEYWORDS,
    style: Style = DEFAULT_STYLE,
) -> DataFrame:
    """Add each entry's ``title``, ``author`` and ``publication_type``, with its series taken into account."""
    with_series = headings.parse_series_headers(entries, style=style)
    return inherit_series(parse_entries(with_series, "text", keywords, style=style))


def project_records(
    entries: DataFrame, keep: Sequence[str] = ("doc_id", "line_no")
) -> DataFrame:
    """Project parsed entries onto the record schema. ``date`` is the ban year and ``rejection_reason`` is null."""
    return entries.select(
        *keep,
        squish("title").alias("title"),
        squish("author").alias("author"),
        F.col("ban_year").alias("date"),
        "publication_type",
        F.lit(None).cast("string").alias("rejection_reason"),
    )


def outline_candidates(
    pages: DataFrame,
    keywords: Keywords = DEFAULT_KEYWORDS,
    documents: DataFrame | None = None,
    pages_per_block: int = PAGES_PER_BLOCK,
    style: Style = DEFAULT_STYLE,
    keep: Sequence[str] = (),
    listed_only: bool = False,
) -> DataFrame:
    """Like ``clean_outline_lists``, but retain entries whose title is too short, with ``written`` set to false.

    ``keep`` lists additional columns to retain from ``extract_outline_entries``. With ``listed_only``, documents
    that have no row in ``documents`` are excluded.
    """
    entries = extract_outline_entries(
        pages, pages_per_block, style, documents, listed_only
    )
    document_cols = ["doc_id"] if documents is None else documents.columns
    records = project_records(
        parse_outline_entries(entries, keywords, style),
        [*document_cols, "line_no", *keep],
    )
    return records.withColumn("written", has_usable_title())


def clean_outline_lists(
    pages: DataFrame,
    keywords: Keywords = DEFAULT_KEYWORDS,
    documents: DataFrame | None = None,
    pages_per_block: int = PAGES_PER_BLOCK,
    style: Style = DEFAULT_STYLE,
) -> DataFrame:
    """Parse ``(doc_id, page_no, text)`` into ``doc_id``, ``line_no`` and the five record columns.

    ``documents`` optionally supplies extra columns per ``doc_id``, such as the state, to add to the records.
    """
    return drop_short_titles(
        outline_candidates(pages, keywords, documents, pages_per_block, style).drop(
            "written"
        )
    )
