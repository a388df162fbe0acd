"""Individual cleaning steps for bulleted lists, each exposed as a query over ``list_pages``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.analysis import outlines
from shelfwatch.operators import headings, lines, outline
from shelfwatch.plans.sql_fragments import is_blank, build_outline_ctes
from shelfwatch.sources.tables import read_table


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "list_pages")


def _load_outline_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.drop_blank_lines(outline.build_outline_items(_pages(spark, data_dir)))


OUTLINE_STEPS = build_outline_ctes()


def pages_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split pages into lines, numbered consecutively within each document."""
    return lines.pages_to_lines(_pages(spark, data_dir)).select(
        "doc_id", "line_no", "page_no", "raw"
    )


PAGES_TO_LINES_SQL = (
    f"WITH {OUTLINE_STEPS} SELECT doc_id, line_no, page_no, raw FROM lines"
)


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each line as a bullet, a sub-bullet or other text."""
    classified = lines.classify_lines(lines.pages_to_lines(_pages(spark, data_dir)))
    return classified.select("doc_id", "line_no", "page_no", "raw", "text", "line_type")


CLASSIFY_LINES_SQL = f"WITH {OUTLINE_STEPS} SELECT * FROM lines"


def group_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line the number of the list item it belongs to."""
    grouped = lines.group_continuations(
        lines.classify_lines(lines.pages_to_lines(_pages(spark, data_dir)))
    )
    return grouped.select("doc_id", "line_no", "line_type", "text", "item_no")


GROUP_CONTINUATIONS_SQL = f"WITH {OUTLINE_STEPS} SELECT doc_id, line_no, line_type, text, item_no FROM grouped"


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop blank lines after assigning item numbers, so they still act as item boundaries."""
    return lines.drop_blank_lines(group_continuations(spark, data_dir))


DROP_BLANK_LINES_SQL = f"{GROUP_CONTINUATIONS_SQL} WHERE text <> ''"


def merge_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge wrapped lines into one row per list item, including across page breaks."""
    return _load_outline_items(spark, data_dir).select(
        "doc_id", "line_no", "line_type", "text", "n_lines"
    )


MERGE_CONTINUATIONS_SQL = (
    f"WITH {OUTLINE_STEPS} SELECT doc_id, line_no, line_type, text, n_lines FROM items"
)


def strip_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's text with and without its list marker."""
    return _load_outline_items(spark, data_dir).select(
        "doc_id", "line_no", "text", "clean"
    )


STRIP_MARKERS_SQL = (
    f"WITH {OUTLINE_STEPS} SELECT doc_id, line_no, text, clean FROM tagged"
)


def tag_year_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each item is a year header."""
    return _load_outline_items(spark, data_dir).select(
        "doc_id", "line_no", "clean", "is_year_header"
    )


TAG_YEAR_HEADERS_SQL = (
    f"WITH {OUTLINE_STEPS} SELECT doc_id, line_no, clean, is_year_header FROM tagged"
)


def tag_series_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each item is a series header."""
    return _load_outline_items(spark, data_dir).select(
        "doc_id", "line_no", "clean", "is_series_header"
    )


TAG_SERIES_HEADERS_SQL = (
    f"WITH {OUTLINE_STEPS} SELECT doc_id, line_no, clean, is_series_header FROM tagged"
)


def fill_section_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill the year from each year header to the items in its section."""
    filled = headings.fill_section_year(_load_outline_items(spark, data_dir))
    return filled.select(
        "doc_id", "line_no", "line_type", "clean", "is_year_header", "ban_year"
    )


FILL_SECTION_YEAR_SQL = f"""
WITH {OUTLINE_STEPS} SELECT doc_id, line_no, line_type, clean, is_year_header, ban_year FROM filled"""


def fill_series_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all items, with the series columns populated for series headers and their volumes."""
    filled = headings.parse_series_headers(
        headings.fill_series_context(_load_outline_items(spark, data_dir))
    )
    return filled.select(
        "doc_id",
        "line_no",
        "line_type",
        "clean",
        "series_line",
        "series_title",
        "series_author",
    )


def select_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the items that are publication entries, with their year and series."""
    return outline.extract_outline_entries(_pages(spark, data_dir)).drop(
        "block", "series_text"
    )


SELECT_ENTRIES_SQL = f"WITH {OUTLINE_STEPS} SELECT * FROM entries"


def _load_parsed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    entries = outline.extract_outline_entries(_pages(spark, data_dir))
    return outline.parse_outline_entries(
        entries, read_table(spark, data_dir, "periodical_keywords")
    )


def inherit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's title and author, with volumes inheriting values from their series."""
    columns = ("doc_id", "line_no", "series_title", "series_author", "title", "author")
    return _load_parsed_entries(spark, data_dir).select(*columns)


def project_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each entry to the five-column record schema, without filtering on title length."""
    return outline.project_records(_load_parsed_entries(spark, data_dir))


def parse_series_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, author, year and volume count of each series banned as a whole."""
    return outlines.banned_series(_pages(spark, data_dir))


def outline_line_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines by how the cleaning pipeline classified them."""
    return outlines.line_type_counts(_pages(spark, data_dir))


OUTLINE_LINE_ACCOUNTING_SQL = f"""
WITH {OUTLINE_STEPS}
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (g.text = '') AS n_blank,
    count(*) FILTER (item_no <> line_no) AS n_continuations, count(*) FILTER (is_year_header) AS n_year_headers,
    count(*) FILTER (is_series_header) AS n_series_headers, count(*) FILTER (is_entry) AS n_entries,
    count(*) FILTER (NOT (is_year_header OR is_series_header OR is_entry)) AS n_dropped,
    count(*) FILTER (is_entry AND ban_year IS NULL) AS n_undated
FROM grouped g LEFT JOIN filled USING (doc_id, line_no) GROUP BY doc_id"""


def dropped_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines dropped during cleaning, with the likely cause."""
    return outlines.dropped_lines(_pages(spark, data_dir))


DROPPED_LINE_REPORT_SQL = f"""
WITH {OUTLINE_STEPS},
tops AS (SELECT doc_id, page_no, min(line_no) AS top_line FROM lines WHERE text <> '' GROUP BY ALL),
starts AS (SELECT doc_id, min(page_no) AS first_page FROM list_pages GROUP BY ALL)
SELECT doc_id, line_no, page_no, text,
    CASE WHEN starts_with(text, '•') THEN 'deep_bullet'
         WHEN line_no = top_line AND page_no > first_page THEN 'page_top' ELSE 'prose' END AS cause
FROM filled JOIN tops USING (doc_id, page_no) JOIN starts USING (doc_id)
WHERE line_type = 'other' AND NOT is_year_header AND NOT is_entry"""


def page_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and blank pages in each extracted document."""
    return outlines.page_sequence_audit(_pages(spark, data_dir))


PAGE_SEQUENCE_AUDIT_SQL = f"""
WITH numbered AS (
    SELECT doc_id, page_no, count(*) AS n_rows, bool_and({is_blank("text")}) AS is_blank,
        coalesce(page_no::BIGINT - lag(page_no) OVER (PARTITION BY doc_id ORDER BY page_no) - 1, 0) AS gap
    FROM list_pages GROUP BY doc_id, page_no
)
SELECT doc_id, count(*) AS n_pages, sum(n_rows - 1)::BIGINT AS n_repeats, min(page_no) AS first_page,
    max(page_no) AS last_page, sum(gap)::BIGINT AS n_missing, max(gap) AS longest_gap,
    count(*) FILTER (is_blank) AS n_blank, first_page = 1 AND n_missing = 0 AND n_blank = 0 AS is_complete
FROM numbered GROUP BY doc_id"""
