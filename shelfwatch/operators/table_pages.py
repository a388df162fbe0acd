"""Extract rows from the plain page text of printed tables.

Column offsets come from each page's header line, so column order and widths may vary between pages.
A line with a row number starts a row, and unnumbered lines continue it, even across a page break. Rows
contained in one page are assembled locally. Only the fragments at page boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import first_match, let, index_range, slice_range
from shelfwatch.functions.text import is_filled, empty_to_null, squish
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.blocks import PAGES_PER_BLOCK, assign_page_blocks
from shelfwatch.operators.skew import MergeableAggregate, compute_running_totals
from shelfwatch.operators.tabular import MAPPING_TARGETS, header_key
from shelfwatch.scratch import materialize

ROW_NUMBER = "row_no"
TARGET_COLUMNS = (ROW_NUMBER, *MAPPING_TARGETS)

# Error codes for page text that cannot be parsed into a row.
NO_HEADER = "no_header"
MISALIGNED = "misaligned"
BAD_ROW_NUMBER = "bad_row_number"
ORPHAN_LINES = "orphan_lines"

# Matches a header cell and its trailing padding. Single spaces are part of the name, as in "Date Reviewed".
_HEADER_CELL_REGEX = r"\s*+\S++(?: \S++)*+\s*+"
_MAX_LINE_LENGTH = 2**30


def _extract_header_cells(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(_HEADER_CELL_REGEX), 0)


def _find_column_indexes(
    cells: Column, header_mapping: Mapping[str, str]
) -> list[Column]:
    """Return the index of the leftmost header mapped to each of ``TARGET_COLUMNS``, or null if there is none."""

    def find_index(target: str) -> Column:
        header_keys = [
            header_key(F.lit(header))
            for header, mapped_target in header_mapping.items()
            if mapped_target == target
        ]
        return first_match(
            index_range(F.size(cells)), lambda i: header_key(cells[i]).isin(header_keys)
        )

    return [*map(find_index, TARGET_COLUMNS)]


def _with_layout(pages: DataFrame, header_mapping: Mapping[str, str]) -> DataFrame:
    """Add ``body`` (text below the header), ``edges`` (column offsets) and ``wanted`` (target column indexes)."""

    def is_header(line_index: Column) -> Column:
        def has_required_columns(cells: Column) -> Column:
            row_no_index, title_index, *_ = _find_column_indexes(cells, header_mapping)
            return F.isnotnull(row_no_index) & F.isnotnull(title_index)

        return let(
            _extract_header_cells(F.col("lines")[line_index]), has_required_columns
        )

    column_offsets = F.transform(
        "header", lambda _, i: F.length(F.concat_ws("", F.slice("header", 1, i)))
    )
    layout = {
        "body": F.concat_ws(
            "\n", F.slice("lines", F.col("header_at") + 2, F.size("lines"))
        ),
        "edges": F.array_append(column_offsets, _MAX_LINE_LENGTH),
        "wanted": F.array(*_find_column_indexes(F.col("header"), header_mapping)),
    }
    return (
        pages.withColumn("lines", F.split("text", "\n"))
        .withColumn("header_at", first_match(index_range(F.size("lines")), is_header))
        .withColumn("header", _extract_header_cells(F.get("lines", "header_at")))
        .transform(with_computed_columns, layout)
    )


def _parse_table_lines() -> Column:
    """Parse each table line into ``cells``, ``is_numbered`` and ``crosses`` (a word spans a column boundary).

    After a blank line, the table only resumes at a numbered line with another non-blank cell. Anything else is a footer.
    """
    offsets = F.col("edges")

    def parse_line(line: Column) -> Column:
        cells = F.transform(
            "wanted",
            lambda i: F.trim(
                F.substr(line, offsets[i] + 1, offsets[i + 1] - offsets[i])
            ),
        )
        is_misaligned = F.exists(
            offsets,
            lambda offset: (offset > 0)
            & F.substr(line, offset, F.lit(2)).rlike(r"\A\S\S"),
        )
        return let(
            cells, lambda values: F.struct(values, is_filled(values[0]), is_misaligned)
        )

    def is_table_paragraph(lines: Column, index: Column) -> Column:
        cells = F.get(lines, 0)["cells"]
        return (index == 0) | (
            F.isnotnull(_parse_row_number(cells[0]))
            & (F.size(F.filter(cells, is_filled)) > 1)
        )

    paragraphs = F.split("body", r"\n(?:[^\S\n]*+\n)++")
    lines = F.transform(
        paragraphs,
        lambda text: F.transform(F.filter(F.split(text, "\n"), is_filled), parse_line),
    )
    typed_lines = lines.cast(
        "array<array<struct<cells: array<string>, is_numbered: boolean, crosses: boolean>>>"
    )
    return F.flatten(F.filter(typed_lines, is_table_paragraph))


def _parse_row_number(cell: Column) -> Column:
    return F.regexp_extract(cell, r"\A\s*(-?[0-9]+)[.)]?\s*\z", 1).try_cast("int")


def _merge_cells(fragments: Column) -> list[Column]:
    """Concatenate the ``cells`` of several lines or fragments by column, and set ``crosses`` if any is misaligned."""

    def concat_cell(index: Column) -> Column:
        return F.concat_ws(
            " ", F.transform(fragments, lambda fragment: fragment["cells"][index])
        )

    cells = F.transform(index_range(F.lit(len(TARGET_COLUMNS))), concat_cell)
    return [cells.alias("cells"), F.array_max(fragments["crosses"]).alias("crosses")]


def _extract_row_fragments(
    pages: DataFrame, header_mapping: Mapping[str, str]
) -> DataFrame:
    """Split each page into row fragments with ``starts_row`` and ``ends_page`` flags, or report its ``problem``."""
    lines = F.col("table_lines")
    row_starts = F.col("starts")

    def build_fragment(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(row_starts, index + 1), F.size(lines))
        flags = lines[start]["is_numbered"].alias("starts_row"), (
            end == F.size(lines)
        ).alias("ends_page")
        return let(
            slice_range(lines, start, end),
            lambda row_lines: F.struct(*_merge_cells(row_lines), *flags),
        )

    is_missing_header = F.isnull("header_at") & is_filled("text")
    return (
        with_computed_columns(
            _with_layout(pages, header_mapping), {"table_lines": _parse_table_lines()}
        )
        .withColumn(
            "starts",
            F.filter(
                index_range(F.size(lines)), lambda i: (i == 0) | lines[i]["is_numbered"]
            ),
        )
        .select(
            *(
                "doc_id",
                "page_no",
                F.when(is_missing_header, NO_HEADER).alias("problem"),
            ),
            F.inline_outer(F.transform(row_starts, build_fragment)),
        )
        .where("cells IS NOT NULL OR problem IS NOT NULL")
    )


def _merge_rows_across_pages(boundary_fragments: DataFrame) -> DataFrame:
    """Merge each page's last row with its continuation lines at the top of the following consecutive pages."""
    order = ["page_no", "starts_row"]
    max_agg = MergeableAggregate(F.max, F.greatest)
    with_first_page = boundary_fragments.withColumn(
        "first_page", F.when(F.col("starts_row"), F.col("page_no"))
    )
    forward_filled = compute_running_totals(
        with_first_page, ["doc_id"], order, {"first_page": max_agg}
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("page_no", "cells", "crosses"))
    ).alias("pieces")
    groups = forward_filled.groupBy(
        "doc_id", "first_page", F.coalesce("first_page", "page_no")
    ).agg(sorted_fragments)

    def build_row(fragments: Column, problem: str | None) -> Column:
        fields = (
            fragments[0]["page_no"].alias("page_no"),
            F.lit(problem).cast("string").alias("problem"),
            *_merge_cells(fragments),
        )
        return F.when(F.size(fragments) > 0, F.struct(*fields))

    num_contiguous = F.size(
        F.filter(
            "pieces", lambda fragment, i: fragment["page_no"] - i == F.col("first_page")
        )
    )
    contiguous = F.slice("pieces", 1, num_contiguous)
    orphans = F.slice("pieces", num_contiguous + 1, F.size("pieces"))
    return groups.select(
        "doc_id",
        F.inline(
            F.array_compact(
                F.array(build_row(contiguous, None), build_row(orphans, ORPHAN_LINES))
            )
        ),
    )


def extract_table_rows(
    pages: DataFrame, header_mapping: Mapping[str, str]
) -> DataFrame:
    """Parse ``(doc_id, state, page_no, text)`` into table rows with the same keys and the ``TARGET_COLUMNS``.

    ``header_mapping`` maps case-insensitive headers to target columns; ``row_no`` and ``title`` are required. Headers
    must be at least two spaces apart, with cells starting under them. Text above the header and footers after a blank
    line are ignored. Wrapped cells are joined with single spaces, blank cells become null, and pages are deduplicated.

    Nothing else is dropped. Errors are reported in ``problem``, with the cell text in ``detail``: ``no_header`` for a
    page, ``misaligned`` or ``bad_row_number`` for a row, and ``orphan_lines`` when a row began on a missing page.
    """
    if not {ROW_NUMBER, "title"} <= set(header_mapping.values()) <= set(TARGET_COLUMNS):
        raise ValueError(
            f"Headers must mean row_no and title, and may only mean {TARGET_COLUMNS}; got {dict(header_mapping)}."
        )
    keyed_pages = pages.select(
        F.struct("doc_id", "state").alias("doc_id"), "page_no", "text"
    )
    fragments = materialize(
        _extract_row_fragments(
            assign_page_blocks(keyed_pages, PAGES_PER_BLOCK), header_mapping
        )
    )
    at_page_boundary = F.isnull("problem") & (~F.col("starts_row") | F.col("ends_page"))
    inner_rows = fragments.where(~at_page_boundary).drop("starts_row", "ends_page")
    rows = inner_rows.unionByName(
        _merge_rows_across_pages(fragments.where(at_page_boundary))
    )

    row_no_cell, *value_cols = (
        empty_to_null(squish(F.col("cells")[i])).alias(target)
        for i, target in enumerate(TARGET_COLUMNS)
    )
    problem = F.coalesce(
        "problem",
        F.when(F.col("crosses"), MISALIGNED).when(F.isnull(ROW_NUMBER), BAD_ROW_NUMBER),
    )
    detail = F.when(F.isnotnull("problem"), F.array_join("cells", " | ")).alias(
        "detail"
    )
    validated = rows.withColumn(ROW_NUMBER, _parse_row_number(row_no_cell)).withColumn(
        "problem", problem
    )
    return validated.select(
        "doc_id.*", "page_no", ROW_NUMBER, *value_cols, "problem", detail
    )
