"""Clean tabular lists: map columns to the record schema, filter to bans and normalize dates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import parse_date_with_formats, parse_date
from shelfwatch.functions.decisions import is_ban
from shelfwatch.functions.text import ColumnOrName, empty_to_null, squish, trim
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.records import drop_short_titles, has_usable_title
from shelfwatch.operators.skew import lookup_join
from shelfwatch.schemas import RECORD_COLUMNS

ROW_KEY = ("doc_id", "row_no")
MAPPING_TARGETS = (*RECORD_COLUMNS, "decision")
TABLE_RECORD_COLUMNS = (*ROW_KEY, "state", *RECORD_COLUMNS)

# Maps each record column to its source column in a review log.
REVIEW_LOG_COLUMNS = {
    "title": "publication",
    "author": "writer",
    "date": "reviewed",
    "publication_type": "media",
    "rejection_reason": "reason",
}


def conform_columns(
    df: DataFrame,
    mapping: Mapping[str, str],
    where: Column | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Filter a table and add the five record columns, given a mapping from each to its source column.

    Whitespace is normalized; empty and unmapped values become null. Valid dates in any supported format become
    yyyy-MM-dd, and other dates pass through for ``validate_records`` to flag. ``date_formats`` are Spark
    datetime patterns to try first, such as ``d/M/yyyy`` for a list with day-first dates.
    """
    if "title" not in mapping or not set(mapping) <= set(RECORD_COLUMNS):
        raise ValueError(
            f"A mapping needs 'title' and may only name {RECORD_COLUMNS}; got {sorted(mapping)}."
        )
    filtered = df if where is None else df.where(where)
    column_exprs = {
        name: squish(mapping[name]) if name in mapping else F.lit("")
        for name in RECORD_COLUMNS
    }
    conformed = with_computed_columns(filtered, column_exprs).withColumns(
        {name: empty_to_null(name) for name in RECORD_COLUMNS}
    )
    parsed_date = F.coalesce(
        parse_date_with_formats("date", date_formats), parse_date("date")
    )
    return conformed.withColumn("date", F.coalesce(parsed_date.cast("string"), "date"))


def clean_review_rows(rows: DataFrame) -> DataFrame:
    """Convert the bans in review logs to records, removing duplicate rows."""
    bans = drop_short_titles(
        conform_columns(rows, REVIEW_LOG_COLUMNS, where=is_ban("decision"))
    )
    return bans.select(*TABLE_RECORD_COLUMNS).distinct()


def header_key(name: ColumnOrName) -> Column:
    """Trim and lowercase a header name for matching."""
    return F.lower(trim(name))


def map_cells(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Add the ``MAPPING_TARGETS`` to rows that have parallel arrays of ``headers`` and ``cells``.

    Each target takes the leftmost cell whose header is mapped to it for the row's state.
    """
    header_aliases = (
        F.collect_set(
            F.when(F.col("target_column") == target, header_key("source_column"))
        ).alias(target)
        for target in MAPPING_TARGETS
    )
    aliases_by_state = mappings.groupBy("state").agg(
        F.struct(*header_aliases).alias("known_as")
    )

    def get_first_matching_cell(target: str) -> Column:
        # array_intersect preserves the order of its first argument.
        header = F.get(F.array_intersect("headers", F.col("known_as")[target]), 0)
        return F.get("cells", (F.array_position("headers", header) - 1).cast("int"))

    with_aliases = lookup_join(
        rows.withColumn("headers", F.transform("headers", header_key)),
        aliases_by_state,
        ["state"],
    )
    return with_computed_columns(
        with_aliases,
        {target: get_first_matching_cell(target) for target in MAPPING_TARGETS},
    ).drop("known_as")


def select_bans_and_errors(rows: DataFrame) -> DataFrame:
    """Select the bans from rows that have the ``MAPPING_TARGETS``, and normalize their record columns.

    Rows with a ``problem`` are also kept, so a single pass produces both the records and the quarantine rows.
    """
    has_error = F.isnotnull("problem")
    identity_mapping = {name: name for name in RECORD_COLUMNS}
    conformed = conform_columns(
        rows, identity_mapping, where=has_error | is_ban("decision")
    )
    return conformed.where(has_error | has_usable_title()).drop("decision")


def clean_table_rows(rows: DataFrame, mappings: DataFrame) -> DataFrame:
    """Map the cells of rows read from CSV, XML or workbook files, then apply ``select_bans_and_errors``."""
    return select_bans_and_errors(map_cells(rows, mappings).drop("headers", "cells"))
