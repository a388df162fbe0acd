"""Operators on DataFrames that have the five record columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.dates import is_valid_date
from shelfwatch.functions.text import (
    normalize_text,
    is_filled,
    null_to_empty,
    squish,
    trim,
)
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.skew import lookup_join, with_global_row_number
from shelfwatch.schemas import RECORD_COLUMNS

MIN_TITLE_CHARS = 2


def require_record_columns(records: DataFrame) -> None:
    """Raise ``ValueError`` unless all five record columns are present as strings."""
    dtypes = dict(records.dtypes)
    errors = [
        f"{name} is {dtypes.get(name, 'missing')}"
        for name in RECORD_COLUMNS
        if dtypes.get(name) != "string"
    ]
    if errors:
        raise ValueError(f"Records need five string columns, but {', '.join(errors)}.")


def normalize_whitespace(
    df: DataFrame, cols: Sequence[str], inner: bool = True
) -> DataFrame:
    """Trim the given columns and, with ``inner``, collapse whitespace runs to one space. Nulls are preserved."""
    return with_computed_columns(
        df, {name: squish(name) if inner else trim(name) for name in cols}
    )


def has_usable_title(min_chars: int = MIN_TITLE_CHARS) -> Column:
    """Check that ``title`` meets the minimum length. Assumes its whitespace is already normalized."""
    return F.length("title") >= min_chars


def drop_short_titles(
    records: DataFrame, min_chars: int = MIN_TITLE_CHARS
) -> DataFrame:
    """Keep the records whose title has at least ``min_chars`` code points."""
    return records.where(has_usable_title(min_chars))


def normalize_records(records: DataFrame) -> DataFrame:
    """Normalize whitespace in titles and authors, then drop records without a usable title."""
    return drop_short_titles(normalize_whitespace(records, ["title", "author"]))


def with_title_key(df: DataFrame, col: str = "title") -> DataFrame:
    """Add ``title_key``, a normalized key for matching title variants. Rows with a blank title are dropped."""
    return with_computed_columns(
        df.where(is_filled(col)), {"title_key": normalize_text(col)}
    )


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return an array of the check names whose failure condition is true, in the order given."""
    return F.array_remove(
        F.array(
            *(F.when(failed, name).otherwise("") for name, failed in checks.items())
        ),
        "",
    )


def schema_checks() -> dict[str, Column]:
    """Return the failure conditions for the record schema, keyed by check name."""
    return {
        "missing_title": ~is_filled("title"),
        "malformed_date": is_filled("date") & ~is_valid_date("date"),
    }


def validate_records(records: DataFrame) -> DataFrame:
    """Add ``violations`` (the names of the failed ``schema_checks``) and ``is_valid``."""
    require_record_columns(records)
    checked = with_computed_columns(
        records, {"violations": failed_checks(schema_checks())}
    )
    return checked.withColumn("is_valid", F.size("violations") == 0)


def union_records(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_records(records: DataFrame) -> DataFrame:
    """Return a single row with the record count in ``n_records``."""
    return records.agg(F.count("*").alias("n_records"))


def document_order(records: DataFrame) -> list[Column]:
    """Return the sort keys for document order, with ``record_id`` as a tiebreaker if present."""
    tiebreaker = [F.asc("record_id")] if "record_id" in records.columns else []
    return [F.asc("doc_id"), F.asc_nulls_last("line_no"), *tiebreaker]


def order_records(records: DataFrame) -> DataFrame:
    """Number records in document order: ``record_no`` within a document, ``overall_no`` across all documents."""
    numbered = with_global_row_number(records, document_order(records), "overall_no")
    doc_offsets = numbered.groupBy("doc_id").agg(
        (F.min("overall_no") - 1).alias("n_before")
    )
    record_no = (F.col("overall_no") - F.col("n_before")).alias("record_no")
    return lookup_join(numbered, doc_offsets, ["doc_id"]).select(
        *records.columns, record_no, "overall_no"
    )


def collapse_repeated_bans(records: DataFrame) -> DataFrame:
    """Deduplicate bans by state, title and author, returning the latest record's ID, counts and date range."""
    listings = with_title_key(records).withColumns(
        {
            "author_key": normalize_text(null_to_empty("author")),
            "date": F.when(is_valid_date("date"), F.col("date")),
        }
    )
    return listings.groupBy("state", "title_key", "author_key").agg(
        F.max(F.struct("submitted_at", "record_id"))["record_id"].alias(
            "kept_record_id"
        ),
        F.count("*").alias("n_records"),
        F.count_distinct("doc_id").alias("n_docs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
