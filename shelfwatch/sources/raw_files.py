"""The raw folder: unmodified source files, stored as ``<raw_dir>/<state>/<file>``.

A file's ``doc_id`` is a hash of its relative path, so it is stable across runs and files that share a name
remain separate documents. Only files written by ``write_raw_files`` embed an id in their name, along with
a checksum that is valid only for that path. Their original file names are stored in a lookup table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName, remove
from shelfwatch.operators.skew import lookup_join
from shelfwatch.schemas import UNKNOWN
from shelfwatch.sources.folders import (
    HadoopFolder,
    decode_state_folder,
    encode_state_folder,
)
from shelfwatch.sources.tasks import decoding, storage

TEXT_FORMATS = ("txt", "csv", "xml", "xls")
FORMATS = (*TEXT_FORMATS, "pdf")
OTHER_FORMAT = "other"

# Reasons for quarantining a file or row.
EMPTY = storage.EMPTY
HIDDEN = storage.HIDDEN
UNREADABLE = storage.UNREADABLE
UNSUPPORTED = "unsupported"
BAD_ENCODING = decoding.BAD_ENCODING
MALFORMED = decoding.MALFORMED
WRONG_WIDTH = "wrong_width"

FILE_COLUMNS = ("doc_id", "state", "file_name", "format")
QUARANTINE_SCHEMA = "doc_id bigint, state string, file_name string, format string, problem string, row_no int, detail string"

_ORIGINAL_NAMES_PATH = ".delivered/names"


def file_format(file_name: ColumnOrName) -> Column:
    """Return the lowercase file extension if it is in ``FORMATS``, otherwise ``other``."""
    extension = F.lower(F.regexp_extract(file_name, r"\.([^.]*)\z", 1))
    return F.when(extension.isin(*FORMATS), extension).otherwise(OTHER_FORMAT)


def detect_content_problem() -> Column:
    """Return a file's quarantine reason based only on its ``format`` and ``content``, or null if there is none."""
    return (
        F.when(F.coalesce(F.length("content"), F.lit(0)) == 0, EMPTY)
        .when(F.col("format") == OTHER_FORMAT, UNSUPPORTED)
        .when(
            F.col("format").isin(*TEXT_FORMATS)
            & ~F.is_valid_utf8(F.col("content").cast("string")),
            BAD_ENCODING,
        )
    )


def decode_content() -> Column:
    """Decode ``content`` as text and strip any leading byte-order mark. Returns null for files with a ``problem``."""
    return F.when(
        F.isnull("problem"), remove(F.col("content").cast("string"), r"\A\x{FEFF}")
    )


def _checksummed_path(
    state_folder: Column, doc_id: Column, extension: Column
) -> Column:
    return F.format_string(
        "%s/doc-%s-%08x.%s",
        state_folder,
        doc_id,
        F.hash(state_folder, doc_id, extension),
        extension,
    )


def write_raw_files(source_df: DataFrame, raw_dir: str) -> None:
    """Write each row of ``(doc_id, state, file_name, content)`` as a file, from the executors. Ids must be unique."""
    folder = HadoopFolder(source_df.sparkSession, raw_dir)
    doc_id = F.col("doc_id").cast("long")
    source_df.select(doc_id, "file_name").write.mode("append").parquet(
        f"{folder.path}/{_ORIGINAL_NAMES_PATH}"
    )
    path = _checksummed_path(
        encode_state_folder("state"), doc_id, file_format("file_name")
    )
    files_df = source_df.select(path.alias("path"), "content")
    files_df.mapInArrow(
        partial(storage.write_files, folder.path), "path string"
    ).write.save(format="noop", mode="append")


def add_file_columns(entries_df: DataFrame) -> DataFrame:
    """Prepend ``FILE_COLUMNS``, derived from ``location`` (the path relative to the raw folder, as bytes)."""
    relative_path = F.make_valid_utf8(F.col("location").cast("string"))
    state_folder = F.substring_index(relative_path, "/", 1)
    file_name = F.substring_index(relative_path, "/", -1)
    embedded_id = F.regexp_extract(file_name, r"\Adoc-(-?[0-9]+)-", 1).try_cast("long")
    has_valid_checksum = relative_path == _checksummed_path(
        state_folder, embedded_id, file_format(file_name)
    )
    return entries_df.select(
        F.coalesce(
            F.when(has_valid_checksum, embedded_id), F.xxhash64("location")
        ).alias("doc_id"),
        F.when(relative_path.contains("/"), decode_state_folder(state_folder))
        .otherwise(UNKNOWN)
        .alias("state"),
        file_name.alias("file_name"),
        file_format(file_name).alias("format"),
        "*",
    )


def filter_readable(rows: DataFrame) -> DataFrame:
    """Return the files, pages or rows that have no ``problem``."""
    return rows.where(F.isnull("problem")).drop("problem", "detail")


def quarantined(rows: DataFrame) -> DataFrame:
    """Return the files and rows that have a ``problem``, with ``row_no`` and ``detail`` where available."""
    optional_types = {"row_no": "int", "detail": "string"}
    null_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in rows.columns
    }
    return (
        rows.where(F.isnotnull("problem"))
        .withColumns(null_columns)
        .select(*FILE_COLUMNS, "problem", *optional_types)
    )


def restore_original_names(quarantine_df: DataFrame, raw_dir: str) -> DataFrame:
    """Restore the full original ``file_name`` of files written by ``write_raw_files``."""
    folder = HadoopFolder(
        quarantine_df.sparkSession, f"{raw_dir}/{_ORIGINAL_NAMES_PATH}"
    )
    if not folder.exists():
        return quarantine_df
    names_df = quarantine_df.sparkSession.read.schema(
        "doc_id bigint, file_name string"
    ).parquet(folder.path)
    joined_df = lookup_join(
        quarantine_df,
        names_df.groupBy("doc_id").agg(F.max("file_name").alias("sent_as")),
        ["doc_id"],
    )
    return joined_df.withColumn("file_name", F.coalesce("sent_as", "file_name")).drop(
        "sent_as"
    )
