"""Read bulleted-list documents into numbered pages, preserving indentation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.sources.listing import (
    RANGE_BYTES,
    FileListing,
    preceding_ranges_window,
    file_window,
    list_files,
)
from shelfwatch.sources.raw_files import FILE_COLUMNS, decode_content
from shelfwatch.sources.tasks import decoding, ranges
from shelfwatch.sources.tasks.pdf import plain_pdf_pages

# Decodes a file's bytes into the text of each page; raises an exception on failure.
PageDecoder = Callable[[bytes], Iterable[str]]

# The ``max_lines`` value that the cleaning jobs use when reading text files.
LINES_PER_CHUNK = 100

_PAGE_COLUMNS = (*FILE_COLUMNS, "page_no", "text", "n_pages", "problem", "detail")


def _split_text_files(max_lines: int | None, large: FileListing) -> DataFrame:
    """Split large text files into byte ranges, each with its chunk offset and its file's ``n_pages``."""
    result_schema = (
        "span struct<start: bigint, end: bigint>, n_pieces bigint, n_form_feeds bigint"
    )
    derived_columns = {
        "spans": F.array("span"),
        "pieces_before": F.sum("n_pieces").over(preceding_ranges_window()),
        "n_pages": F.sum("n_form_feeds").over(file_window()) + 1,
    }
    range_stats_df = large.survey(partial(ranges.survey_text, max_lines), result_schema)
    return range_stats_df.withColumns(
        {
            name: F.when(F.isnull("problem"), expr)
            for name, expr in derived_columns.items()
        }
    )


def text_pages(files: FileListing, max_lines: int | None = None) -> DataFrame:
    """Split text files of any size into pages on form feeds. A file with a ``problem`` yields one row with no page.

    With ``max_lines``, longer pages are also split into chunks at line boundaries, and ``page_no`` numbers the chunks.
    The lines are unchanged, but a large file without form feeds can then be read and cleaned in parallel.
    """
    full_text = F.col("whole")
    chunks = F.split(full_text, "\f")
    if max_lines:
        chunk_pattern = rf"((?:[^\n\f]*+\n){{0,{max_lines - 1}}}+[^\n\f]*+)[\n\f]"
        chunks = F.regexp_extract_all(
            F.concat(full_text, F.lit("\f")), F.lit(chunk_pattern)
        )
    content_df = files.read(
        partial(_split_text_files, max_lines), ["pieces_before", "n_pages"]
    )
    decoded_text = F.when(F.isnull("pieces_before"), decode_content()).otherwise(
        F.col("content").cast("string")
    )
    n_form_feeds = F.octet_length(full_text) - F.octet_length(
        F.replace(full_text, F.lit("\f"))
    )
    n_pages = F.coalesce("n_pages", n_form_feeds + 1, F.lit(0))
    text_df = with_computed_columns(
        content_df.withColumn("whole", decoded_text), {"n_pages": n_pages}
    )
    pages_df = text_df.select("*", F.posexplode_outer(chunks).alias("index", "text"))
    page_no = (F.zeroifnull("pieces_before") + F.col("index") + 1).cast("int")
    return pages_df.withColumn("page_no", page_no).select(*_PAGE_COLUMNS)


def decoded_pages(
    files: FileListing, decoder: PageDecoder = plain_pdf_pages
) -> DataFrame:
    """Extract pages with ``decoder``. A file that fails to decode yields one row with the error in ``detail``."""
    column_mapping = {"item_no": "page_no", "item": "text", "n_items": "n_pages"}
    decoded_df = files.decode(partial(decoding.from_bytes, decoder), "string")
    return decoded_df.withColumnsRenamed(column_mapping).select(*_PAGE_COLUMNS)


def extract_pages(
    files: FileListing,
    extension: str,
    decoder: PageDecoder | None = None,
    max_lines: int | None = None,
) -> DataFrame:
    """Extract pages with ``decoder``, defaulting to ``plain_pdf_pages`` for PDFs and ``text_pages`` otherwise."""
    if decoder or extension == "pdf":
        return decoded_pages(files, decoder or plain_pdf_pages)
    return text_pages(files, max_lines)


def scan_documents(
    spark: SparkSession,
    raw_dir: str,
    extension: str = "txt",
    decoder: PageDecoder | None = None,
    max_lines: int | None = None,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the documents in ``raw_dir`` with the given extension into ``page_no``, ``text`` and ``n_pages``.

    Use ``filter_readable`` and ``quarantined`` to separate pages from unreadable files.
    """
    return extract_pages(
        list_files(spark, raw_dir, extension, range_bytes),
        extension,
        decoder,
        max_lines,
    )
