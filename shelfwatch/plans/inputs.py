"""Input helpers shared by the named queries."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwatch.scratch import scratch_folder
from shelfwatch.sources.raw_files import file_format, write_raw_files
from shelfwatch.sources.tables import read_table


def stage_raw_files(spark: SparkSession, data_dir: str, *extensions: str) -> str:
    """Write ``source_files``, optionally filtered by extension, to a new raw directory and return its path."""
    files = read_table(spark, data_dir, "source_files")
    raw_dir = scratch_folder(spark, "raw")
    write_raw_files(
        (
            files.where(file_format("file_name").isin(*extensions))
            if extensions
            else files
        ),
        raw_dir,
    )
    return raw_dir
