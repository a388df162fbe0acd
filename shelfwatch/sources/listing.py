"""Distributed file listing of a raw folder, the starting point for all reads from it.

The listing is a DataFrame, so it never has to fit on the driver or in a single task. Files are opened by
their raw path bytes, so any name works. A file that cannot be opened becomes a row with a ``problem``.

Files larger than ``range_bytes`` can be read in parallel. Each task first pre-scans one byte range (``survey``).
Window functions over the resulting metadata determine chunk boundaries and numbering. Only then is
each chunk's text read, by the task that will parse it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwatch.scratch import materialize_and_measure
from shelfwatch.sources.folders import HadoopFolder
from shelfwatch.sources.raw_files import detect_content_problem, add_file_columns
from shelfwatch.sources.tables import INBOX_OPTIONS
from shelfwatch.sources.tasks import decoding, ranges, storage

RANGE_BYTES = 4 << 20

# Takes an open file and keyword arguments, and yields rows as dicts.
FileVisitor = Callable[..., Iterator[dict]]

_TASK_BYTES = 64 << 20
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 64 << 10
_ENTRY_SCHEMA = (
    "location binary, size bigint, problem string, detail string, is_folder boolean"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def span(start: Column | int, end: Column) -> Column:
    """Build a byte range struct from ``start`` (inclusive) to ``end`` (exclusive)."""
    return F.struct(F.lit(start).cast("bigint").alias("start"), end.alias("end"))


def file_window() -> WindowSpec:
    """Return a window over all pre-scanned ranges of a file."""
    return Window.partitionBy("location")


def preceding_ranges_window() -> WindowSpec:
    """Return a window over a file's pre-scanned ranges before the current one."""
    return (
        file_window().orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    )


def _file_changed_error() -> Column:
    """Fail on a problem found after a clean pre-scan. Other chunks were emitted, so it is too late to quarantine."""
    return F.raise_error(
        F.concat_ws(" ", "file_name", F.lit("changed while it was read."), "detail")
    )


@dataclass(frozen=True)
class FileListing:
    """The ``files`` under ``root``: ``FILE_COLUMNS``, ``location``, ``size``, and any ``problem`` and ``detail``."""

    root: str
    files: DataFrame
    n_tasks: int
    largest: int
    range_bytes: int = RANGE_BYTES

    def where(self, condition: Column) -> FileListing:
        """Filter the listing. Excluded files are not opened."""
        return replace(self, files=self.files.where(condition))

    def by_size(self) -> tuple[FileListing, FileListing | None]:
        """Split the listing into small and large files at ``range_bytes``.

        Files with a ``problem`` count as small. The large listing is None if ``largest`` fits in one range.
        """
        if self.largest <= self.range_bytes:
            return self, None
        is_large = F.isnull("problem") & (F.col("size") > self.range_bytes)
        return self.where(~is_large), self.where(is_large)

    def _visit(
        self, df: DataFrame, visitor: FileVisitor, arguments: Column, result_ddl: str
    ) -> DataFrame:
        """Run ``visitor`` on each row's file and add the columns it yields. Files with a ``problem`` are not opened."""
        input_df = df.select(
            F.struct("*").alias("row"),
            F.when(F.isnull("problem"), F.col("location")).alias("location"),
            arguments.alias("arguments"),
        ).repartition(self.n_tasks, "row.location", "arguments")
        outcome_schema = StructType.fromDDL(
            f"{result_ddl}, fault string, failure string"
        )
        map_fn = partial(
            storage.visit_files, self.root, visitor, to_arrow_type(outcome_schema)
        )
        result_df = input_df.mapInArrow(
            map_fn, StructType([input_df.schema["row"]]).add("outcome", outcome_schema)
        )
        error_columns = {
            "problem": F.coalesce("fault", "problem"),
            "detail": F.coalesce("failure", "detail"),
        }
        return (
            result_df.select("row.*", "outcome.*")
            .withColumns(error_columns)
            .drop("fault", "failure")
        )

    def decode(
        self, decoder: decoding.Decoder, item_type: str, is_text: bool = False
    ) -> DataFrame:
        """Decode each file in Python into one row per ``item``, with its ``item_no`` and the file's ``n_items``.

        A file with no items yields one placeholder row. If the decoder raises at any point, the file yields
        one ``malformed`` row with the error as its ``detail``. The raw bytes never pass through Spark.
        """
        visitor = partial(decoding.outcomes, decoder, is_text)
        result_ddl = f"item_no int, item {item_type}, n_items bigint"
        return self._visit(self.files, visitor, F.struct("size"), result_ddl).fillna(
            0, "n_items"
        )

    def survey(self, visitor: FileVisitor, result_ddl: str) -> DataFrame:
        """Pre-scan files, returning the ``visitor`` output and ``range_start`` of each range in which a line starts.

        If any range is unreadable or not valid UTF-8, the file yields a single row with that ``problem``.
        """
        starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(self.range_bytes))
        end = F.least(F.col("range_start") + self.range_bytes, "size")
        arguments = span(F.col("range_start"), end).withField("size", F.col("size"))
        ranges_df = self._visit(
            self.files.withColumn("range_start", F.explode(starts)),
            visitor,
            arguments,
            result_ddl,
        )
        flagged_df = ranges_df.withColumns(
            {name: F.max(name).over(file_window()) for name in ("problem", "detail")}
        )
        return flagged_df.where("problem IS NULL OR range_start = 0")

    def decode_pieces(
        self,
        chunks_df: DataFrame,
        visitor: FileVisitor,
        arg_columns: Sequence[str],
        item_type: str,
    ) -> DataFrame:
        """Decode pre-scanned chunks into one row per ``item``, passing each chunk's ``arg_columns`` to ``visitor``."""
        decoded_df = self._visit(
            chunks_df, visitor, F.struct(*arg_columns), f"item {item_type}"
        )
        return decoded_df.withColumn(
            "problem",
            F.when(F.isnotnull("problem"), _file_changed_error()).cast("string"),
        )

    def read(
        self,
        splitter: Callable[[FileListing], DataFrame] | None = None,
        extra_columns: Sequence[str] = (),
    ) -> DataFrame:
        """Read each file's ``content`` and record any ``problem`` found while reading.

        ``splitter`` splits large files into chunks that carry the ``spans`` to read and the ``extra_columns``.
        The extra columns are numeric, and null for files that are read whole.
        """
        small, large = self.by_size() if splitter else (self, None)
        null_columns = {name: F.lit(None).cast("bigint") for name in extra_columns}
        chunks_df = small.files.withColumns(
            {"spans": F.array(span(0, F.col("size"))), **null_columns}
        )
        problem = F.coalesce("problem", detect_content_problem())
        if large:
            chunks_df = chunks_df.union(splitter(large).select(*chunks_df.columns))
            change_check = F.when(
                F.isnotnull("problem") & F.isnotnull("spans"), _file_changed_error()
            )
            problem = F.when(
                F.col("size") > self.range_bytes,
                change_check.otherwise(F.col("problem")),
            ).otherwise(problem)
        content_df = self._visit(
            chunks_df, ranges.read_spans, F.struct("spans"), "content binary"
        )
        return content_df.withColumn("problem", problem).drop("spans")


def _materialize_with_metrics(
    entries_df: DataFrame,
) -> tuple[DataFrame, dict[str, int]]:
    return materialize_and_measure(
        entries_df,
        n_folders=F.count_if(F.col("is_folder") & F.isnull("problem")),
        work=F.zeroifnull(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)),
        largest=F.zeroifnull(F.max("size")),
    )


def _build_listing(
    root: str, levels: Sequence[tuple[DataFrame, dict[str, int]]], range_bytes: int
) -> FileListing:
    entries_df = reduce(lambda acc, df: acc.union(df), (df for df, _ in levels))
    cost_bytes = sum(metrics["work"] for _, metrics in levels)
    max_size = max(metrics["largest"] for _, metrics in levels)
    n_tasks = max(
        entries_df.sparkSession.sparkContext.defaultParallelism,
        cost_bytes // _TASK_BYTES,
    )
    files_df = add_file_columns(
        entries_df.where("NOT is_folder OR problem IS NOT NULL").drop("is_folder")
    )
    return FileListing(root, files_df, n_tasks, max_size, range_bytes)


def list_files(
    spark: SparkSession,
    raw_dir: str,
    extension: str | None = None,
    range_bytes: int = RANGE_BYTES,
) -> FileListing:
    """List files recursively, optionally filtered by extension. Tasks list each folder once, breadth-first.

    A subfolder that cannot be listed becomes a row with a ``problem``.
    """
    root = HadoopFolder(spark, raw_dir).path
    parallelism = spark.sparkContext.defaultParallelism

    def expand_folders(entries_df: DataFrame) -> DataFrame:
        return entries_df.mapInArrow(
            partial(storage.open_folders, root, extension), _ENTRY_SCHEMA
        )

    root_df = spark.range(0, 1, 1, 1).selectExpr(
        "binary('')", "NULL", "NULL", "NULL", "true"
    )
    # An RDD has no size estimate. Without it, Spark would infer from the one row that all derived data can be broadcast.
    root_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), _ENTRY_SCHEMA).union(
        root_df
    )
    levels = [
        _materialize_with_metrics(
            expand_folders(expand_folders(root_df).repartition(parallelism, "location"))
        )
    ]
    while levels[-1][1]["n_folders"]:
        folders_df = levels[-1][0].where("is_folder AND problem IS NULL")
        levels.append(
            _materialize_with_metrics(
                expand_folders(folders_df.repartition(parallelism, "location"))
            )
        )
    return _build_listing(root, levels, range_bytes)


def small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings tuned for small files, since most lists are a few kilobytes.

    By default, a stream would use one task per file for discovery and one per 32 files to read their paths.
    """
    return {
        "spark.sql.files.openCostInBytes": str(_FILE_OPEN_COST_BYTES),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def stream_new_files(spark: SparkSession, inbox: str, extension: str) -> DataFrame:
    """Stream the ``path`` and ``length`` of new files without opening them. Spark skips empty and hidden files."""
    name_glob = "*." + "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return reader.load(
        HadoopFolder(spark, inbox).path, pathGlobFilter=name_glob, **INBOX_OPTIONS
    ).select("path", "length")


def list_batch_files(batch_df: DataFrame, inbox: str) -> FileListing:
    """Build a listing from one micro-batch of ``stream_new_files``."""
    root = HadoopFolder(batch_df.sparkSession, inbox).path
    null_string = F.lit(None).cast("string")
    location = F.substr("path", F.lit(len(root) + 2)).cast("binary")
    entries_df = batch_df.select(
        location, "length", null_string, null_string, F.lit(False)
    )
    return _build_listing(
        root,
        [
            _materialize_with_metrics(
                entries_df.toDF(*StructType.fromDDL(_ENTRY_SCHEMA).names)
            )
        ],
        RANGE_BYTES,
    )
