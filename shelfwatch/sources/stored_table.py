"""Crash-safe Parquet tables that are updated incrementally, one batch at a time.

Each write goes to a new folder and is committed by creating an empty marker file in a ``_commits`` folder,
so readers never see a partial write. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.operators.skew import lookup_join
from shelfwatch.session import overriding
from shelfwatch.sources.folders import HadoopFolder

DOCUMENT_BUCKETS = 16
SPANS_PER_BUCKET = 32
# Parquet skips whole row groups and pages, so a single-document lookup reads at least one of each.
_FINE_STATISTICS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 1000,
}
# One concurrent writer each for true, false and null avoids sorting rows by the boolean partition column.
_FILE_PER_FLAG = {"spark.sql.maxConcurrentOutputFileWriters": "3"}

_COMMITS = "_commits"
COMMITS_PER_FOLDER = 64
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
# This many commits in one tier are compacted into one in the next. Each tier appends the suffix to the commit kind.
_PACK_SIZE = 8
_PACKED = "x"


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    label: str

    @property
    def name(self) -> str:
        return "-".join(self)


class AppendTable:
    """An append-only table that commits each labelled batch at most once.

    Tiered compaction merges small commits into larger ones, so the number of folders to read and the
    write amplification grow only logarithmically with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._closed: list[_Commit] = []

    def _log(self) -> tuple[list[_Commit], str]:
        """Return all commits and the folder for the next marker. Full folders are immutable, so they are listed once."""
        cached_commits = self._closed
        while True:
            marker_dir = f"{_COMMITS}{len(cached_commits) or ''}"
            new_commits = [
                _Commit(*name.split("-", 3)) for name in self._folder.names(marker_dir)
            ]
            if len(new_commits) < COMMITS_PER_FOLDER:
                return cached_commits + new_commits, marker_dir
            cached_commits = self._closed = cached_commits + new_commits

    def _commits(self) -> list[_Commit]:
        return self._log()[0]

    def _live(self) -> list[_Commit]:
        """Return the commits that have not been superseded by a snapshot or compaction."""
        live_commits = []
        for commit in self._commits():
            if commit.kind == _SNAPSHOT:
                live_commits.clear()
            elif commit.kind.endswith(_PACKED):
                del live_commits[-_PACK_SIZE:]
            live_commits.append(commit)
        return live_commits

    def _scan(self, commits: Sequence[_Commit], subfolder: str = "") -> DataFrame:
        paths = (f"{self._folder.path}/{commit.name}/{subfolder}" for commit in commits)
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _commit(self, rows: DataFrame, kind: str, label: str) -> None:
        previous_commits, marker_dir = self._log()
        commit = _Commit(
            f"{len(previous_commits):010d}", kind, uuid.uuid4().hex[:12], label
        )
        columns = (F.col(field.name).cast(field.dataType) for field in self._schema)
        self._write(rows.select(*columns), f"{self._folder.path}/{commit.name}")
        self._folder.touch(f"{marker_dir}/{commit.name}")

    def version(self) -> int:
        """Return the number of commits, which is 0 for a new table."""
        return len(self._commits())

    def has(self, label: str) -> bool:
        """Return whether a batch with this label was committed. Always false for an empty label."""
        return bool(label) and any(commit.label == label for commit in self._commits())

    def add(self, rows: DataFrame, label: str = "") -> None:
        """Append rows unless the label is already committed, which makes retries idempotent."""
        if not self.has(label):
            self._commit(rows, _CHANGES, label)
        while (
            len(candidates := self._live()[-_PACK_SIZE:]) == _PACK_SIZE
            and candidates[0].kind <= candidates[-1].kind
        ):
            self._commit(self._scan(candidates), candidates[-1].kind + _PACKED, "")

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        return self._scan(self._live())

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted data folders, for a retention job to remove when nothing is running."""
        unused = set(self._folder.names()) - {commit.name for commit in self._live()}
        return [
            f"{self._folder.path}/{name}"
            for name in sorted(unused)
            if not name.startswith(_COMMITS)
        ]


class DocumentTable(AppendTable):
    """An ``AppendTable`` bucketed and sorted by ``doc_id`` for efficient lookup of a batch's documents.

    Within a document, rows are sorted by the ``positions`` columns to support range lookups in long
    documents. ``n_buckets`` must not change once the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        n_buckets: int = DOCUMENT_BUCKETS,
        positions: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self._n_buckets = n_buckets
        self._order = ["doc_id", *positions]

    def _bucket(self) -> Column:
        return F.pmod(
            F.xxhash64(F.col("doc_id").cast("long")), F.lit(self._n_buckets)
        ).alias("bucket")

    def _write(self, rows: DataFrame, path: str) -> None:
        bucketed_df = rows.select("*", self._bucket()).hint("rebalance", "bucket")
        writer = bucketed_df.sortWithinPartitions("bucket", *self._order).write.options(
            **_FINE_STATISTICS
        )
        writer.partitionBy("bucket").parquet(path)

    def _span_filters(self, batch_df: DataFrame, max_spans: int) -> DataFrame:
        """Build a SQL predicate per ``bucket`` covering the batch, with one range per document up to ``max_spans``."""
        bounds = [(name, agg_fn) for name in self._order for agg_fn in (F.min, F.max)]
        bound_exprs = (
            agg_fn(name).alias(f"end{n}") for n, (name, agg_fn) in enumerate(bounds)
        )
        bounds_df = (
            batch_df.dropna(subset=self._order)
            .groupBy(self._bucket(), "doc_id")
            .agg(*bound_exprs)
        )
        span_no = F.ntile(max_spans).over(
            Window.partitionBy("bucket").orderBy("doc_id")
        )
        template = " AND ".join(
            f"{name} >= %d AND {name} <= %d" for name in self._order
        )
        predicate = F.format_string(
            template, *(agg_fn(f"end{n}") for n, (_, agg_fn) in enumerate(bounds))
        )
        spans_df = (
            bounds_df.withColumn("span_no", span_no)
            .groupBy("bucket", "span_no")
            .agg(predicate.alias("span"))
        )
        return spans_df.groupBy("bucket").agg(
            F.concat_ws(" OR ", F.collect_list("span"))
        )

    def read_around(
        self, batch_df: DataFrame, max_spans: int = SPANS_PER_BUCKET
    ) -> DataFrame:
        """Read a superset of the rows matching the batch's ids and positions, using Parquet predicate pushdown.

        If a bucket has more than ``max_spans`` of the batch's documents, adjacent ids are merged into ranges.
        """
        live_commits = self._live()
        scans = [self._scan([])]
        for bucket, predicate in (
            self._span_filters(batch_df, max_spans).collect() if live_commits else []
        ):
            bucket_commits = [
                commit
                for commit in live_commits
                if self._folder.exists(f"{commit.name}/bucket={bucket}")
            ]
            if bucket_commits:
                scans.append(
                    self._scan(bucket_commits, f"bucket={bucket}").where(predicate)
                )
        return reduce(lambda acc, df: acc.union(df), scans)


class KeyedTable(AppendTable):
    """A merge-on-read table in which ``merge`` resolves rows that share the same non-null ``keys``.

    An update stores only the changed rows. Reads merge them into the latest snapshot, and periodic
    compaction writes the result as a new snapshot. ``merge`` must therefore give the same result whether
    it processes a key's rows all at once or incrementally.

    ``split_by`` names a boolean column to partition by, so that filters on it can skip files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        updates_per_snapshot: int = 8,
        split_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._merge = merge
        self._updates_per_snapshot = updates_per_snapshot
        self._split_by = split_by

    def _write(self, rows: DataFrame, path: str) -> None:
        if self._split_by is None:
            super()._write(rows, path)
        else:
            with overriding(rows.sparkSession, _FILE_PER_FLAG):
                rows.withColumn("split", F.col(self._split_by)).write.partitionBy(
                    "split"
                ).parquet(path)

    def add(self, rows: DataFrame, label: str = "") -> None:
        """Append rows that are already merged by key, unless the label is already committed."""
        if not self.has(label):
            self._commit(rows, _CHANGES if self.version() else _SNAPSHOT, label)
        if len(self._live()) > self._updates_per_snapshot:
            self.compact()

    def upsert(self, rows: DataFrame, label: str = "") -> None:
        """Merge rows into the table, unless the label is already committed."""
        self.add(self._merge(rows), label)

    def layers(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the latest snapshot and the unmerged changes since then (None if there are no later commits)."""
        live_commits = self._live()
        return self._scan(live_commits[:1]), (
            self._scan(live_commits[1:]) if live_commits[1:] else None
        )

    def unmerged(self) -> DataFrame:
        """Read both ``layers`` in one scan, including rows that a merge would drop."""
        return super().read()

    def read(self, where: str = "true") -> DataFrame:
        """Read the current merged table. Only keys that changed since the snapshot are merged again.

        The ``where`` filter is applied to the stored rows before merging.
        """
        snapshot_df, changes_df = self.layers()
        if changes_df is None:
            return snapshot_df.where(where)
        snapshot_df = snapshot_df.where(where)
        changes_df = changes_df.where(where)
        changed_keys_df = changes_df.select(*self._keys).distinct()
        unchanged_df = lookup_join(
            snapshot_df, changed_keys_df, self._keys, "left_anti"
        )
        merged_df = self._merge(
            lookup_join(
                snapshot_df, changed_keys_df, self._keys, "left_semi"
            ).unionByName(changes_df)
        )
        return unchanged_df.unionByName(merged_df).select(*self._schema.names)

    def compact(self) -> None:
        """Write the merged table as a new snapshot, which plain Parquet readers can use."""
        if len(self._live()) > 1:
            self._commit(self.read(), _SNAPSHOT, "")
