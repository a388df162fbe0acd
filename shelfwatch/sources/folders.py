"""Hadoop file system helpers and staged writes that archive the outputs they replace."""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName, to_column

REPLACED_DIR = "_replaced"


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, so it shares Spark's configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(self._hadoop_path(path)).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in the folder or a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._hadoop_path(self.path)).getLength()

    def create(self, subfolder: str = "") -> None:
        """Create the folder or a subfolder, including any missing parents."""
        self._fs.mkdirs(self._at(subfolder))

    def touch(self, name: str) -> None:
        """Create an empty file. Fails if the path already exists."""
        self._fs.create(self._at(name), False).close()

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder within this folder."""
        if not self._fs.rename(self._at(name), self._at(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}")

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Create a hidden staging subfolder, yield its name, and delete it recursively on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield name
        finally:
            self._fs.delete(self._at(name), True)

    @contextmanager
    def publishing(self, replace_prefix: str | None = None) -> Iterator[str]:
        """Yield the name of a staging subfolder and move its contents into this folder on success.

        Existing outputs with the same names, and any whose name starts with ``replace_prefix``, are
        archived under ``_replaced``. A failed write leaves them in place.
        """
        with self.staging() as staging:
            yield staging
            staged_names = [
                name for name in self.names(staging) if not name.startswith(("_", "."))
            ]
            stale_names = [
                n
                for n in self.names()
                if n in staged_names
                or (replace_prefix and n.startswith(replace_prefix))
            ]
            archive_dir = f"{REPLACED_DIR}/{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
            if stale_names:
                self.create(archive_dir)
            for name in stale_names:
                self.move(name, f"{archive_dir}/{name}")
            for name in staged_names:
                self.move(f"{staging}/{name}", name)


def publish_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``<output_dir>/<name>`` as Parquet, replacing any existing version, and return the stored table."""
    folder = HadoopFolder(df.sparkSession, output_dir)
    with folder.publishing() as staging:
        df.write.partitionBy(*partition_by).parquet(f"{folder.path}/{staging}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder.path}/{name}")


def publish_table_by_state(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Call ``publish_table`` with one ``state_folder`` partition per state.

    The rebalance hint writes a small state to one file and splits a large one across tasks.
    """
    rebalanced_df = df.hint("rebalance", "state").withColumn(
        "state_folder", encode_state_folder("state")
    )
    return publish_table(rebalanced_df, output_dir, name, ["state_folder"]).drop(
        "state_folder"
    )


def encode_state_folder(state: ColumnOrName) -> Column:
    """Encode a state as a path-safe folder name. Codes such as ``north_velmark`` are unchanged.

    Uses percent-encoding with ``~`` in place of ``%`` to avoid double escaping by URIs or Spark.
    Spark ignores names that start with ``_`` or ``.``, so those are prefixed with ``~-``, as is the empty string.
    """
    escaped = F.replace(F.url_encode(state), F.lit("%"), F.lit("~"))
    escaped = F.replace(
        F.replace(escaped, F.lit("+"), F.lit("~20")), F.lit("*"), F.lit("~2A")
    )
    is_path_safe = to_column(state).rlike(r"\A[a-z][a-z_]*\z")
    return F.when(is_path_safe, to_column(state)).otherwise(
        F.regexp_replace(escaped, r"\A(?=[_.]|\z)", "~-")
    )


def decode_state_folder(name: ColumnOrName) -> Column:
    """Invert ``encode_state_folder``. Unencoded names, such as those of manually created folders, are unchanged."""
    literal = F.replace(
        F.replace(name, F.lit("%"), F.lit("%25")), F.lit("+"), F.lit("%2B")
    )
    escaped = F.replace(F.regexp_replace(literal, r"\A~-", ""), F.lit("~"), F.lit("%"))
    return F.coalesce(
        F.when(to_column(name).contains("~"), F.try_url_decode(escaped)), name
    )
