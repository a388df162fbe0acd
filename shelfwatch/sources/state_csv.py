"""Read and write the published records: one CSV output per state, named ``cleaned_<state>``."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName, remove
from shelfwatch.operators.records import require_record_columns
from shelfwatch.schemas import RECORD_COLUMNS, RECORD_SCHEMA, UNKNOWN
from shelfwatch.sources.folders import (
    HadoopFolder,
    decode_state_folder,
    encode_state_folder,
)

log = logging.getLogger(__name__)

OUTPUT_PREFIX = "cleaned_"

# RFC 4180 with LF line endings: quotes are escaped by doubling, and values are not trimmed.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def needs_quotes() -> Column:
    """Return whether any field in the record requires CSV quoting."""
    return F.concat_ws("", *RECORD_COLUMNS).rlike(r'[,"\r\n]')


def write_records_csv(
    records_df: DataFrame,
    output_dir: str,
    order_by: Sequence[ColumnOrName] = (),
    single_file: bool = False,
) -> int:
    """Write ``RECORD_COLUMNS`` as CSV for each ``state`` and return the number of rows written.

    ``cleaned_<state>`` is a folder of part files, each with a header, sorted by ``order_by`` when read in
    file name order. Large states are split across tasks. With ``single_file``, each state is written to
    ``cleaned_<state>.csv`` by a single task. The new outputs replace all previous ones in ``output_dir``.
    """
    require_record_columns(records_df)
    records_df = records_df.fillna({"state": UNKNOWN})
    if single_file:
        partitioned_df = records_df.repartition("state")
    elif order_by:
        partitioned_df = records_df.repartitionByRange("state", *order_by)
    else:
        partitioned_df = records_df.hint("rebalance", "state")
    write_metrics = Observation()
    output_df = (
        partitioned_df.withColumn(
            "output", F.concat(F.lit(OUTPUT_PREFIX), encode_state_folder("state"))
        )
        .observe(write_metrics, F.count("*").alias("rows"))
        .sortWithinPartitions("output", *order_by)
        .select("output", *RECORD_COLUMNS)
    )
    folder = HadoopFolder(records_df.sparkSession, output_dir)
    with folder.publishing(replace_prefix=OUTPUT_PREFIX) as staging:
        # The writer quotes a comment character at the start of a line. Use a comma, which is quoted anyway.
        output_df.write.partitionBy("output").options(comment=",", **_CSV_OPTIONS).csv(
            f"{folder.path}/{staging}/_parts"
        )
        partition_dirs = [
            name
            for name in folder.names(f"{staging}/_parts")
            if name.startswith("output=")
        ]
        for partition_dir in partition_dirs:
            source, name = (
                f"{staging}/_parts/{partition_dir}",
                partition_dir.removeprefix("output="),
            )
            if single_file:
                (part,) = (
                    part for part in folder.names(source) if part.startswith("part-")
                )
                source, name = f"{source}/{part}", f"{name}.csv"
            folder.move(source, f"{staging}/{name}")
    n_rows = write_metrics.get["rows"] if partition_dirs else 0
    log.info(
        "Wrote %d rows for %d states to %s", n_rows, len(partition_dirs), output_dir
    )
    return n_rows


def read_records_csv(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read every state's CSV into ``state`` and ``RECORD_COLUMNS``. A header mismatch fails the read."""
    folder = HadoopFolder(spark, output_dir)
    paths = [
        f"{folder.path}/{name}"
        for name in folder.names()
        if name.startswith(OUTPUT_PREFIX)
    ]
    reader = spark.read.schema(RECORD_SCHEMA).options(
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
        **_CSV_OPTIONS,
    )
    records_df = reader.csv(paths).withColumn(
        "file", F.substring_index("_metadata.file_path", "/", -2)
    )
    file_name = F.substring_index("file", "/", -1)
    output_name = F.when(
        file_name.startswith(OUTPUT_PREFIX), remove(file_name, r"\.csv\z")
    )
    encoded_state = F.substr(
        output_name.otherwise(F.substring_index("file", "/", 1)),
        F.lit(len(OUTPUT_PREFIX) + 1),
    )
    return records_df.withColumn("state", encoded_state).select(
        decode_state_folder("state").alias("state"), *RECORD_COLUMNS
    )
