"""Helpers for building inputs and comparing results."""

import csv
import re
import zlib
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwatch.schemas import RECORD_COLUMNS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _make_arrow_table(rows, schema):
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", ")]
    row_dicts = [
        row if isinstance(row, dict) else dict(zip((name for name, _ in fields), row))
        for row in rows
    ]
    return pa.Table.from_pylist(
        row_dicts, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark, rows, schema):
    """Build a DataFrame from tuples or dicts. ``schema`` is a DDL string or a table name. Missing fields are null."""
    return spark.createDataFrame(_make_arrow_table(rows, schema))


def write_tables(data_dir, tables):
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _make_arrow_table(tables.get(name, []), name),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _to_comparable(value):
    if isinstance(value, float):
        return round(value, 12)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _to_tuples(table):
    return [
        tuple(map(_to_comparable, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_rows(df, *columns):
    """Collect the rows as tuples, with timestamps in UTC."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_multiset(df, *columns):
    return Counter(collect_rows(df, *columns))


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql).to_arrow_table()
    return result.column_names, _to_tuples(result)


def normalize_whitespace(text):
    return " ".join((text or "").split())


def fold(text):
    return normalize_whitespace(text).lower()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def is_one_edit_apart(a, b):
    shorter, longer = sorted((a, b), key=len)
    if (
        len(shorter) < 8
        or len(longer) - len(shorter) > 1
        or re.findall("[0-9]", a) != re.findall("[0-9]", b)
    ):
        return False
    mismatch_index = next(
        (i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return (
        longer[mismatch_index + 1 :]
        == shorter[mismatch_index + (len(shorter) == len(longer)) :]
    )


def write_files(base_dir, files):
    for name, content in files.items():
        path = Path(base_dir) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(base_dir)


def read_published_records(output_dir):
    """Read the records of each ``cleaned_*`` output in order, without using Spark."""
    outputs = {}
    for output in Path(output_dir).glob("cleaned_*"):
        for part in [output] if output.is_file() else sorted(output.glob("part-*.csv")):
            with part.open(newline="", encoding="utf-8") as csv_file:
                header, *records = map(tuple, csv.reader(csv_file))
            assert header == RECORD_COLUMNS
            outputs.setdefault(output.name, []).extend(records)
    return outputs


def make_pdf(*page_operations):
    """Build a synthetic PDF with one compressed content stream per page. Pages are stored in reverse order."""
    page_refs = " ".join(
        f"{3 + 2 * index} 0 R" for index in range(len(page_operations))
    ).encode()
    objects = {
        1: b"<</Type/Catalog/Pages 2 0 R>>",
        2: b"<</Type/Pages/Kids[%s]>>" % page_refs,
    }
    for index, operations in enumerate(page_operations):
        objects[3 + 2 * index] = b"<</Type/Page/Parent 2 0 R/Contents %d 0 R>>" % (
            4 + 2 * index
        )
        objects[4 + 2 * index] = (
            b"<</Filter/FlateDecode>>\nstream\n%s\nendstream"
            % zlib.compress(operations)
        )
    body = b"".join(
        b"%d 0 obj\n%s\nendobj\n" % item for item in reversed(objects.items())
    )
    return b"%PDF-1.4\n" + body + b"trailer\n<</Root 1 0 R>>\n%%EOF\n"


def get_executed_plan(df):
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def scanned_columns(df, path_substring):
    """Return the column names read by each scan in the plan whose path contains ``path_substring``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    scans = re.findall(r"Location: (.*)\n(?:.+\n)*?ReadSchema: (.*)", plan)
    return [
        re.findall(r"(\w+):", schema)
        for location, schema in scans
        if path_substring in location
    ]
