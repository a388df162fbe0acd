"""Tests for reading and writing the published CSVs, including their exact byte format."""

import pytest
from pyspark.sql import functions as F

from shelfwatch.schemas import RECORD_SCHEMA
from shelfwatch.session import overriding
from shelfwatch.sources.state_csv import read_records_csv, write_records_csv
from tests.support import make_df, read_published_records, collect_rows, write_files

SCHEMA = f"state string, line_no int, {RECORD_SCHEMA}"


def test_fields_are_quoted_only_where_needed(spark, tmp_path):
    records = [
        ("north", 2, "#1 é", " padded ", "", None, "a\\"),
        ("north", 1, "a,b", 'c"d', "e\nf", "g\rh"),
        ("north", 3),
    ]
    assert (
        write_records_csv(
            make_df(spark, records, SCHEMA),
            str(tmp_path),
            ["line_no"],
            single_file=True,
        )
        == 3
    )
    assert (tmp_path / "cleaned_north.csv").read_bytes().decode() == (
        'title,author,date,publication_type,rejection_reason\n"a,b","c""d","e\nf","g\rh",\n#1 é, padded ,,,a\\\n,,,,\n'
    )
    actual = collect_rows(read_records_csv(spark, str(tmp_path)), "state", "title")
    assert actual == [("north", "a,b"), ("north", "#1 é"), ("north", None)]


def test_large_state_is_written_in_order_by_multiple_tasks(spark, tmp_path):
    records = make_df(
        spark,
        [("north", -n, str(-n)) for n in range(500)] + [("south", 1, "one")],
        SCHEMA,
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert write_records_csv(records, str(tmp_path), ["line_no"]) == 501
    assert len(list(tmp_path.glob("cleaned_north/part-*"))) > 1
    assert [
        int(record[0]) for record in read_published_records(tmp_path)["cleaned_north"]
    ] == list(range(-499, 1))


def test_rerun_archives_replaced_output_and_preserves_unrelated_files(spark, tmp_path):
    write_files(tmp_path, {"notes.md": "kept"})
    write_records_csv(
        make_df(spark, [("north", 1, "old"), ("south", 1, "old")], SCHEMA),
        str(tmp_path),
    )
    write_records_csv(make_df(spark, [("north", 1, "new")], SCHEMA), str(tmp_path))
    assert read_published_records(tmp_path) == {
        "cleaned_north": [("new", "", "", "", "")]
    }
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_replaced",
        "cleaned_north",
        "notes.md",
    ]
    assert set(read_published_records(next(tmp_path.glob("_replaced/*")))) == {
        "cleaned_north",
        "cleaned_south",
    }

    assert write_records_csv(make_df(spark, [], SCHEMA), str(tmp_path)) == 0
    assert collect_rows(read_records_csv(spark, str(tmp_path))) == []


def test_failed_run_preserves_previous_output(spark, tmp_path):
    records = make_df(spark, [("north", 1, "old")], SCHEMA)
    write_records_csv(records, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        write_records_csv(
            records.withColumn("title", F.raise_error("stopped").cast("string")),
            str(tmp_path),
        )
    assert read_published_records(tmp_path) == {
        "cleaned_north": [("old", "", "", "", "")]
    }


def test_null_state_is_published_as_unknown(spark, tmp_path):
    records = make_df(spark, [(None, 1, "Salt"), ("unknown", 2, "Rime")], SCHEMA)
    write_records_csv(records, str(tmp_path), ["line_no"], single_file=True)
    assert [
        record[0] for record in read_published_records(tmp_path)["cleaned_unknown.csv"]
    ] == ["Salt", "Rime"]


def test_read_rejects_mismatched_header(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "cleaned_north.csv": "author,title,date,publication_type,rejection_reason\na,b,,,\n"
        },
    )
    with pytest.raises(Exception, match="cleaned_north.csv"):
        read_records_csv(spark, str(tmp_path)).collect()


def test_write_rejects_missing_or_non_string_columns(spark, tmp_path):
    records = make_df(spark, [], SCHEMA).drop("author").withColumn("date", F.lit(2020))
    with pytest.raises(ValueError, match="author is missing, date is int"):
        write_records_csv(records, str(tmp_path))
