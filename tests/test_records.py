"""Tests for record job outputs and the CLI commands that run the jobs."""

import pyarrow.parquet as pq
import pytest

from shelfwatch.cli import main
from shelfwatch.jobs.publishing import publish_browsing_table, separate_valid_records
from shelfwatch.operators.records import normalize_whitespace, order_records
from shelfwatch.sources.tables import read_tables
from shelfwatch.streaming.submissions import DailyIntake
from tests.support import make_df, read_published_records, collect_rows, write_tables


@pytest.fixture
def data_dir(tmp_path):
    tables = {
        "submitted_records": [
            (1, 1, 2, "north", "Salt"),
            (2, 1, 1, "north", "Rime"),
            (3, 2, 1, "south", " "),
        ],
        "record_corrections": [(1, 3, "delete", "south")],
    }
    return write_tables(tmp_path / "data", tables)


def test_trim_only_preserves_inner_whitespace(spark):
    df = make_df(spark, [("\ta  b\N{NO-BREAK SPACE}",)], "text string")
    assert collect_rows(normalize_whitespace(df, ["text"], inner=False)) == [("a  b",)]
    assert collect_rows(normalize_whitespace(df, ["text"])) == [("a b",)]


def test_records_without_ids_can_be_ordered(spark):
    records_df = make_df(
        spark, [(2, 5), (1, None), (1, 9)], "doc_id bigint, line_no bigint"
    )
    assert set(collect_rows(order_records(records_df))) == {
        (1, 9, 1, 1),
        (1, None, 2, 2),
        (2, 5, 1, 3),
    }


def test_rerun_with_only_valid_records_clears_quarantine(spark, data_dir, tmp_path):
    (records_df,) = read_tables(spark, data_dir, "submitted_records")
    _, invalid_df = separate_valid_records(records_df, str(tmp_path))
    assert collect_rows(invalid_df, "record_id", "violations") == [
        (3, ("missing_title",))
    ]
    result_dfs = separate_valid_records(
        records_df.where("record_id = 1"), str(tmp_path)
    )
    assert [collect_rows(df, "record_id") for df in result_dfs] == [[(1,)], []]


def test_browsing_table_is_partitioned_by_state(spark, data_dir, tmp_path):
    tables = read_tables(
        spark,
        data_dir,
        "submitted_records",
        "review_rows",
        "deliveries",
        "prison_systems",
    )
    publish_browsing_table(*tables, str(tmp_path))
    assert pq.read_table(tmp_path / "records" / "state_folder=north")[
        "state"
    ].to_pylist() == ["north", "north"]


def test_publish_excludes_invalid_records(spark, data_dir, tmp_path):
    main(["publish", data_dir, str(tmp_path)])
    assert read_published_records(tmp_path) == {
        "cleaned_north": [("Rime", "", "", "", ""), ("Salt", "", "", "", "")]
    }


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["merge-corrections", "--load"], "2 records"),
        (["refresh-lists"], "3 records"),
        (["backlog"], "0 batches"),
    ],
)
def test_maintenance_commands_report_their_result(
    spark, data_dir, tmp_path, capsys, command, message
):
    main([*command, data_dir, str(tmp_path / "table")])
    assert message in capsys.readouterr().out


def test_query_command_writes_result_to_output_dir(spark, data_dir, tmp_path):
    main(["query", data_dir, "count_records", "--output-dir", str(tmp_path)])
    assert pq.read_table(tmp_path / "count_records").to_pylist() == [{"n_records": 3}]


def test_watch_command_processes_available_data_and_exits(spark, data_dir, tmp_path):
    stream_dirs = str(tmp_path / "inbox"), str(tmp_path / "job")
    read_tables(spark, data_dir, "submitted_records")[0].write.parquet(stream_dirs[0])
    main(["watch", *stream_dirs, "--job", "intake"])
    assert dict(
        collect_rows(DailyIntake(spark, *stream_dirs).counts(), "state", "n_records")
    ) == {"north": 2, "south": 1}
