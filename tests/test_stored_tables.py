"""Tests for persistent tables: replays, arrival order and interruptions must not affect results."""

import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfwatch.jobs.backlog import Backlog
from shelfwatch.jobs.corrections import RecordStore
from shelfwatch.jobs.current_lists import CurrentLists
from shelfwatch.operators import skew
from shelfwatch.operators.outline import outline_candidates
from shelfwatch.plans.cleaning import resume_outline_cleaning
from shelfwatch.plans.outlines import SELECT_ENTRIES_SQL
from shelfwatch.plans.records import MERGE_RECORD_CORRECTIONS_SQL
from shelfwatch.plans.sql_fragments import to_utc
from shelfwatch.sources import stored_table
from shelfwatch.sources.folders import HadoopFolder
from shelfwatch.sources.stored_table import AppendTable, DocumentTable, KeyedTable
from shelfwatch.sources.tables import read_table
from tests.support import (
    collect_multiset,
    get_executed_plan,
    make_df,
    collect_rows,
    run_sql,
    scanned_columns,
    read_table_rows,
)


def stop(*_):
    raise InterruptedError


def month_timestamp(month):
    return datetime(2024, month, 1, tzinfo=UTC)


def test_labeled_upserts_are_idempotent_across_snapshots(spark, tmp_path):
    def sum_by_key(counts):
        return counts.groupBy("key").agg(F.sum("n").alias("n"))

    schema = "key string, n bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], sum_by_key, updates_per_snapshot=2
    )
    assert collect_rows(table.read()) == []
    for batch_id in "abcbda":
        table.upsert(
            make_df(spark, [("all", 1), ("all", 1), (batch_id, 1)], schema),
            label=f"batch-{batch_id}",
        )
    assert sorted(collect_rows(table.read())) == [
        ("a", 1),
        ("all", 8),
        ("b", 1),
        ("c", 1),
        ("d", 1),
    ]
    assert len(table.unused_folders()) == 3


def test_merge_handles_out_of_order_and_duplicate_corrections(spark, odd_dir, tmp_path):
    corrections = read_table_rows(odd_dir, "record_corrections")
    random.Random(1).shuffle(corrections)
    store = RecordStore(spark, str(tmp_path))
    store.merge(make_df(spark, corrections[:40], "record_corrections"))
    store.load(read_table(spark, odd_dir, "submitted_records"))
    for batch in (corrections[40:], corrections[20:60]):
        store.merge(make_df(spark, batch, "record_corrections"))
    assert collect_multiset(store.records()) == Counter(
        run_sql(MERGE_RECORD_CORRECTIONS_SQL, odd_dir)[1]
    )
    invalid_ids = {
        (c["correction_id"],)
        for c in corrections
        if c["change_kind"] not in ("upsert", "delete")
    }
    assert collect_multiset(store.set_aside(), "correction_id") == Counter(invalid_ids)


def test_interrupted_merge_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    store = RecordStore(spark, str(tmp_path))
    store.load(make_df(spark, [{"record_id": 1, "title": "Old"}], "submitted_records"))
    correction = {
        "correction_id": 1,
        "record_id": 1,
        "change_kind": "upsert",
        "title": "New",
    }
    corrections = make_df(spark, [correction], "record_corrections")
    original_touch = HadoopFolder.touch
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            HadoopFolder,
            "touch",
            lambda folder, name: (
                stop()
                if folder.path.endswith("records")
                else original_touch(folder, name)
            ),
        )
        store.merge(corrections)
    assert collect_rows(store.records(), "title") == [("Old",)]
    store.merge(corrections)
    assert collect_rows(store.records(), "title", "outcome") == [("New", "updated")]


def test_list_is_replaced_only_by_newer_edition(spark, tmp_path):
    editions = {
        1: (10, month_timestamp(1)),
        2: (10, month_timestamp(2)),
        3: (10, month_timestamp(3)),
        4: (20, month_timestamp(1)),
        5: (20, month_timestamp(9)),
    }
    delivery_rows = [
        (doc_id, list_id, "north", "", received_at)
        for doc_id, (list_id, received_at) in editions.items()
    ]

    def load_editions(*doc_ids):
        current_lists = CurrentLists(spark, str(tmp_path))
        records = [(10 * doc_id + n, doc_id) for doc_id in doc_ids for n in (1, 2)]
        current_lists.load(
            make_df(spark, records, "submitted_records"),
            make_df(spark, delivery_rows, "deliveries"),
        )
        return sorted(
            record_id
            for (record_id,) in collect_rows(current_lists.records(), "record_id")
        )

    assert load_editions(2, 4, 10) == [21, 22, 41, 42, 101, 102]
    assert load_editions(1, 4, 10) == [21, 22, 41, 42, 101, 102]
    assert load_editions(3) == [31, 32, 41, 42, 101, 102]


def test_restart_skips_committed_batches_and_overwrites_partial_batch(
    spark, tmp_path, monkeypatch
):
    deliveries = make_df(
        spark,
        [
            (1, None, "north", "", month_timestamp(1)),
            (2, None, "south", "", month_timestamp(2)),
        ],
        "deliveries",
    )

    def run_backlog(title, **options):
        pages = [
            (1, 1, f"• {title}"),
            (2, 1, f"• {title}\n• X"),
            (2, 2, None),
            (3, 1, "prose"),
        ]
        return Backlog(spark, str(tmp_path)).run(
            make_df(spark, pages, "list_pages"), deliveries, **options
        )

    assert run_backlog("First", max_steps=1) == ["2024-01"]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopFolder, "touch", stop)
        run_backlog("Second")
    backlog = Backlog(spark, str(tmp_path))
    assert (tmp_path / "records" / "batch=2024-02").exists()
    assert collect_rows(backlog.records(), "title") == [("First",)]

    assert run_backlog("Third") == ["2024-02", "unknown"]
    assert run_backlog("Fourth") == []
    assert sorted(collect_rows(backlog.records(), "state", "title")) == [
        ("north", "First"),
        ("south", "Third"),
    ]
    assert sorted(collect_rows(backlog.ledger())) == [
        ("2024-01", 1, 1, 1, 1),
        ("2024-02", 1, 2, 2, 1),
        ("unknown", 1, 1, 0, 0),
    ]


def test_resumed_backlog_ledger_counts_exactly_once(spark, small_dir):
    monthly_counts_sql = f"""
        SELECT coalesce(strftime({to_utc("received_at")}, '%Y-%m'), 'unknown'), count(*), sum(n_pages), sum(n_entries)
        FROM (SELECT doc_id, count(DISTINCT page_no) AS n_pages, count(DISTINCT line_no) AS n_entries
              FROM list_pages LEFT JOIN ({SELECT_ENTRIES_SQL}) USING (doc_id) GROUP BY doc_id)
        LEFT JOIN deliveries USING (doc_id) GROUP BY 1"""
    assert collect_multiset(
        resume_outline_cleaning(spark, small_dir).drop("n_written")
    ) == Counter(run_sql(monthly_counts_sql, small_dir)[1])


def test_batch_with_new_pages_is_reprocessed(spark, tmp_path):
    deliveries = make_df(
        spark,
        [
            (1, None, "north", "", month_timestamp(1)),
            (2, None, "south", "", month_timestamp(2)),
        ],
        "deliveries",
    )
    initial_rows = [(1, 1, "• Salt"), (2, 1, "• Rime"), (3, 1, "• Ember")]
    all_pages = make_df(
        spark, [*initial_rows, (1, 2, "Series"), (4, 1, "• Late")], "list_pages"
    )
    resumed = Backlog(spark, f"{tmp_path}/resumed")
    baseline = Backlog(spark, f"{tmp_path}/unbroken")
    resumed.run(
        make_df(spark, initial_rows, "list_pages"), deliveries, batches_per_step=3
    )
    assert resumed.run(all_pages, deliveries, batches_per_step=3) == [
        "2024-01",
        "unknown",
    ]
    baseline.run(all_pages, deliveries, batches_per_step=3)
    assert collect_multiset(resumed.ledger()) == collect_multiset(
        baseline.ledger()
    ) and collect_multiset(resumed.records()) == collect_multiset(baseline.records())


def test_large_step_uses_single_shuffle_of_only_its_own_pages(
    spark, tmp_path, monkeypatch
):
    pages = make_df(
        spark, [(doc_id, 1, "• Salt") for doc_id in range(20)], "list_pages"
    )
    deliveries = make_df(
        spark,
        [(n, None, "north", "", month_timestamp(1 + n % 2)) for n in range(20)],
        "deliveries",
    )
    calls = []
    write_plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_outline_candidates(pages, *args, **kwargs):
        calls.append((pages, outline_candidates(pages, *args, **kwargs)))
        return calls[-1][1]

    monkeypatch.setattr(
        "shelfwatch.jobs.backlog.outline_candidates", spy_outline_candidates
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: write_plans.append(get_executed_plan(writer._df))
        or original_parquet(writer, path),
    )
    assert Backlog(spark, str(tmp_path)).run(pages, deliveries, max_steps=1) == [
        "2024-01"
    ]
    ((step_pages, entries),) = calls
    assert sorted(collect_rows(step_pages, "doc_id")) == [
        (doc_id,) for doc_id in range(0, 20, 2)
    ]
    assert write_plans and not any("REBALANCE" in plan for plan in write_plans)
    plan = get_executed_plan(entries)
    assert (
        "_key_hash" not in plan
        and len(re.findall("- Exchange .*REPARTITION_BY_COL", plan)) == 1
    )


@pytest.mark.parametrize("n_later_pages", [1, 30])
def test_hash_collision_does_not_store_pages_from_other_months(
    spark, tmp_path, monkeypatch, n_later_pages
):
    monkeypatch.setattr(skew, "KEY_SLOTS", 1, raising=False)
    step_pages = [(1, 1, "• Salt")] * 2 + [
        (1, 70, "Road\n• X"),
        (1, None, "• Lost"),
        (2, 1, None),
        (3, 1, "• Rime"),
    ]
    later_pages = [
        (None, 1, "• Lost"),
        (5, 1, "• Unlogged"),
        *((4, 40 * n, "• Later") for n in range(n_later_pages)),
    ]
    delivery_rows = [
        (doc_id, None, "north", "", month_timestamp(1 + doc_id // 4))
        for doc_id in (1, 2, 3, 3, 4)
    ]
    backlog = Backlog(spark, str(tmp_path))
    backlog.run(
        make_df(spark, step_pages + later_pages, "list_pages"),
        make_df(spark, delivery_rows, "deliveries"),
        max_steps=1,
    )
    stored_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/records"), "doc_id", "title"
    )
    assert sorted(stored_rows) == [(1, "Salt Road"), (3, "Rime"), (3, "Rime")]
    assert collect_rows(backlog.ledger()) == [("2024-01", 4, 5, 4, 3)]


def test_lookup_of_existing_and_new_documents_prunes_other_buckets(spark, tmp_path):
    table = DocumentTable(spark, str(tmp_path), "doc_id bigint")
    table.add(spark.range(1000).toDF("doc_id"))
    matched_df = table.read_around(make_df(spark, [(0,), (5000,)], "doc_id bigint"))
    assert len(table.read().inputFiles()) == 16 and len(matched_df.inputFiles()) == 2
    assert collect_rows(matched_df) == [(0,)]


def test_sparse_document_lookup_pushes_down_id_filters(spark, tmp_path):
    table = DocumentTable(
        spark,
        str(tmp_path),
        "doc_id bigint, page_no int",
        n_buckets=1,
        positions=["page_no"],
    )
    table.add(
        spark.range(-200_000, 200_000).selectExpr(
            "id div 4 AS doc_id", "int(pmod(id, 4)) AS page_no"
        )
    )
    lookup_keys = [(doc_id, 1) for doc_id in range(-49_000, 50_000, 9_000)]
    batch = make_df(
        spark, [*lookup_keys, (None, 1), (7, None)], "doc_id bigint, page_no int"
    )
    matched_df = table.read_around(batch)
    assert sorted(map(tuple, matched_df.collect())) == lookup_keys
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().last()
    assert scan.metrics().apply("numOutputRows").value() < 20_000
    assert set(lookup_keys) < set(collect_rows(table.read_around(batch, max_spans=10)))


def test_small_appends_are_compacted(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    for batch_id in [*range(10), 3]:
        table.add(spark.range(batch_id, batch_id + 1, 1, 1), f"batch{batch_id}")
    assert sorted(collect_rows(table.read())) == [(batch_id,) for batch_id in range(10)]
    assert len(table.unused_folders()) == 8


def test_append_lists_only_latest_commit_markers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "COMMITS_PER_FOLDER", 2)
    table = AppendTable(spark, str(tmp_path), "id bigint")
    listed_markers = []
    original_names = HadoopFolder.names
    for batch_id in range(5):
        table.add(spark.range(batch_id, batch_id + 1, 1, 1), f"batch{batch_id}")
    with monkeypatch.context() as patch:
        patch.setattr(
            HadoopFolder,
            "names",
            lambda folder, subdir: listed_markers.extend(original_names(folder, subdir))
            or original_names(folder, subdir),
        )
        for batch_id in (0, 5):
            table.add(spark.range(batch_id, batch_id + 1, 1, 1), f"batch{batch_id}")
    assert {name.rpartition("-")[2] for name in listed_markers} == {"batch4", "batch5"}
    reopened = AppendTable(spark, str(tmp_path), "id bigint")
    assert sorted(collect_rows(reopened.read())) == [
        (batch_id,) for batch_id in range(6)
    ]
    assert not reopened.unused_folders()


def test_append_succeeds_when_commit_folder_exceeds_marker_limit(
    spark, tmp_path, monkeypatch
):
    for commits_per_folder, batch_ids in ((64, (0, 1, 2)), (2, (3, 1, 4))):
        monkeypatch.setattr(stored_table, "COMMITS_PER_FOLDER", commits_per_folder)
        table = AppendTable(spark, str(tmp_path), "id bigint")
        for batch_id in batch_ids:
            table.add(spark.range(batch_id, batch_id + 1, 1, 1), f"batch{batch_id}")
    assert sorted(collect_rows(table.read())) == [(batch_id,) for batch_id in range(5)]


def test_reading_corrected_records_scans_snapshot_titles_once(spark, tmp_path):
    store = RecordStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            [{"record_id": n, "title": "Old"} for n in (1, 2)],
            "submitted_records",
        )
    )
    upserts = [
        {"correction_id": n, "record_id": n, "change_kind": "upsert", "title": "New"}
        for n in (2, 3)
    ]
    store.merge(make_df(spark, upserts, "record_corrections"))
    assert (
        sum("title" in scan for scan in scanned_columns(store.records(), "-snapshot-"))
        == 1
    )
    assert collect_multiset(store.records(), "title", "outcome") == Counter(
        [("Old", "unchanged"), ("New", "updated"), ("New", "inserted")]
    )
