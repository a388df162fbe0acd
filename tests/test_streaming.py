"""Tests for streaming jobs: late data, duplicates and failure recovery. All inputs are synthetic."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.analysis.outlines import entries_per_state
from shelfwatch.schemas import TABLE_SCHEMAS
from shelfwatch.streaming.outlines import DocumentInbox, PageInbox
from shelfwatch.streaming.reviews import CurrentRulings, ReviewCleaner
from shelfwatch.streaming.submissions import DailyIntake, FlagAlerts
from tests.support import make_df, make_pdf, collect_rows, scanned_columns, write_files


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "job")


def write_to_inbox(job, table, new_rows):
    make_df(job.spark, new_rows, table).write.mode("append").parquet(job.inbox)


def catch_up_with_restart(job):
    """Fail after the batch is stored but before Spark commits it, then restart to replay the batch."""
    original_store = job.store

    def store_then_fail(batch, label):
        original_store(batch, label)
        raise InterruptedError("stopped")

    job.store = store_then_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up()
    job.store = original_store
    job.catch_up()


def day_timestamp(day):
    return datetime(2024, 1, day, 23, tzinfo=UTC)


def make_submission(record_id, title, day, state="north"):
    return {
        "record_id": record_id,
        "state": state,
        "title": title,
        "submitted_at": day_timestamp(day),
    }


def test_each_document_is_cleaned_exactly_once(spark, folders):
    job = DocumentInbox(spark, *folders)
    write_files(
        job.inbox,
        {
            "north/a.txt": "2020\n• Salt\fRoad\n• X",
            "north/bad.txt": b"\xff",
            "north/a.csv": "• No",
        },
    )
    catch_up_with_restart(job)
    for new_files in (
        {"south/a [1].TXT": "• Vogue", "south/empty.txt": ""},
        {"south/only.txt": ""},
    ):
        write_files(job.inbox, new_files)
        job.catch_up()
    assert sorted(collect_rows(job.records(), "title", "written")) == [
        ("Salt Road", True),
        ("Vogue", True),
        ("X", False),
    ]
    expected_counts = [
        ("north", "2020", "book", 2, 1),
        ("south", "unknown", "periodical", 1, 1),
    ]
    assert sorted(collect_rows(entries_per_state(job.records()))) == expected_counts
    expected_problems = [
        ("bad.txt", "bad_encoding"),
        ("empty.txt", "empty"),
        ("only.txt", "empty"),
    ]
    assert (
        sorted(collect_rows(job.quarantine(), "file_name", "problem"))
        == expected_problems
    )


def test_late_page_updates_or_removes_entries(spark, folders):
    job = PageInbox(spark, *folders)
    write_to_inbox(
        job, "list_pages", [(1, 2, "• Salt"), (2, 1, "• Ember"), (3, 1, "• Untouched")]
    )
    job.catch_up()
    columns = ("doc_id", "line_no", "text", "ban_year")
    assert min(collect_rows(job.entries(), *columns)) == (1, 1, "Salt", None)
    write_to_inbox(
        job,
        "list_pages",
        [(1, 1, "2020"), (1, 2, "• Salt"), (1, 3, "Road"), (2, 2, "Series")],
    )
    catch_up_with_restart(job)
    assert sorted(collect_rows(job.entries(), *columns)) == [
        (1, 2, "Salt Road", "2020"),
        (3, 1, "Untouched", None),
    ]


def test_late_page_rewrites_only_affected_section(spark, folders):
    job = PageInbox(spark, *folders, pages_per_section=10)
    write_to_inbox(
        job,
        "list_pages",
        [(1, page_no, f"• Title {page_no}") for page_no in range(300) if page_no != 25],
    )
    job.catch_up()
    write_to_inbox(
        job,
        "list_pages",
        [(1, 25, "2021"), (1, None, "• No Page"), (None, 1, "• No Document")],
    )
    job.catch_up()
    (batch_dir,) = Path(job.path, "sections").glob("*-batch1")
    assert set(collect_rows(spark.read.parquet(str(batch_dir)), "section")) == {(2,)}
    expected = [
        (n + 1, f"Title {n}", "2021" if n > 25 else None) for n in range(300) if n != 25
    ]
    assert (
        sorted(collect_rows(job.entries(), "line_no", "text", "ban_year")) == expected
    )


def test_batch_is_read_twice_regardless_of_bucket_count(spark, folders):
    job = PageInbox(spark, *folders)
    n_rows_read = spark.sparkContext.accumulator(0)
    pages_rdd = spark.sparkContext.parallelize(
        [(doc_id, 1, "• Salt") for doc_id in range(40)], 1
    )
    job.store(
        pages_rdd.map(lambda page: n_rows_read.add(1) or page).toDF(
            TABLE_SCHEMAS["list_pages"]
        ),
        "batch0",
    )
    assert n_rows_read.value == 2 * 40


def test_entries_are_scanned_once_and_stored_separately_from_boundary_lines(
    spark, folders
):
    job = PageInbox(spark, *folders)
    for page_no in (2, 1):
        job.store(
            make_df(spark, [(1, page_no, f"• Salt {page_no}\n• Rime")], "list_pages"),
            f"batch{page_no}",
        )
    entries = job.entries()
    assert len(scanned_columns(entries, "/sections/")) == 1
    assert sorted(collect_rows(entries, "line_no", "text")) == [
        (1, "Salt 1"),
        (2, "Rime"),
        (3, "Salt 2"),
        (4, "Rime"),
    ]
    files = Path(job.path, "sections").rglob("*.parquet")
    assert {
        len(pq.ParquetFile(file).read()["is_inner"].unique()) for file in files
    } == {1}


def test_edge_case_pages_update_sections_stored_in_unsplit_files(
    spark, folders, monkeypatch
):
    job = PageInbox(spark, *folders)
    with monkeypatch.context() as patch:
        patch.setattr(job._sections, "_split_by", None)
        write_to_inbox(
            job,
            "list_pages",
            [(1, 1, "• Ember"), (1, 4, "• Rime"), (2, 1, "• Salt\n• Road"), (3, 1, "")],
        )
        job.catch_up()
    for pages in (
        [(None, 1, "• No Document"), (1, None, "• No Page")],
        [(1, 2, "Series"), (1, 3, None)] * 2,
    ):
        write_to_inbox(job, "list_pages", pages)
        job.catch_up()
    assert sorted(collect_rows(job.entries(), "doc_id", "line_no", "text")) == [
        (1, 4, "Rime"),
        (2, 1, "Salt"),
        (2, 2, "Road"),
    ]


def test_redelivered_review_rows_are_deduplicated(spark, folders):
    job = ReviewCleaner(spark, *folders)
    valid_row = (1, 1, "north", "Salt", None, "3/7/2019")
    invalid_row = (2, 1, "north", "Rime", None, "soon")
    write_to_inbox(job, "review_rows", [valid_row, valid_row, invalid_row])
    catch_up_with_restart(job)
    write_to_inbox(job, "review_rows", [invalid_row, valid_row, (1, 2, *valid_row[2:])])
    job.catch_up()
    assert sorted(
        collect_rows(job.bans(), "doc_id", "row_no", "date", "destination")
    ) == [
        (1, 1, "2019-03-07", "accepted"),
        (1, 2, "2019-03-07", "accepted"),
        (2, 1, "soon", "quarantine"),
    ]


def test_late_arriving_older_ruling_is_ignored(spark, folders):
    job = CurrentRulings(spark, *folders)
    write_to_inbox(
        job,
        "review_rows",
        [
            (
                1,
                1,
                "north",
                "Salt",
                None,
                "2020-01-01",
                None,
                "approved",
                None,
                day_timestamp(1),
            )
        ],
    )
    job.catch_up()
    write_to_inbox(
        job,
        "review_rows",
        [
            (
                2,
                1,
                "north",
                "SALT",
                None,
                "2019-01-01",
                None,
                "denied",
                None,
                day_timestamp(2),
            )
        ],
    )
    catch_up_with_restart(job)
    assert collect_rows(job.rulings()) == [
        ("north", "salt", False, date(2020, 1, 1), 1, 1)
    ]


def test_late_records_are_counted_by_event_date(spark, folders):
    job = DailyIntake(spark, *folders)
    write_to_inbox(
        job,
        "submitted_records",
        [make_submission(1, "Salt", 1), make_submission(2, "Salt", 30)],
    )
    job.catch_up()
    write_to_inbox(job, "submitted_records", [make_submission(3, " ", 1)])
    for file in Path(job.inbox).iterdir():
        os.utime(file, (day_timestamp(1).timestamp(), day_timestamp(1).timestamp()))
    catch_up_with_restart(job)
    counts = collect_rows(job.counts(), "intake_day", "n_records", "n_missing_title")
    assert sorted(counts) == [(date(2024, 1, 1), 2, 1), (date(2024, 1, 30), 1, 0)]


def test_alert_references_earliest_record_regardless_of_arrival_order(spark, folders):
    job = FlagAlerts(
        spark,
        *folders,
        make_df(spark, [(1, "salt", None, None, day_timestamp(5))], "flagged_titles"),
    )
    write_to_inbox(
        job,
        "submitted_records",
        [make_submission(1, "Salt", 9), make_submission(2, "Salt", 4, "south")],
    )
    job.catch_up()
    write_to_inbox(
        job,
        "submitted_records",
        [
            make_submission(4, "Salt", 5),
            make_submission(3, "SALT", 5),
            make_submission(5, "Salt", 4),
        ],
    )
    catch_up_with_restart(job)
    assert collect_rows(job.alerts(), "flag_id", "state", "record_id", "n_records") == [
        (1, "north", 3, 3)
    ]


def test_document_inbox_ingests_pdfs(spark, folders):
    job = DocumentInbox(spark, *folders, ending="pdf")
    write_files(
        job.inbox,
        {
            "north/a.pdf": make_pdf(rb"(\225 Salt) Tj"),
            "north/b.pdf": "junk",
            "north/c.txt": "• No",
        },
    )
    job.catch_up()
    assert collect_rows(job.records(), "title") == [("Salt",)] and collect_rows(
        job.quarantine(), "file_name"
    ) == [("b.pdf",)]
