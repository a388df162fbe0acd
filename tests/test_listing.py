"""Tests for listing a raw directory once and reading large files in byte ranges. All files are synthetic."""

import os
import random
import re
import tracemalloc
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.jobs import cleaning
from shelfwatch.sources.documents import decoded_pages, scan_documents, text_pages
from shelfwatch.sources.listing import list_files, span
from shelfwatch.sources.raw_files import quarantined
from shelfwatch.sources.tabular import scan_tabular
from shelfwatch.sources.tasks import ranges, storage
from shelfwatch.streaming.outlines import DocumentInbox
from tests.odd_tables import BOM
from tests.support import (
    collect_multiset,
    get_executed_plan,
    make_df,
    read_published_records,
    collect_rows,
    write_files,
)

EDGE_CASE_FILE_NAMES = [
    "list 10:30",
    "a%20b",
    "[1]{2}*?",
    "new\nline",
    "back\\slash",
    "é #1",
    os.fsdecode(b"caf\xe9"),
]


def test_cleaning_jobs_handle_special_characters_in_file_names(spark, tmp_path):
    texts = {
        f"north/12:00/{name}": f"t\n• Salt {n}"
        for n, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    files = {
        name + extension: text
        for name, text in texts.items()
        for extension in (".txt", ".csv")
    }
    raw_dir = write_files(tmp_path / "raw", files)
    mappings_df = make_df(spark, [("north", "t", "title")], "column_mappings")
    result = cleaning.clean_documents(spark, raw_dir, str(tmp_path / "lists"))
    titles = sorted(
        record[0]
        for record in read_published_records(tmp_path / "lists")["cleaned_north"]
    )
    assert (
        titles == [f"Salt {n}" for n in range(len(EDGE_CASE_FILE_NAMES))]
        and result.quarantine.isEmpty()
    )
    result = cleaning.clean_table_files(
        spark, raw_dir, str(tmp_path / "tables"), "csv", mappings_df
    )
    assert result.n_written == len(titles)


def test_stream_handles_special_characters_in_file_names(spark, tmp_path):
    inbox_dir = write_files(
        tmp_path / "inbox",
        {"north/list 10:30.txt": "• Salt", "north/a%20b é.txt": "• Rime"},
    )
    job = DocumentInbox(spark, inbox_dir, str(tmp_path / "out"))
    job.catch_up()
    assert sorted(collect_rows(job.records(), "state", "title")) == [
        ("north", "Rime"),
        ("north", "Salt"),
    ]


@pytest.mark.parametrize(
    "read",
    [text_pages, partial(decoded_pages, decoder=lambda content: [content.decode()])],
)
def test_quarantines_unreadable_files_and_skips_files_added_after_listing(
    spark, tmp_path, read
):
    raw_dir = write_files(
        tmp_path,
        {
            "north/a.txt": "Salt",
            "north/gone.txt": "Rime",
            "north/large.txt": "Road\n" * 9,
        },
    )
    os.symlink("nowhere", tmp_path / "north/link.txt")
    os.mkfifo(tmp_path / "north/pipe.txt")
    listing = list_files(spark, raw_dir, "txt", range_bytes=8)
    for name in ("gone.txt", "large.txt"):
        (tmp_path / "north" / name).rename(tmp_path / "north" / f"late {name}")
    scanned_df = read(listing)
    errors = {
        name: (problem, detail)
        for _, _, name, _, problem, _, detail in collect_rows(quarantined(scanned_df))
    }
    assert (
        errors.keys() == {"gone.txt", "large.txt", "link.txt", "pipe.txt"}
        and scanned_df.count() == 5
    )
    assert all(
        problem == "unreadable" and detail for problem, detail in errors.values()
    )


def test_missing_storage_fails_job_instead_of_quarantining(spark, tmp_path):
    listing = list_files(spark, write_files(tmp_path / "raw", {"north/a.txt": "Salt"}))
    (tmp_path / "raw").rename(tmp_path / "unmounted")
    with pytest.raises(Exception, match="FileNotFoundError"):
        listing.read().collect()
    with pytest.raises(Exception, match="FileNotFoundError"):
        list_files(spark, str(tmp_path / "raw"))


def test_partial_read_of_large_file_raises(spark, tmp_path):
    listing = list_files(
        spark, write_files(tmp_path, {"north/a.txt": "Salt Road"}), range_bytes=4
    )
    past_eof_df = listing.read(
        lambda large_listing: large_listing.files.withColumn(
            "spans", F.array(span(4, F.col("size") + 1))
        )
    )
    with pytest.raises(Exception, match="a.txt changed while it was read"):
        past_eof_df.collect()


def test_unsplittable_xml_is_repartitioned_and_decoder_accepts_any_extension(
    spark, tmp_path
):
    nested_record = "<record><record>Salt</record></record>"
    files = {
        "a.xml": f"<r>{nested_record * 50}</r>",
        "b.xml": b"<r>\xe9</r>",
        "c.rtf": b"caf\xe9",
    }
    raw_dir = write_files(tmp_path, files)
    scanned_df = scan_tabular(spark, raw_dir, "csv", "xml", "xls", range_bytes=100)
    assert collect_multiset(scanned_df, "problem") == {
        (None,): 50,
        ("bad_encoding",): 1,
    }
    assert re.search(
        r"hashpartitioning\(doc_id#\d+L, row_no#", get_executed_plan(scanned_df)
    )
    assert collect_rows(
        scan_documents(
            spark, raw_dir, "rtf", lambda content: [content.decode("latin")]
        ),
        "text",
    ) == [("café",)]


def test_nested_directories_are_listed_only_before_reading(spark, tmp_path):
    paths = [
        "0.txt",
        "north/1.txt",
        "north/a/2.txt",
        "north/a/b/c/4.txt",
        "south/a/b/3.txt",
    ]
    scanned_df = scan_documents(spark, write_files(tmp_path, dict(zip(paths, paths))))
    plan = get_executed_plan(scanned_df)
    assert sorted(text for (text,) in collect_rows(scanned_df, "text")) == paths
    assert "FileScan" not in plan and plan.count("MapInArrow") == 1
    assert (
        scanned_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() > 1 << 40
    )


@pytest.mark.parametrize("range_bytes", [1, 7, 50])
def test_csv_range_reads_match_whole_file_rows_and_errors(spark, tmp_path, range_bytes):
    rng = random.Random(range_bytes)
    fragments = [
        "a",
        "é🕯",
        ",",
        ",",
        '"',
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\n",
        "\n",
        "\r\n",
        "\r",
        BOM,
        "x" * 20,
    ]
    files = {
        f"north/{n}.csv": "".join(rng.choices(fragments, k=n % 90)).encode()
        for n in range(400)
    }
    files["north/latin.csv"] = b"a,b\n" * 40 + b"caf\xe9,b\n" + b"a,b\n" * 40
    files["north/never closed.csv"] = b'a,b\n1,2\n"3,4\n' + b'5,""\n' * 40
    raw_dir = write_files(tmp_path, files)
    expected = collect_multiset(scan_tabular(spark, raw_dir, "csv"))
    assert {row[-2] for row in expected} == {
        None,
        "wrong_width",
        "bad_encoding",
        "empty",
    }
    assert (
        collect_multiset(scan_tabular(spark, raw_dir, "csv", range_bytes=range_bytes))
        == expected
    )


@pytest.mark.parametrize("range_bytes", [1, 9])
def test_text_range_reads_match_whole_file_pages_and_lines(
    spark, tmp_path, range_bytes
):
    rng = random.Random(range_bytes)
    fragments = ["a", "é🕯", "\n", "\n", "\r\n", "\f", BOM, "x" * 20]
    texts = {
        f"{n}.txt": "".join(rng.choices(fragments, k=1 + n % 40)) for n in range(200)
    }
    raw_dir = write_files(tmp_path, {**texts, "latin.txt": b"a\n\f" * 20 + b"\xe9"})
    assert collect_multiset(
        scan_documents(spark, raw_dir, range_bytes=range_bytes)
    ) == collect_multiset(scan_documents(spark, raw_dir))

    chunks_df = scan_documents(spark, raw_dir, max_lines=2, range_bytes=range_bytes)
    chunks = sorted(collect_rows(chunks_df, "file_name", "page_no", "text", "n_pages"))
    assert [chunk for chunk in chunks if chunk[0] == "latin.txt"] == [
        ("latin.txt", None, None, 0)
    ]
    for name, text in texts.items():
        _, page_numbers, chunk_texts, n_pages = zip(
            *(chunk for chunk in chunks if chunk[0] == name)
        )
        assert "\n".join(chunk_texts) == text.removeprefix(BOM).replace("\f", "\n")
        assert page_numbers == tuple(range(1, len(chunk_texts) + 1)) and set(
            n_pages
        ) == {text.count("\f") + 1}


def test_large_csv_read_uses_bounded_memory_and_does_not_shuffle_content(
    spark, tmp_path
):
    record = f'"Salt,\n""Road""",{"x" * 400}\n'
    range_bytes = 1 << 17
    raw_dir = write_files(
        tmp_path,
        {"north/a.csv": "a,b\n" + record * 30_000 + "ragged\n" + record * 30_000},
    )
    size = os.path.getsize(f"{raw_dir}/north/a.csv")
    byte_ranges = [
        {"start": offset, "end": min(offset + range_bytes, size), "size": size}
        for offset in range(0, size, range_bytes)
    ]
    batch = pa.record_batch(
        {
            "row": range(len(byte_ranges)),
            "location": [b"north/a.csv"] * len(byte_ranges),
            "arguments": byte_ranges,
        }
    )
    tracemalloc.start()
    list(
        storage.visit_files(
            f"file:{raw_dir}",
            ranges.survey_csv,
            pa.struct({"closes": pa.bool_()}),
            [batch],
        )
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < size / 20

    scanned_df = scan_tabular(spark, raw_dir, "csv", range_bytes=range_bytes)
    assert collect_rows(quarantined(scanned_df), "row_no", "detail") == [
        (30_001, "ragged")
    ]
    assert collect_rows(
        scanned_df.agg(F.count_distinct("row_no"), F.max("row_no"), F.count("*"))
    ) == [(60_001,) * 3]
    plan = spark._jvm.PythonSQLUtils.explainString(
        scanned_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not re.search(
        r"\b(content|text|record|cells)#", " ".join(shuffle_inputs)
    )
