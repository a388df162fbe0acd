"""Tests for splitting large XML lists and workbooks across tasks. All files, valid and corrupted, are synthetic."""

import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwatch.sources.tabular import scan_tabular
from shelfwatch.sources.tasks import markup, markup_ranges
from tests.odd_tables import BOM
from tests.support import collect_multiset, get_executed_plan, collect_rows, write_files

NAMESPACE = markup.SPREADSHEET.strip("{}")
NEXT_SHEET = "</Table></Worksheet><Worksheet><Table>"
RECORD_FRAGMENTS = [
    *[
        "<record><t>é🕯 &amp; &e;</t><a/></record>",
        '<record\n id="1"><t>Salt</t></record>\r\n',
        "<record/>",
    ]
    * 8,
    "<!-- <record><t>struck out</t></record> -->",
    "<record><t><![CDATA[</t></record><record><t>]]></t></record>",
    "<note><record><t>nested</t></record></note>",
    "<x:record><x:t>prefixed</x:t></x:record>",
    "<record><t>a --> b</t></record>",
    "<?skip <record/> ?>",
    "<records/>",
    "&row;",
]


def make_sheet_row(text, index=None):
    return f"<Row{f' ss:Index="{index}"' if index else ''}><Cell><Data>{text}</Data></Cell></Row>"


def make_workbook(body):
    root = f'<Workbook xmlns="{NAMESPACE}" xmlns:ss="{NAMESPACE}">'
    return f"{root}<Styles/><Worksheet><Table>{body}</Table></Worksheet></Workbook>"


def random_list(rng):
    doctype = '<!DOCTYPE r [<!ENTITY e "Road"><!ENTITY row "<record><t>entity</t></record>">]>'
    body = "".join(rng.choices(RECORD_FRAGMENTS, k=rng.randrange(16)))
    return f'{rng.choice(["", BOM])}<?xml version="1.0"?>{doctype}<r xmlns:x="urn:x">{body}</r><!-- <record/> -->'


def random_workbook(rng):
    edge_cases = [NEXT_SHEET] * 3 + [
        "</Table><Table>",
        '</Table><Table xmlns="urn:x">',
        "<!-- <Row/> -->",
        "<Row/>",
    ]
    edge_cases += [
        make_sheet_row("early", 2),
        make_sheet_row("early", 7),
        make_sheet_row("last", markup.LAST_POSITION),
    ]
    edge_cases += [
        make_sheet_row("unnumbered", "x"),
        '<Row><Cell/><Cell ss:Index="1"/></Row>',
    ]
    body = [
        make_sheet_row(f"é{n}", rng.choice([None, None, None, 4 * n + 1]))
        for n in range(rng.randrange(16))
    ]
    for _ in range(rng.randrange(3)):
        body.insert(rng.randint(0, len(body)), rng.choice(edge_cases))
    return make_workbook("".join(body))


def corrupt_bytes(rng, content):
    offset = rng.randrange(1, len(content))
    return rng.choice(
        [
            content[:offset],
            content[:offset] + b"\xe9" + content[offset:],
            content[:offset] + content[offset + 1 :],
        ]
    )


def is_splittable(dialect, content, range_bytes):
    stream, size = io.BytesIO(content), len(content)
    byte_ranges = (
        (start, min(start + range_bytes, size)) for start in range(0, size, range_bytes)
    )
    return all(
        next(markup_ranges.survey(dialect, stream, start, end, size))
        for start, end in byte_ranges
    )


@pytest.mark.parametrize(
    "ending, dialect, make",
    [
        ("xml", markup.RECORD_LIST, random_list),
        ("xls", markup.WORKBOOK, random_workbook),
    ],
)
def test_range_reads_match_whole_file_rows_and_errors(
    spark, tmp_path, ending, dialect, make
):
    rng = random.Random(ending)
    contents = [make(rng).encode() for _ in range(500)]
    contents += [corrupt_bytes(rng, content) for content in contents[:150]]
    raw_dir = write_files(
        tmp_path, {f"north/{n}.{ending}": content for n, content in enumerate(contents)}
    )
    expected = collect_multiset(scan_tabular(spark, raw_dir, ending))
    assert {row[-2] for row in expected} == {None, "malformed", "bad_encoding"}
    for range_bytes in (23, 170):
        assert (
            200
            < sum(is_splittable(dialect, content, range_bytes) for content in contents)
            < 500
        )
        assert (
            collect_multiset(
                scan_tabular(spark, raw_dir, ending, range_bytes=range_bytes)
            )
            == expected
        )


def test_large_list_and_workbook_are_split_across_tasks_without_shuffling_rows(
    spark, tmp_path
):
    row_numbers = [n for n in range(1, 6000) if n % 1000]
    records = "".join(
        f"<record><t>{n}</t></record><!-- <record/> -->"
        for n in range(1, len(row_numbers) + 1)
    )
    sheet = make_sheet_row("t") + "".join(
        make_sheet_row(n, n + 1 if n % 1000 == 1 else None) for n in row_numbers
    )
    raw_dir = write_files(
        tmp_path,
        {
            "a.xml": f"<r>{records}</r>",
            "a.xls": make_workbook(sheet + NEXT_SHEET + sheet),
        },
    )
    for extension in ("xml", "xls"):
        scanned_df = scan_tabular(
            spark, raw_dir, extension, range_bytes=2001
        ).withColumn("task", F.spark_partition_id())
        rows = collect_rows(scanned_df, "row_no", "headers", "cells", "task")
        assert len({row[0] for row in rows}) == len(rows) == len(row_numbers)
        assert all(
            (headers, cells) == (("t",), (str(row_no),))
            for row_no, headers, cells, _ in rows
        )
        assert max(Counter(row[-1] for row in rows).values()) < len(rows) / 2
        assert "hashpartitioning(doc_id" not in get_executed_plan(scanned_df)


def test_namespace_prefix_does_not_leak_between_worksheets(spark, tmp_path):
    content = make_workbook(
        make_sheet_row("a") * 9
        + NEXT_SHEET
        + make_sheet_row("b") * 9
        + "<Row><x:Cell/></Row>"
    )
    raw_dir = write_files(
        tmp_path,
        {"a.xls": content.replace("<Worksheet>", '<Worksheet xmlns:x="urn:x">', 1)},
    )
    assert collect_rows(
        scan_tabular(spark, raw_dir, "xls", range_bytes=100), "problem"
    ) == [("malformed",)]


def test_file_with_large_gap_between_rows_is_not_splittable():
    padding = b"<note/>" * (markup_ranges.REACH_BYTES // 2)
    assert not is_splittable(
        markup.RECORD_LIST, b"<r><record/><record/>%s<record/></r>" % padding, 1 << 18
    )


def test_file_removed_after_split_planning_fails_job(spark, tmp_path):
    scanned_df = scan_tabular(
        spark,
        write_files(tmp_path, {"a.xml": f"<r>{'<record/>' * 50}</r>"}),
        "xml",
        range_bytes=100,
    )
    (tmp_path / "a.xml").rename(tmp_path / "b.xml")
    with pytest.raises(Exception, match="a.xml changed while it was read"):
        scanned_df.collect()
