"""Tests for reading raw directories, using synthetic valid and deliberately malformed files."""

import csv
import io
import random
import tracemalloc
from collections import Counter
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.plans import files as queries
from shelfwatch.sources.documents import scan_documents
from shelfwatch.sources.listing import list_files
from shelfwatch.sources.raw_files import quarantined, filter_readable
from shelfwatch.sources.tabular import scan_tabular, scan_uniform_lists
from shelfwatch.sources.tasks.decoding import outcomes
from shelfwatch.sources.tasks.markup import record_rows
from shelfwatch.sources.tasks.pdf import plain_pdf_pages
from shelfwatch.sources.tasks.storage import ROWS_PER_BATCH, visit_files
from tests.odd_tables import BOM
from tests.support import (
    collect_multiset,
    make_pdf,
    collect_rows,
    read_table_rows,
    write_files,
    write_tables,
)


def make_workbook(*sheets):
    namespace = "urn:schemas-microsoft-com:office:spreadsheet"
    body = "".join(f"<Worksheet><Table>{sheet}</Table></Worksheet>" for sheet in sheets)
    return f'<Workbook xmlns="{namespace}" xmlns:ss="{namespace}">{body}</Workbook>'


def test_lists_completed_files_with_state_and_problem(spark, tmp_path):
    files = {
        "north/doc-7--a.txt": "text",
        "north/2024/a b (1).TXT": "text",
        "new york/empty.csv": "",
        "new york/latin.csv": b"caf\xe9",
        "loose.dat": "?",
        "north/.unfinished.txt": "",
        "north/_2024 list.txt": "text",
        "_south/a=b.txt": "text",
    }
    files_df = list_files(spark, write_files(tmp_path / "raw folder", files)).read()
    assert set(collect_rows(files_df, "state", "file_name", "format", "problem")) == {
        ("north", "doc-7--a.txt", "txt", None),
        ("north", "a b (1).TXT", "txt", None),
        ("new york", "empty.csv", "csv", "empty"),
        ("new york", "latin.csv", "csv", "bad_encoding"),
        ("unknown", "loose.dat", "other", "unsupported"),
        ("north", "_2024 list.txt", "txt", "hidden"),
        ("_south", "a=b.txt", "txt", "hidden"),
    }
    doc_ids = dict(collect_rows(files_df, "file_name", "doc_id"))
    assert doc_ids["doc-7--a.txt"] != 7 and len(set(doc_ids.values())) == 7
    assert doc_ids == dict(
        collect_rows(
            list_files(spark, write_files(tmp_path / "moved", files)).files,
            "file_name",
            "doc_id",
        )
    )


def test_splitting_long_pages_preserves_lines(spark, tmp_path):
    rng = random.Random(9)
    texts = {
        f"{n}.txt": "".join(rng.choices(["a", "\n", "\n", "\r\n", "\f"], k=n))
        for n in range(1, 60)
    }
    raw_dir = write_files(
        tmp_path, {f"north/{name}": text for name, text in texts.items()}
    )
    chunks = sorted(
        collect_rows(
            scan_documents(spark, raw_dir, max_lines=3),
            "file_name",
            "page_no",
            "text",
            "n_pages",
        )
    )
    assert max(text.count("\n") for _, _, text, _ in chunks) == 2
    for name, text in texts.items():
        assert "\n".join(
            chunk[2] for chunk in chunks if chunk[0] == name
        ) == text.replace("\f", "\n")
        assert {chunk[3] for chunk in chunks if chunk[0] == name} == {
            text.count("\f") + 1
        }


def test_uses_custom_decoder_and_quarantines_decode_errors(spark, tmp_path):
    raw_dir = write_files(
        tmp_path,
        {"north/a.pdf": "one|  two", "north/b.pdf": b"\xff", "north/c.pdf": ""},
    )
    scanned_df = scan_documents(
        spark, raw_dir, "pdf", lambda content: content.decode().split("|")
    )
    assert sorted(collect_rows(filter_readable(scanned_df), "page_no", "text")) == [
        (1, "one"),
        (2, "  two"),
    ]
    malformed, empty = sorted(
        collect_rows(quarantined(scanned_df), "file_name", "problem", "detail")
    )
    assert malformed[1] == "malformed" and malformed[2].startswith("UnicodeDecodeError")
    assert empty == ("c.pdf", "empty", None)


def test_plain_pdfs_preserve_page_order_indentation_and_escapes():
    first_page = rb"BT /F1 8 Tf 36 756 Td (2020) Tj T* (  \225 Salt \(1\) (2) a\\b) Tj T* () Tj T* ET"
    second_page = b"BT 1 0 0 1 36 90 Tm [(Sa) -20 (lt)] TJ 1 0 0 1 50 90 Tm <2052> Tj -14 -12 Td (next) Tj (last) ' ET"
    assert plain_pdf_pages(make_pdf(first_page, second_page)) == [
        "2020\n  • Salt (1) (2) a\\b\n\n",
        "Salt R\nnext\nlast",
    ]


def make_pdf_with_font(font, operations):
    return make_pdf(operations).replace(
        b"trailer", b"9 0 obj\n<</Type/Font%s>>\nendobj\ntrailer" % font
    )


REJECTED_PDFS = {
    "junk": b"junk",
    "cut off": make_pdf(b"(a) Tj")[:-20],
    "scan": make_pdf(b"/Im1 Do"),
    "encrypted": make_pdf(b"(a) Tj").replace(b"/Root", b"/Encrypt/Root"),
    "indented by position": make_pdf(
        rb"BT 36 700 Td (\225 A Series) Tj 36 -12 Td (o One) Tj ET"
    ),
    "a whole page indented": make_pdf(
        b"BT 36 700 Td (a) Tj ET", b"BT 72 700 Td (o One) Tj ET"
    ),
    "indented by a transformation": make_pdf(
        b"BT (a) Tj ET q 1 0 0 1 36 0 cm BT 0 -12 Td (o One) Tj ET Q"
    ),
    "words spaced by shifts": make_pdf(b"[(Salt) -280 (Road)] TJ"),
    "words placed one by one": make_pdf(b"(Salt) Tj 30 0 Td (Road) Tj"),
    "another encoding": make_pdf_with_font(
        b"/Encoding /MacRomanEncoding", rb"(\245 Salt) Tj"
    ),
    "no encoding": make_pdf_with_font(b"/BaseFont/Symbol", rb"(\267 Salt) Tj"),
}


@pytest.mark.parametrize("case", REJECTED_PDFS)
def test_rejects_malformed_and_unsupported_pdfs(case):
    with pytest.raises(ValueError):
        plain_pdf_pages(REJECTED_PDFS[case])


def test_reads_all_complete_pdfs_in_source_files(spark, medium_dir):
    pdfs = [
        f
        for f in read_table_rows(medium_dir, "source_files")
        if (f["content"] or b"").endswith(b"%%EOF\n")
    ]
    pages = collect_rows(
        queries.scan_pdf_documents(spark, medium_dir), "doc_id", "page_no", "text"
    )
    assert Counter(page[0] for page in pages) == {
        f["doc_id"]: f["content"].count(b"/Type/Page/") for f in pdfs
    }
    assert any("•" in text for *_, text in pages)
    scanned_df = queries.scan_documents(spark, medium_dir).where(
        "format = 'pdf' and problem is null"
    )
    assert collect_multiset(scanned_df, "doc_id", "page_no", "text") == Counter(pages)


def test_csv_cells_round_trip_from_python_csv_writer(spark, tmp_path):
    rng, files, expected = random.Random(5), {}, []
    fragments = [
        "a",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "é",
        "🕯",
        "x" * 9000,
        '"' * 5001,
    ]
    for n in range(30):
        table = [
            ["".join(rng.choices(fragments, k=rng.randrange(4))) for _ in range(3)]
            for _ in range(8)
        ]
        buffer = io.StringIO()
        line_terminator = rng.choice(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_terminator,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        for record in table:
            buffer.write(line_terminator * rng.choice([0, 0, 2]))
            writer.writerow(record)
        files[f"north/{n}.csv"] = rng.choice(
            ["", BOM]
        ) + buffer.getvalue().removesuffix(rng.choice(["", line_terminator]))
        expected += [
            (f"{n}.csv", i, tuple(table[0]), tuple(record))
            for i, record in enumerate(table)
            if i
        ]
    scanned_df = scan_tabular(spark, write_files(tmp_path, files), "csv")
    assert collect_multiset(
        scanned_df, "file_name", "row_no", "headers", "cells"
    ) == Counter(expected)


def test_large_csv_is_split_across_tasks(spark, tmp_path):
    titles = [f'Salt,\r\n\n"Road" {n}' if n % 3 else f"Rime {n}" for n in range(20_000)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n\n").writerows(
        (title, "x") for title in ["Title", *titles]
    )
    raw_dir = write_files(tmp_path, {"north/large.csv": buffer.getvalue()})
    scanned_df = scan_tabular(spark, raw_dir, "csv", range_bytes=20_000)
    rows = sorted(
        collect_rows(scanned_df, "row_no", "headers", "cells", F.spark_partition_id())
    )
    assert [row[:3] for row in rows] == [
        (n, ("Title", "x"), (title, "x")) for n, title in enumerate(titles, 1)
    ]
    assert len({row[3] for row in rows}) > 2


def test_ragged_csv_records_are_quarantined_with_row_numbers(spark, tmp_path):
    files = {
        "north/a.csv": 'a,b\n1\n\n12" single,2\n1,2,3\n',
        "north/header.csv": "a,b\n",
        "north/blank.csv": "\n\n",
    }
    scanned_df = scan_tabular(spark, write_files(tmp_path, files), "csv")
    assert collect_rows(filter_readable(scanned_df), "row_no", "cells") == [
        (2, ('12" single', "2"))
    ]
    quarantined_rows = collect_rows(
        quarantined(scanned_df), "row_no", "problem", "detail"
    )
    assert sorted(quarantined_rows) == [
        (1, "wrong_width", "1"),
        (3, "wrong_width", "1,2,3"),
    ]


@pytest.mark.parametrize(
    ("ending", "content"),
    [
        ("csv", 'name,day\n"Salt,\n""Road""",2019\n'),
        ("xml", '<r><record><name>Salt,\n"Road"</name><day>2019</day></record></r>'),
    ],
)
def test_reads_uniform_lists_with_explicit_schema(spark, tmp_path, ending, content):
    path = write_files(tmp_path, {f"a.{ending}": content})
    scanned_df = scan_uniform_lists(spark, path, ending, "name string, day string")
    assert collect_rows(scanned_df) == [('Salt,\n"Road"', "2019")]


def test_parses_xml_records_and_quarantines_malformed_files(spark, tmp_path):
    valid_xml = (
        f'{BOM}<?xml version="1.0"?><list><note><record><t>nested</t></record></note><record/>'
        '<record id="1"><t>A &amp; <!-- x -->B<![CDATA[ <C>]]></t><t/></record></list>'
    )
    files = {
        "north/sound.xml": valid_xml,
        "north/cut.xml": valid_xml[:-3],
        "north/outside.xml": '<!DOCTYPE r [<!ENTITY e SYSTEM "sound.xml">]><r><record><t>&e;</t></record></r>',
    }
    scanned_df = scan_tabular(spark, write_files(tmp_path, files), "xml")
    expected = [(1, (), ()), (2, ("t", "t"), ("A & B <C>", ""))]
    assert (
        sorted(collect_rows(filter_readable(scanned_df), "row_no", "headers", "cells"))
        == expected
    )
    expected_problems = {"cut.xml": "malformed", "outside.xml": "malformed"}
    assert (
        dict(collect_rows(quarantined(scanned_df), "file_name", "problem"))
        == expected_problems
    )


def test_workbook_rows_and_cells_keep_their_positions(spark, tmp_path):
    sheet = (
        '<Row><Cell><Data>A</Data></Cell><Cell ss:Index="3"><Data>C</Data></Cell></Row>'
        '<Row ss:Index="4"><Cell ss:Index="2"><Data>b</Data></Cell><Cell><Data ss:Type="Number">7</Data></Cell></Row>'
        "<Row><Cell><Comment><Data>note</Data></Comment><Data>a</Data></Cell></Row>"
    )
    files = {
        "north/two sheets.xls": make_workbook(sheet, sheet),
        "north/other.xls": "<Workbook><Worksheet/></Workbook>",
    }
    scanned_df = scan_tabular(spark, write_files(tmp_path, files), "xls")
    expected = [(3, ("A", "C"), (None, "7")), (4, ("A", "C"), ("a", None))]
    assert (
        sorted(collect_rows(filter_readable(scanned_df), "row_no", "headers", "cells"))
        == expected
    )
    assert collect_rows(quarantined(scanned_df), "file_name", "problem") == [
        ("other.xls", "malformed")
    ]


def test_cells_and_unmapped_headers_are_listed(spark, tmp_path):
    header = f'{BOM}\r\n Title ,"Unit,\nBlock",UNIT,unit,\n'.encode()
    tables = {
        "source_files": [
            (1, "north", "a.CSV", header),
            (2, "north", "a.csv", header),
            (3, "south", "a.csv", b"Title\nSalt"),
            (4, "south", "a.csv", b"Bad\xff"),
            (5, "south", "a.xml", b"<r><record><Name>Road</Name></record></r>"),
        ],
        "column_mappings": [("north", "TITLE ", "title")],
    }
    data_dir = write_tables(tmp_path, tables)
    expected_unmapped = [
        ("north", "unit", 2, 1),
        ("north", "unit,\nblock", 2, 1),
        ("south", "title", 1, 3),
    ]
    assert (
        sorted(collect_rows(queries.unmapped_csv_headers(spark, data_dir)))
        == expected_unmapped
    )
    expected_cells = [
        (3, "south", "csv", 1, 1, "Title", "Salt"),
        (5, "south", "xml", 1, 1, "Name", "Road"),
    ]
    assert sorted(collect_rows(queries.scan_tabular(spark, data_dir))) == expected_cells


def test_large_xml_is_read_in_batches_and_fully_quarantined_if_truncated(
    spark, tmp_path
):
    n_rows = 25 * ROWS_PER_BATCH
    content = (
        f"<list>{'<record><t>Salt</t><a>Penn</a></record>' * n_rows}</list>".encode()
    )
    raw_dir = write_files(
        tmp_path, {"north/a.xml": content, "north/cut.xml": content[:-1]}
    )
    files = pa.record_batch(
        {
            "row": [1],
            "location": [b"north/a.xml"],
            "arguments": [{"size": len(content)}],
        }
    )
    visitor = partial(outcomes, record_rows, True)
    tracemalloc.start()
    batch_sizes = [
        len(batch)
        for batch in visit_files(
            f"file:{raw_dir}", visitor, pa.struct({"item_no": pa.int32()}), [files]
        )
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert batch_sizes == [ROWS_PER_BATCH] * 25 and peak_bytes < 5 * len(content)

    scanned_df = scan_tabular(spark, raw_dir, "xml")
    assert collect_multiset(scanned_df, "file_name", "problem") == {
        ("a.xml", None): n_rows,
        ("cut.xml", "malformed"): 1,
    }
