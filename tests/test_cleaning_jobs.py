"""End-to-end tests for the cleaning jobs. All files, both valid and deliberately malformed, are synthetic."""

import csv
import io
import shutil
from collections import Counter
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest
from pyspark import TaskContext

from shelfwatch.cli import main
from shelfwatch.jobs import cleaning
from shelfwatch.operators.review_dates import (
    resolve_review_dates,
    select_unreadable_dates,
)
from shelfwatch.operators.tabular import MAPPING_TARGETS, conform_columns
from shelfwatch.plans import cleaning as queries
from shelfwatch.plans.outlines import SELECT_ENTRIES_SQL
from shelfwatch.plans.streams import stream_outline_files
from shelfwatch.sources.raw_files import write_raw_files
from tests.sample_list import DOCUMENT, EXPECTED_RECORDS
from tests.support import (
    collect_multiset,
    make_df,
    make_pdf,
    read_published_records,
    collect_rows,
    run_sql,
    read_table_rows,
    write_files,
    write_tables,
)


def _node_text(node):
    return (
        node.data
        if node.nodeName in ("#text", "#cdata-section")
        else "".join(map(_node_text, node.childNodes))
    )


def _children(node, name=None):
    return [
        child
        for child in node.childNodes
        if child.nodeType == node.ELEMENT_NODE and name in (None, child.tagName)
    ]


def _index_elements(elements):
    position = 0
    return {
        (position := int(element.getAttribute("ss:Index") or position + 1)): element
        for element in elements
    }


def _csv_cells(text):
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return {
        n: list(zip(header, record))
        for n, record in enumerate(records, 1)
        if len(record) == len(header)
    }


def _xml_cells(text):
    records = _children(minidom.parseString(text).documentElement, "record")
    return {
        n: [(f.tagName, _node_text(f)) for f in _children(record)]
        for n, record in enumerate(records, 1)
    }


def _xls_cells(text):
    sheet = _index_elements(
        minidom.parseString(text)
        .getElementsByTagName("Worksheet")[0]
        .getElementsByTagName("Row")
    )
    table = {
        n: {i: _node_text(cell) for i, cell in _index_elements(_children(row)).items()}
        for n, row in sheet.items()
    }
    header = table.pop(1, {})
    return {
        n - 1: [(name, cells.get(i)) for i, name in header.items()]
        for n, cells in table.items()
    }


def reference_review_rows(data_dir, extension, read_cells):
    """Yield review rows from the source files of one format, parsing each file with the standard library."""
    mappings = read_table_rows(data_dir, "column_mappings")
    mapping_keys = {
        (m["state"], m["source_column"].strip().lower(), m["target_column"])
        for m in mappings
    }
    review_columns = dict(
        zip(
            MAPPING_TARGETS,
            ("publication", "writer", "reviewed", "media", "reason", "decision"),
        )
    )
    for file in read_table_rows(data_dir, "source_files"):
        if not file["file_name"].lower().endswith(extension):
            continue
        try:
            records = read_cells((file["content"] or b"").decode("utf-8-sig"))
        except (UnicodeDecodeError, ExpatError):
            continue
        for row_no, cells in records.items():
            values = {
                column: next(
                    (
                        cell
                        for name, cell in cells
                        if (file["state"], name.strip().lower(), target) in mapping_keys
                    ),
                    None,
                )
                for target, column in review_columns.items()
            }
            yield {
                "doc_id": file["doc_id"],
                "row_no": row_no,
                "state": file["state"],
                **values,
            }


@pytest.mark.parametrize(
    ("query", "ending", "read_cells"),
    [
        (queries.clean_csv_lists, ".csv", _csv_cells),
        (queries.clean_xml_lists, ".xml", _xml_cells),
        (queries.clean_excel_lists, ".xls", _xls_cells),
    ],
)
def test_cleaned_files_match_cleaned_review_rows(
    spark, medium_dir, tmp_path, query, ending, read_cells
):
    reference_dir = write_tables(
        tmp_path,
        {"review_rows": list(reference_review_rows(medium_dir, ending, read_cells))},
    )
    _, expected = run_sql(queries.CLEAN_TABULAR_LISTS_SQL, reference_dir)
    assert len(expected) > 100
    assert collect_multiset(query(spark, medium_dir)) == Counter(expected)


def test_file_report_matches_per_file_entry_stats(spark, medium_dir, tmp_path):
    statuses, pages = {}, []
    for file in read_table_rows(medium_dir, "source_files"):
        if file["file_name"].lower().endswith(".txt"):
            try:
                texts = (
                    file["content"].decode("utf-8-sig").split("\f")
                    if file["content"]
                    else []
                )
                statuses[file["doc_id"]] = (
                    file["state"],
                    "cleaned" if texts else "empty",
                    len(texts),
                )
                pages += [
                    (file["doc_id"], page_no, text)
                    for page_no, text in enumerate(texts)
                ]
            except UnicodeDecodeError:
                statuses[file["doc_id"]] = (file["state"], "bad_encoding", 0)
    stats_sql = f"SELECT doc_id, count(*), min(ban_year), max(ban_year) FROM ({SELECT_ENTRIES_SQL}) GROUP BY doc_id"
    stats = {
        row[0]: row[1:]
        for row in run_sql(stats_sql, write_tables(tmp_path, {"list_pages": pages}))[1]
    }
    report = queries.clean_outline_files(spark, medium_dir).drop(
        "n_periodicals", "n_written"
    )
    assert collect_multiset(report) == Counter(
        (doc_id, *status, *stats.get(doc_id, (0, None, None)))
        for doc_id, status in statuses.items()
    )


def test_edge_case_pages_produce_one_record_per_entry(spark, odd_dir):
    entries_sql = f"""
        SELECT doc_id, line_no, coalesce(state, 'unknown'), ban_year, text, series_title
        FROM ({SELECT_ENTRIES_SQL}) LEFT JOIN deliveries USING (doc_id) ORDER BY doc_id, line_no"""
    records = sorted(collect_rows(queries.clean_outline_lists(spark, odd_dir)))
    for record, (*key, year, text, series) in zip(
        records, run_sql(entries_sql, odd_dir)[1], strict=True
    ):
        title, _, date, publication_type, reason, written = record[3:]
        assert (*record[:3], date, reason, written) == (
            *key,
            year,
            None,
            len(title) >= 2,
        )
        assert publication_type == ("periodical" if "Ledge" in text else "book")
        assert series is None or title.startswith(f"{series}:")


def test_page_text_and_pdf_sources_produce_same_records(spark, tmp_path):
    pdf = make_pdf(
        *(b"(%s) Tj" % line.encode("cp1252") for line in DOCUMENT.split("\n"))
    )
    files = {
        "a.pdf": pdf,
        "cut.pdf": pdf[:90],
        "a.txt": DOCUMENT.encode(),
        "latin.txt": b"\x95 A",
        "null.txt": None,
    }
    tables = {
        "list_pages": [(9, 1, DOCUMENT)] * 2,
        "source_files": [
            (doc_id, "north", *file) for doc_id, file in enumerate(files.items())
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    assert (
        sorted(
            collect_rows(
                queries.clean_pdf_lists(spark, data_dir).drop("doc_id", "state")
            )
        )
        == EXPECTED_RECORDS
    )
    expected_by_origin = [("north", "txt", 9, 8, 8), ("unknown", "pages", 9, 8, 8)]
    assert (
        sorted(collect_rows(queries.clean_all_sources(spark, data_dir)))
        == expected_by_origin
    )
    assert sorted(
        collect_rows(
            stream_outline_files(spark, data_dir),
            "ban_year",
            "publication_type",
            "n_entries",
        )
    ) == [
        ("2022", "book", 1),
        ("2023", "book", 1),
        ("2023", "periodical", 1),
        ("2024", "book", 5),
        ("unknown", "book", 1),
    ]


def test_leftmost_mapped_column_takes_precedence_even_when_empty(spark, tmp_path):
    text = "Name, TITLE ,By,Verdict\nSalt  Road,Other,Quill,denied\n,Other,,\nLet In,,,approved\n"
    mappings = [
        ("north", "title", "title"),
        ("north", "name", "title"),
        ("north", "Verdict", "decision"),
    ] * 2
    mappings = make_df(spark, [*mappings, ("south", "By", "title")], "column_mappings")
    raw_dir = write_files(
        tmp_path / "raw",
        {f"{state}/a.csv": text for state in ("north", "south", "unmapped")},
    )
    run = cleaning.clean_table_files(
        spark, raw_dir, str(tmp_path / "out"), "csv", mappings
    )
    assert run.n_written == 2
    assert read_published_records(tmp_path / "out") == {
        "cleaned_north": [("Salt Road", "", "", "", "")],
        "cleaned_south": [("Quill", "", "", "", "")],
    }


def test_conform_columns_requires_title_and_fills_unmapped_columns_with_null(spark):
    df = make_df(
        spark,
        [(" Salt\tRoad", "march 7, 2019"), ("Rime", "2/30/2019")],
        "name string, day string",
    )
    conformed = conform_columns(df, {"title": "name", "date": "day"}).drop(
        "name", "day"
    )
    assert collect_rows(conformed) == [
        ("Salt Road", None, "2019-03-07", None, None),
        ("Rime", None, "2/30/2019", None, None),
    ]
    with pytest.raises(ValueError, match="title"):
        conform_columns(df, {"date": "day"})


def test_cli_converts_pdf_to_state_csv(spark, tmp_path, capsys):
    pdf = make_pdf(
        rb"(2025) Tj T* (\225 Salt Road, by) Tj",
        rb"(  Nora Quill) Tj T* (\225 X) Tj T* (\225 Vogue) Tj",
    )
    raw_dir = write_files(
        tmp_path / "raw", {"north/list.pdf": pdf, "north/cut.pdf": pdf[:50]}
    )
    main(
        [
            "clean-documents",
            raw_dir,
            str(tmp_path / "out"),
            "--format",
            "pdf",
            "--single-file",
        ]
    )
    records = [
        ("Salt Road", "Nora Quill", "2025", "book", ""),
        ("Vogue", "", "2025", "periodical", ""),
    ]
    assert read_published_records(tmp_path / "out") == {"cleaned_north.csv": records}
    assert "Wrote 2 rows" in capsys.readouterr().out
    assert sorted(
        collect_rows(
            spark.read.parquet(str(tmp_path / "out" / "report")).drop("doc_id")
        )
    ) == [
        ("north", "cleaned", 2, 3, 1, "2025", "2025", 2),
        ("north", "malformed", 0, 0, 0, None, None, 0),
    ]


def test_cli_accepts_mappings_and_keywords_as_csv_files(spark, tmp_path):
    files = {
        "raw/north/a.csv": "Name\nSalt Road",
        "raw/north/a.txt": "• Nib Weekly\n• Nibble",
        "mappings.csv": "state,source_column,target_column\nnorth,name,title\n",
        "keywords.csv": 'keyword\n"NIB "\n""\n',
    }
    base_dir = write_files(tmp_path, files)
    main(
        [
            "clean-tables",
            f"{base_dir}/raw",
            f"{base_dir}/tables",
            "--mappings",
            f"{base_dir}/mappings.csv",
        ]
    )
    main(
        [
            "clean-documents",
            f"{base_dir}/raw",
            f"{base_dir}/documents",
            "--keywords",
            f"{base_dir}/keywords.csv",
        ]
    )
    assert read_published_records(tmp_path / "tables") == {
        "cleaned_north": [("Salt Road", "", "", "", "")]
    }
    assert [
        record[3]
        for record in read_published_records(tmp_path / "documents")["cleaned_north"]
    ] == ["periodical", "book"]


def test_task_retry_does_not_drop_or_duplicate_records(spark, tmp_path):
    def flaky_decoder(content):
        if TaskContext.get().attemptNumber() == 0 and content.endswith(b"7"):
            raise MemoryError
        return [content.decode()]

    raw_dir = str(tmp_path / "raw")
    files = [(n, "north", "a.pdf", f"• Salt {n}".encode()) for n in range(40)]
    write_raw_files(make_df(spark, files, "source_files"), raw_dir)
    run = cleaning.clean_documents(
        spark, raw_dir, str(tmp_path / "out"), ending="pdf", decoder=flaky_decoder
    )
    assert [
        record[0]
        for record in read_published_records(tmp_path / "out")["cleaned_north"]
    ] == [f"Salt {n}" for n in range(40)]
    assert (run.n_written, run.quarantine.count()) == (40, 0)


def test_all_sources_are_combined_into_one_table(spark, tmp_path):
    tables = {
        "list_pages": [(1, 1, "2020\n• From Pages\n• X"), (2, 1, "• Never Logged")],
        "deliveries": [(1, None, "north")],
        "review_rows": [(3, 1, "north", "From Rows", None, "2019")] * 2,
        "column_mappings": [("north", "t", "title")],
    }
    files = {
        "south/doc-1--same-id.txt": "• From Text",
        "north/a.csv": "t\nFrom Csv\ntoo,wide",
        "north/a.xml": "<r><record><t>From Xml</t></record></r>",
        "north/a.xls": "<r>",
        "north/a.pdf": make_pdf(rb"(\225 From Pdf) Tj"),
        "north/a.dat": "",
    }
    job_dirs = (
        write_tables(tmp_path / "data", tables),
        write_files(tmp_path / "raw", files),
        str(tmp_path / "out"),
    )
    run = cleaning.clean_all_sources(spark, *job_dirs)
    assert sorted(collect_rows(run.report)) == [
        ("north", "csv", 1, 0, 1),
        ("north", "pages", 2, 2, 1),
        ("north", "rows", 1, 1, 1),
        ("north", "xml", 1, 0, 1),
        ("south", "txt", 1, 0, 1),
        ("unknown", "pages", 1, 0, 1),
    ]
    assert run.n_written == run.records.count() == 6
    assert {
        name: [record[0] for record in records]
        for name, records in read_published_records(tmp_path / "out").items()
    } == {
        "cleaned_north": ["From Csv", "From Pages", "From Rows", "From Xml"],
        "cleaned_south": ["From Text"],
        "cleaned_unknown": ["Never Logged"],
    }
    expected_problems = {
        "a.csv": "wrong_width",
        "a.xls": "malformed",
        "a.pdf": "unsupported",
        "a.dat": "empty",
    }
    assert (
        dict(collect_rows(run.quarantine, "file_name", "problem")) == expected_problems
    )


def test_file_names_do_not_collide_across_states_and_original_names_are_preserved(
    spark, tmp_path
):
    long_name = f"Liste {'é' * 300} (2).txt"
    source_files = [
        (1, "east", "a.txt", "• Rime".encode()),
        (2, "north", long_name, b"\xff"),
    ]
    files = {
        "north/doc-1--a.txt": "2020\n• Salt",
        "south/doc-1--a.txt": "• Ember",
        "south/_x.txt": "• Lost",
    }
    raw_dir = write_files(tmp_path / "raw", files)
    write_raw_files(make_df(spark, source_files, "source_files"), raw_dir)
    shutil.copytree(f"{raw_dir}/east", f"{raw_dir}/west")
    run = cleaning.clean_documents(spark, raw_dir, str(tmp_path / "out"))
    expected = [
        ("east", "Rime", None),
        ("north", "Salt", "2020"),
        ("south", "Ember", None),
        ("west", "Rime", None),
    ]
    assert sorted(collect_rows(run.records, "state", "title", "date")) == expected
    assert collect_multiset(run.report, "status", "n_entries") == {
        ("cleaned", 1): 4,
        ("hidden", 0): 1,
        ("bad_encoding", 0): 1,
    }
    assert dict(collect_rows(run.quarantine, "file_name", "problem")) == {
        long_name: "bad_encoding",
        "_x.txt": "hidden",
    }


def test_cli_accepts_custom_decoder_and_markers(spark, tmp_path):
    raw_dir = write_files(
        tmp_path / "raw", {"north/a.pdf": '["2025\\n* Salt", "Road"]'}
    )
    options = [
        "--format",
        "pdf",
        "--decoder",
        "json:loads",
        "--bullet",
        r"\A\*",
        "--marker",
        r"\A\* ",
    ]
    main(["clean-documents", raw_dir, str(tmp_path / "out"), *options])
    assert read_published_records(tmp_path / "out") == {
        "cleaned_north": [("Salt Road", "", "2025", "book", "")]
    }


def test_custom_date_formats_take_precedence_over_defaults(spark):
    df = make_df(
        spark,
        [("Salt", raw_date) for raw_date in ("7/3/2019", "3/25/2019", "31/2/2019")],
        "name string, day string",
    )
    conformed = conform_columns(
        df, {"title": "name", "date": "day"}, date_formats=["d/M/yyyy"]
    )
    assert collect_rows(conformed, "date") == [
        ("2019-03-07",),
        ("2019-03-25",),
        ("31/2/2019",),
    ]


def test_review_date_format_is_inferred_per_document_unless_configured_for_state(spark):
    expected = {
        (1, "north", "25/3/19"): "2019-03-25",
        (1, "north", "7.3.2019"): "2019-03-07",
        (1, "north", "3/25/2019 "): None,
        (1, "north", "26/3/19"): "2019-03-26",
        (2, "north", "7/3/2019"): "2019-07-03",
        (2, "north", "43831"): "2020-01-01",
        (2, "north", "2019-3-7 00:00:00"): "2019-03-07",
        (2, "north", "2019.0"): "2019",
        (2, "north", "SEP  2019"): "2019",
        (3, "south", "7/3/2019"): "2019-03-07",
    }
    rows = [
        (doc_id, row_no, state, None, None, text)
        for row_no, (doc_id, state, text) in enumerate(expected)
    ]
    resolved = resolve_review_dates(
        make_df(spark, rows + rows[2:3] * 5, "review_rows"), {"south": ["d/M/yyyy"]}
    )
    assert {
        row[:3]: row[3]
        for row in collect_rows(resolved, "doc_id", "state", "reviewed", "date")
    } == expected
    assert collect_rows(select_unreadable_dates(resolved)) == [
        (1, 2, "north", "3/25/2019 ")
    ]


def test_publishes_only_current_valid_records_without_duplicates(
    spark, tmp_path, capsys
):
    records = [
        (1, 1, 1, "north", "Old"),
        (2, 2, 1, "north", " Salt"),
        (3, 2, 1, "north", "Salt"),
    ]
    tables = {
        "submitted_records": [*records, (4, 2, 2, "north", "X")],
        "deliveries": [(1, 10, "north"), (2, 10, "north")],
        "record_corrections": [(1, 9, "upsert", "south", "Rime")],
    }
    main(
        [
            "publish-current",
            write_tables(tmp_path / "data", tables),
            str(tmp_path / "out"),
        ]
    )
    titles = {
        name: [record[0] for record in published]
        for name, published in read_published_records(tmp_path / "out").items()
    }
    assert titles == {"cleaned_north": ["Salt"], "cleaned_south": ["Rime"]}
    assert "1 files or rows are in quarantine" in capsys.readouterr().out
