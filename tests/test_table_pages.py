"""Tests for parsing printed tables, using synthetic valid and deliberately malformed pages."""

import pytest

from shelfwatch.cli import main
from shelfwatch.jobs.cleaning import clean_table_pages
from shelfwatch.operators.table_pages import extract_table_rows
from tests.support import make_df, read_published_records, collect_rows

PAGES_SCHEMA = "doc_id bigint, state string, page_no int, text string"
HEADER_MAPPING = {
    "No.": "row_no",
    "publication": "title",
    "Date Reviewed": "date",
    "By": "author",
    "Verdict": "decision",
}
FIRST_PAGE = """Department of Corrections     Publication review

 No.  Publication     Unit  Date Reviewed  Verdict
  9.  Salt Road: a    B 4   March 7,       Denied
      Life at Sea           2019
 10.  Let In                3/7/2019       approved

 11.  Rime 🕯 and            2020
      Ember

12   Page 1 of 3
"""
SECOND_PAGE = (
    "PUBLICATION  By     No.\r\nand          Nora\r\n\r\n                    2\r\n"
)
THIRD_PAGE = (
    "By        No.  Publication\nQuill          Frost\nIvo Penn  12   Harbor Lights"
)


def test_merges_wrapped_cells_across_lines_and_out_of_order_pages(spark, tmp_path):
    pages = make_df(
        spark,
        [
            (1, "north", n, text)
            for n, text in ((3, THIRD_PAGE), (1, FIRST_PAGE), (2, SECOND_PAGE))
        ]
        * 2,
        PAGES_SCHEMA,
    )
    result = clean_table_pages(pages, str(tmp_path), HEADER_MAPPING)
    assert read_published_records(tmp_path) == {
        "cleaned_north": [
            ("Salt Road: a Life at Sea", "", "2019-03-07", "", ""),
            ("Rime 🕯 and Ember and Frost", "Nora Quill", "2020", "", ""),
            ("Harbor Lights", "Ivo Penn", "", "", ""),
        ]
    }
    assert result.n_written == 3 and result.quarantine.isEmpty()
    assert sorted(collect_rows(result.records, "row_no")) == [(9,), (11,), (12,)]


def test_unparseable_text_is_quarantined_without_affecting_other_rows(spark, tmp_path):
    header = "No.  Publication  By\n"
    texts = {
        1: header + "     Lost Top\n1    Salt Road",
        3: header + "     Lost Middle\n3    A Title Too Wide\nx4   Rime\n5    Ember",
        4: "A letter from the warden",
        5: header + "     After the Letter",
        6: None,
        7: header,
    }
    pages = [
        *((1, "north", n, text) for n, text in texts.items()),
        (2, None, 2, header + "     Another Document"),
    ]
    result = clean_table_pages(
        make_df(spark, pages, PAGES_SCHEMA), str(tmp_path), HEADER_MAPPING
    )
    assert sorted(collect_rows(result.records, "row_no", "title")) == [
        (1, "Salt Road"),
        (5, "Ember"),
    ]
    assert sorted(collect_rows(result.quarantine, "doc_id", "page_no", "problem")) == [
        (1, 1, "orphan_lines"),
        (1, 3, "bad_row_number"),
        (1, 3, "misaligned"),
        (1, 3, "orphan_lines"),
        (1, 4, "no_header"),
        (1, 5, "orphan_lines"),
        (2, 2, "orphan_lines"),
    ]


def test_cli_applies_header_mapping_and_merges_cell_spanning_many_pages(
    spark, tmp_path
):
    pages = [
        (1, "north", n, f"#  Name\n{'7' if n == 0 else ' '}  w{n}\n\nPage {n}")
        for n in range(300)
    ]
    make_df(spark, pages, PAGES_SCHEMA).write.parquet(str(tmp_path / "pages"))
    options = ["--header", "#=row_no", "--header", "name=title"]
    main(
        [
            "clean-printed-tables",
            str(tmp_path / "pages"),
            str(tmp_path / "out"),
            *options,
        ]
    )
    assert read_published_records(tmp_path / "out") == {
        "cleaned_north": [(" ".join(f"w{n}" for n in range(300)), "", "", "", "")]
    }


@pytest.mark.parametrize(
    "meanings", [{"Name": "title"}, {**HEADER_MAPPING, "Unit": "unit"}]
)
def test_rejects_invalid_header_mapping(spark, meanings):
    with pytest.raises(ValueError, match="row_no and title"):
        extract_table_rows(make_df(spark, [], PAGES_SCHEMA), meanings)
