"""Tests for cleaning lists with state-specific bullet and heading styles. All lists are synthetic."""

import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from shelfwatch.cli import main
from shelfwatch.functions.styles import DEFAULT_STYLE, ListStyle, StateStyles
from shelfwatch.jobs import cleaning
from shelfwatch.jobs.backlog import Backlog
from shelfwatch.operators.outline import outline_candidates
from shelfwatch.plans.cleaning import STYLED_ENTRIES_SQL, clean_lists_by_style
from shelfwatch.schemas import RECORD_COLUMNS, STYLE_SCHEMA
from shelfwatch.session import overriding
from shelfwatch.sources.tables import read_tables
from tests.odd_tables import LINES
from tests.support import (
    collect_multiset,
    get_executed_plan,
    make_df,
    read_published_records,
    collect_rows,
    run_sql,
    write_files,
    write_tables,
)

WIDE_STYLE = ListStyle.from_signs(
    ["•", "*"], 8, ["o", "-"], 1900, 2099, ["FY "], ["series", "archive"]
)
WIDE_LINES = [
    "* Salt by Nora Quill",
    "       • Deep",
    "  - Part",
    "-- odd",
    "FY 1999",
    "1999",
    "* ARCHIVE: Ivo Penn",
]
STAR_BULLET_DOCUMENT = "Banned in 1999\n* Ember Saga: Nora Quill\n  - First\nSpark\n* - Salt Road\n\n• Plain Bullet"
STYLES_CSV = "state,bullets,sub_bullets,first_year,year_prefixes,series_words\nnorth,*|+,-,1990,Banned in ,saga|cycle\n"


def mixed_style_tables():
    rng = random.Random(2)
    texts = (
        "\n".join(rng.choices([*LINES, *WIDE_LINES * 2], k=rng.randint(1, 5)))
        for _ in range(600)
    )
    return {
        "list_pages": [(n % 5, 20 * n // 5, text) for n, text in enumerate(texts)],
        "deliveries": [
            (doc_id, None, state)
            for doc_id, state in enumerate(["east", "north", "East", "m"])
        ],
    }


def test_per_state_styles_match_separate_single_style_runs(spark):
    pages, deliveries = (
        make_df(spark, rows, name) for name, rows in mixed_style_tables().items()
    )
    documents = deliveries.select("doc_id", "state")
    styles = StateStyles(
        {"east": WIDE_STYLE, "unknown": WIDE_STYLE, "north": ListStyle.from_signs()}
    )
    wide_df, default_df, per_state_df = (
        outline_candidates(pages, [], documents, style=style)
        for style in (WIDE_STYLE, DEFAULT_STYLE, styles)
    )
    assert collect_multiset(per_state_df) == collect_multiset(
        wide_df.where("doc_id IN (0, 4)")
    ) + collect_multiset(default_df.where("doc_id IN (1, 2, 3)"))
    assert (
        len(
            re.findall(
                "- Exchange .*REPARTITION_BY_COL", get_executed_plan(per_state_df)
            )
        )
        == 1
    )
    with pytest.raises(ValueError, match="state"):
        outline_candidates(pages, style=styles)


def test_clean_lists_by_style_matches_reference_sql(spark, tmp_path, small_dir):
    for data_dir in (write_tables(tmp_path, mixed_style_tables()), small_dir):
        columns, expected = run_sql(STYLED_ENTRIES_SQL, data_dir)
        assert expected and collect_multiset(
            clean_lists_by_style(spark, data_dir), *columns
        ) == Counter(expected)


def test_record_layout_reduces_shuffle_bytes_for_csv_sort(
    spark, tmp_path, small_dir, monkeypatch
):
    def measure_shuffle_bytes(records):
        with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
            repartitioned_df = records.repartitionByRange("state", "doc_id", "line_no")
            repartitioned_df.collect()
        return (
            repartitioned_df._jdf.queryExecution()
            .executedPlan()
            .metrics()
            .apply("shuffleBytesWritten")
            .value()
        )

    shuffle_sizes = []
    monkeypatch.setattr(
        cleaning,
        "write_records_csv",
        lambda records, *_: shuffle_sizes.append(measure_shuffle_bytes(records)),
    )
    pages, deliveries = read_tables(spark, small_dir, "list_pages", "deliveries")
    records = cleaning.clean_pages(pages, deliveries, str(tmp_path)).records.where(
        "written"
    )
    assert shuffle_sizes[0] < 0.92 * measure_shuffle_bytes(
        records.select("doc_id", "state", "line_no", *RECORD_COLUMNS)
    )


def test_edge_case_pages_are_published_in_document_and_line_order(spark, tmp_path):
    page_rows = [
        (2, 70, "* Last"),
        (2, 1, "FY 1999\n* Salt by Nora Quill\n* X"),
        (2, 2, None),
        (1, 1, "* Vogue"),
    ] * 2
    pages = make_df(
        spark,
        [
            *page_rows,
            (3, 1, "• Rime"),
            (4, 1, ""),
            (None, 1, "• Lost"),
            (1, None, "• Lost"),
        ],
        "list_pages",
    )
    deliveries = make_df(
        spark, [(1, None, "east"), (2, None, "east"), (3, None, None)], "deliveries"
    )
    assert (
        cleaning.clean_pages(
            pages, deliveries, str(tmp_path), style=StateStyles({"east": WIDE_STYLE})
        ).n_written
        == 4
    )
    expected_east = [
        ("Vogue", "", "", "periodical"),
        ("Salt", "Nora Quill", "1999", "book"),
        ("Last", "", "1999", "book"),
    ]
    assert read_published_records(tmp_path) == {
        "cleaned_east": [(*record, "") for record in expected_east],
        "cleaned_unknown": [("Rime", "", "", "book", "")],
    }


@pytest.mark.parametrize(
    ("first", "last"),
    [(1900, 2099), (1987, 2013), (2020, 2020), (0, 9999), (999, 1000)],
)
def test_year_header_matches_only_configured_range(first, last):
    pattern = re.compile(
        ListStyle.from_signs(first_year=first, last_year=last).year_header.replace(
            r"\z", r"\Z"
        )
    )
    assert [year for year in range(10_000) if pattern.search(f"{year:04}")] == list(
        range(first, last + 1)
    )


def test_styles_are_read_from_a_table(spark):
    style_rows = [("north", "*|+", 8, "-", 1900, None, "FY |", None)] * 2 + [
        ("south", None, None, "")
    ]
    assert StateStyles.from_table(
        make_df(spark, style_rows, STYLE_SCHEMA)
    ).by_state == {
        "north": ListStyle.from_signs(
            ["*", "+"], 8, ["-"], 1900, year_prefixes=["FY "]
        ),
        "south": ListStyle.from_signs(sub_bullets=[]),
    }
    with pytest.raises(ValueError, match="more than one"):
        StateStyles.from_table(make_df(spark, [*style_rows, ("north",)], STYLE_SCHEMA))


def test_clean_all_applies_styles_csv_to_all_sources(spark, tmp_path):
    tables = {
        "list_pages": [(1, 1, STAR_BULLET_DOCUMENT), (2, 1, STAR_BULLET_DOCUMENT)],
        "deliveries": [(1, None, "north"), (2, None, "south")],
    }
    base_dir = write_files(
        tmp_path, {"raw/north/a.txt": STAR_BULLET_DOCUMENT, "styles.csv": STYLES_CSV}
    )
    data_dir = write_tables(tmp_path / "data", tables)
    main(
        [
            "clean-all",
            data_dir,
            f"{base_dir}/raw",
            f"{base_dir}/out",
            "--styles",
            f"{base_dir}/styles.csv",
        ]
    )
    expected_north = [
        ("Ember Saga: First Spark", "Nora Quill", "1999", "book", ""),
        ("Salt Road", "", "1999", "book", ""),
    ]
    expected_south = [("Plain Bullet", "", "", "book", "")]
    assert read_published_records(tmp_path / "out") == {
        "cleaned_north": expected_north * 2,
        "cleaned_south": expected_south,
    }


def test_backlog_reprocesses_only_months_affected_by_style_change(spark, tmp_path):
    pages = make_df(
        spark,
        [(1, 1, STAR_BULLET_DOCUMENT), (2, 1, STAR_BULLET_DOCUMENT)],
        "list_pages",
    )
    delivery_rows = [
        (n, None, state, "a", datetime(2024, n, 9, tzinfo=UTC))
        for n, state in ((1, "north"), (2, "south"))
    ]
    deliveries = make_df(spark, delivery_rows, "deliveries")
    assert Backlog(spark, str(tmp_path)).run(pages, deliveries, batches_per_step=2) == [
        "2024-01",
        "2024-02",
    ]
    restyled_backlog = Backlog(
        spark,
        str(tmp_path),
        StateStyles({"north": ListStyle.from_signs(bullets=["* -"])}),
    )
    assert restyled_backlog.run(pages, deliveries) == [
        "2024-01"
    ] and not restyled_backlog.pending(pages, deliveries)
    assert sorted(collect_rows(restyled_backlog.records(), "state", "title")) == [
        ("north", "Salt Road"),
        ("south", "Plain Bullet"),
    ]
