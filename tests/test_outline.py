"""Tests for parsing outline pages into records. All documents are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwatch.analysis.outlines import banned_series
from shelfwatch.functions.styles import ListStyle
from shelfwatch.operators.blocks import BLOCK_BYTES, build_linked_blocks
from shelfwatch.operators.outline import (
    clean_outline_lists,
    extract_outline_entries,
    build_outline_items,
)
from shelfwatch.operators.sections import merge_sections, parse_sections
from shelfwatch.plans import outlines as queries
from shelfwatch.scratch import materialize
from shelfwatch.session import overriding
from shelfwatch.sources.tables import read_table
from tests.odd_tables import LINES, random_pages
from tests.sample_list import DOCUMENT, EXPECTED_RECORDS
from tests.support import (
    collect_multiset,
    get_executed_plan,
    make_df,
    collect_rows,
    run_sql,
    scanned_columns,
    write_tables,
)


@pytest.mark.parametrize("pages_per_block", [1, 1024])
def test_records_do_not_depend_on_page_breaks_or_other_documents(
    spark, pages_per_block
):
    single_line_pages = [
        (2, page_no, line) for page_no, line in enumerate(DOCUMENT.split("\n"))
    ]
    pages_df = make_df(
        spark, [(1, 1, DOCUMENT), *single_line_pages * 2, (3, 1, None)], "list_pages"
    )
    records_df = clean_outline_lists(pages_df, pages_per_block=pages_per_block)
    assert sorted(collect_rows(records_df)) == [
        (doc_id, *record) for doc_id in (1, 2) for record in EXPECTED_RECORDS
    ]


def test_trailing_newline_on_page_terminates_item(spark):
    pages_df = make_df(
        spark,
        [(1, 1, "• Salt"), (1, 2, "Road"), (2, 1, "• Salt\n"), (2, 2, "Road")],
        "list_pages",
    )
    assert sorted(
        collect_rows(extract_outline_entries(pages_df), "doc_id", "text")
    ) == [(1, "Salt Road"), (2, "Salt")]


@pytest.mark.parametrize("pages_per_block", [1, 2, 5])
def test_block_parsing_matches_whole_document_parsing(spark, tmp_path, pages_per_block):
    data_dir = write_tables(
        tmp_path, {"list_pages": random_pages(random.Random(pages_per_block), 1500)}
    )
    _, expected = run_sql(queries.SELECT_ENTRIES_SQL, data_dir)
    entries_df = extract_outline_entries(
        read_table(spark, data_dir, "list_pages"), pages_per_block
    )
    assert collect_multiset(entries_df.drop("block", "series_text")) == Counter(
        expected
    )
    columns, expected = run_sql(queries.MERGE_CONTINUATIONS_SQL, data_dir)
    items_df = build_outline_items(
        read_table(spark, data_dir, "list_pages"), pages_per_block
    )
    assert collect_multiset(items_df.where("text != ''"), *columns) == Counter(expected)


@pytest.mark.parametrize("pages_per_section", [1, 7])
def test_section_parsing_matches_whole_document_parsing(
    spark, tmp_path, pages_per_section
):
    data_dir = write_tables(
        tmp_path, {"list_pages": random_pages(random.Random(pages_per_section), 3000)}
    )
    parsed_df = materialize(
        parse_sections(read_table(spark, data_dir, "list_pages"), pages_per_section)
    )
    assert set(collect_rows(parsed_df, "is_inner")) == {(True,), (False,)}
    assert collect_multiset(merge_sections(parsed_df)) == Counter(
        run_sql(queries.SELECT_ENTRIES_SQL, data_dir)[1]
    )


def test_single_and_multi_block_sections_are_parsed_in_one_scan(spark, tmp_path):
    rng = random.Random(5)
    line_pools = [LINES, [*LINES, "wrapped " * 8000, "• " + "Salt " * 12_000]]
    pages = [
        (1, page_no, "\n".join(rng.choices(line_pools[page_no // 8 % 2], k=30)))
        for page_no in range(-16, 32)
    ]
    data_dir = write_tables(tmp_path, {"list_pages": pages})
    parsed_df = parse_sections(read_table(spark, data_dir, "list_pages"), 8)
    assert get_executed_plan(parsed_df).count("FileScan") == 1
    parsed_df = materialize(parsed_df)
    assert len(set(collect_rows(parsed_df, "block"))) > len(
        set(collect_rows(parsed_df, "section"))
    )
    assert collect_multiset(merge_sections(parsed_df)) == Counter(
        run_sql(queries.SELECT_ENTRIES_SQL, data_dir)[1]
    )


def test_long_document_is_split_across_tasks_and_text_is_scanned_once(spark, tmp_path):
    pages = [
        (1, 0, "2020\n• The Long Series"),
        *((1, page_no, "  o Volume") for page_no in range(1, 2000)),
    ]
    pages = read_table(
        spark, write_tables(tmp_path, {"list_pages": pages}), "list_pages"
    )
    with overriding(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = clean_outline_lists(pages, pages_per_block=16).withColumn(
            "task", F.spark_partition_id()
        )
        plan = get_executed_plan(records_df)
        rows = records_df.collect()
    assert Counter((row.title, row.date) for row in rows) == {
        ("The Long Series: Volume", "2020"): 1999
    }
    assert max(Counter(row.task for row in rows).values()) < 800
    assert sorted(scanned_columns(records_df, "list_pages"))[0] == ["doc_id", "page_no"]
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", plan)) == 1
    assert "Python" not in plan and "SinglePartition" not in plan


def test_plan_has_one_page_shuffle_and_one_item_window(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"list_pages": random_pages(random.Random(0), 500)}
    )
    plan = get_executed_plan(queries.select_entries(spark, data_dir))
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((.*?), \d+\), (\w+)", re.sub(r"#\d+L?", "", plan)
    )
    # The other shuffles move only long-document IDs and one small row per block (grouped by document, then joined back).
    assert sorted(shuffles) == [
        ("doc_id", "ENSURE_REQUIREMENTS"),
        ("doc_id, run", "ENSURE_REQUIREMENTS"),
        ("doc_id, run", "REPARTITION_BY_COL"),
        ("own_doc, own_run", "ENSURE_REQUIREMENTS"),
    ]
    assert len(re.findall(r"Window .*line_no#\d+L ASC", plan)) == 1


def test_forward_filling_years_does_not_sort_merged_items_again(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, {"list_pages": random_pages(random.Random(0), 500)}
    )
    counts_df = queries.outline_line_accounting(spark, data_dir)
    assert (
        len(
            re.findall(
                r"Sort \[doc_id#[^,]*, run#[^,]*, block#", get_executed_plan(counts_df)
            )
        )
        == 2
    )
    assert collect_multiset(counts_df) == Counter(
        run_sql(queries.OUTLINE_LINE_ACCOUNTING_SQL, data_dir)[1]
    )


@pytest.mark.parametrize(
    ("shuffle_partitions", "counts"), [("4", [4, 4, 8, 8, 8]), ("20", [20, 20, 20, 20])]
)
def test_partition_count_scales_with_table_size(
    spark, tmp_path, shuffle_partitions, counts
):
    rng = random.Random(0)
    pages = [
        (doc_id, doc_id % 100, f"• Salt\n{rng.randbytes(20_000).hex()}")
        for doc_id in range(1600)
    ]
    pages_df = read_table(
        spark, write_tables(tmp_path, {"list_pages": pages}), "list_pages"
    )
    with overriding(spark, {"spark.sql.shuffle.partitions": shuffle_partitions}):
        items_df = build_outline_items(pages_df).select(
            F.spark_partition_id().alias("task"), F.length("text").alias("size")
        )
        plan = get_executed_plan(items_df)
        rows = items_df.collect()
    assert [row.size for row in rows] == [len(text) for *_, text in pages]
    assert max(Counter(row.task for row in rows).values()) < 270
    # Pages are shuffled once. If their partition count exceeds the session's, long-document IDs are shuffled twice.
    assert (
        sorted(map(int, re.findall(r"- Exchange hashpartitioning\(.*, (\d+)\)", plan)))
        == counts
    )


@pytest.mark.parametrize("pages_per_block", [1, 3])
def test_headings_spanning_block_boundaries_are_propagated_intact(
    spark, pages_per_block
):
    style = ListStyle(
        r"\A\* ",
        r"\A +- ",
        r"\A[*-] ",
        r"\A(Banned in )?\d{4}( only)?\z|\ANo year",
        "Saga",
    )
    fragments = [
        "  - Banned",
        "only",
        "2001",
        "* 2002",
        "  * 2003",
        "a,",
        "No year",
        "",
        "June 3, 2011",
    ]
    fragments += ["* Banned", "in 1999", "* Ember", "Saga", "  - Part"] * 2
    rng = random.Random(pages_per_block)
    pages = [
        (n % 40, n // 40, "\n".join(rng.choices(fragments, k=rng.randint(1, 4))))
        for n in range(2400)
    ]
    split_df, unsplit_df = (
        extract_outline_entries(make_df(spark, pages, "list_pages"), size, style)
        for size in (pages_per_block, 64)
    )
    assert collect_multiset(split_df.drop("block")) == collect_multiset(
        unsplit_df.drop("block")
    )
    assert {"1999", "2003"} <= {
        year
        for (year,) in collect_rows(unsplit_df.where("series_line > 0"), "ban_year")
    }


def test_codegen_methods_stay_within_jit_size_limit(spark, small_dir):
    records_df = clean_outline_lists(read_table(spark, small_dir, "list_pages"))
    records_df.collect()
    generated_code = spark._jvm.PythonSQLUtils.explainString(
        records_df._jdf.queryExecution(), "codegen"
    )
    assert (
        1000
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= 8000
    )


def test_item_can_span_thousands_of_pages(spark):
    lines = ["• Start", *(f"w{n}" for n in range(40_000))]
    pages = [
        (1, start // 10, "\n".join(lines[start : start + 10]))
        for start in range(0, len(lines), 10)
    ]
    expected_text = " ".join(lines).removeprefix("• ")
    assert collect_rows(
        extract_outline_entries(make_df(spark, pages, "list_pages")), "line_no", "text"
    ) == [(1, expected_text)]


def test_document_columns_are_joined_to_every_block(spark):
    pages_df = make_df(
        spark,
        [(1, 1, "• Salt"), (1, 2, "Road\n• Rime"), (2, 1, "• Never Logged")],
        "list_pages",
    )
    documents_df = make_df(
        spark, [(1, "north"), (3, "south")], "doc_id bigint, state string"
    )
    records_df = clean_outline_lists(
        pages_df, documents=documents_df, pages_per_block=1
    )
    expected = [("Never Logged", None), ("Rime", "north"), ("Salt Road", "north")]
    assert sorted(collect_rows(records_df, "title", "state")) == expected


def test_parses_series_headings(spark):
    expected = {
        "Ember Series: Nora Quill": ("Ember Series", "Nora Quill"),
        "Ember Series": ("Ember Series", None),
        "Ember Series by Nora Quill": ("Ember Series", "Nora Quill"),
        "Ember Series:": ("Ember Series", None),
        "Ember Series, by Nora Quill": ("Ember Series,", "Nora Quill"),
        "Ember Series: Tales, by Maya Quill": ("Ember Series", None),
        ": series": (None, "series"),
    }
    text = "2021\n" + "".join(
        f"• {heading}\n" + "  o Part\n" * n for n, heading in enumerate(expected)
    )
    series_df = banned_series(
        make_df(
            spark,
            [(1, 1, text + "• Ember Series, June 3, 2011\n  o Loose")],
            "list_pages",
        )
    )
    assert [row[2:] for row in sorted(collect_rows(series_df))] == [
        (heading, "2021", *parts, n)
        for n, (heading, parts) in enumerate(expected.items())
    ]


def test_series_queries_return_intermediate_results(spark, tmp_path):
    data_dir = write_tables(tmp_path, {"list_pages": [(1, 1, DOCUMENT)]})
    context_df = queries.fill_series_context(spark, data_dir).where(
        "series_line is not null"
    )
    ember = (4, "The Ember Series", "Nora Quill")
    frost = (8, "The Frost Series", None)
    tides = (18, "A Series of Tides", None)
    rows = collect_rows(
        context_df, "line_no", "series_line", "series_title", "series_author"
    )
    assert sorted(rows) == [
        (4, *ember),
        (5, *ember),
        (6, *ember),
        (8, *frost),
        (9, *frost),
        (18, *tides),
    ]
    assert dict(
        collect_rows(
            queries.parse_series_headers(spark, data_dir), "line_no", "n_volumes"
        )
    ) == {4: 2, 8: 1, 18: 0}

    all_entries = sorted([*EXPECTED_RECORDS, (17, "X", None, "2023", "book", None)])
    assert (
        sorted(collect_rows(queries.project_records(spark, data_dir).drop("doc_id")))
        == all_entries
    )
    inherited = collect_rows(
        queries.inherit_series(spark, data_dir), "line_no", "title", "author"
    )
    assert sorted(inherited) == [record[:3] for record in all_entries]


def test_block_planning_is_lazy(spark):
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "int(raise_error('read')) AS page_no", "'' AS text"
    )
    assert "block" in build_linked_blocks(unreadable_df).columns


def test_large_pages_are_split_into_blocks_by_byte_size(spark, tmp_path):
    rng = random.Random(4)
    long_lines = [*LINES, "wrapped " * 2000, "• " + "Salt " * 3000]
    pages = [
        (1, page_no, "\n".join(rng.choices(long_lines, k=rng.choice([1, 30]))))
        for page_no in range(500)
    ]
    data_dir = write_tables(tmp_path, {"list_pages": pages})
    pages_df = read_table(spark, data_dir, "list_pages")
    block_sizes = collect_rows(
        build_linked_blocks(pages_df),
        "block",
        F.octet_length(F.concat_ws("", "pages.text")),
    )
    assert (
        len(block_sizes) > 15 and max(size for _, size in block_sizes) < 2 * BLOCK_BYTES
    )
    assert collect_multiset(queries.select_entries(spark, data_dir)) == Counter(
        run_sql(queries.SELECT_ENTRIES_SQL, data_dir)[1]
    )


def test_supports_custom_markers_and_headings(spark):
    style = ListStyle(r"\A\* ", r"\A +- ", r"\A[*-] ", r"\ABanned in \d{4}\z", "Saga")
    texts = [
        "Banned in 1999\n* Ember Saga: Nora Quill\n  - First",
        "Spark\n* old Series\n\n• Not Listed",
    ]
    pages_df = make_df(
        spark, [(1, page_no, text) for page_no, text in enumerate(texts)], "list_pages"
    )
    records = collect_rows(
        clean_outline_lists(pages_df, pages_per_block=1, style=style),
        "title",
        "author",
        "date",
    )
    assert sorted(records) == [
        ("Ember Saga: First Spark", "Nora Quill", "1999"),
        ("old Series", None, "1999"),
    ]
