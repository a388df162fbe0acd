"""Tests for the browse catalog and author name resolution. All records are synthetic."""

from collections import Counter
from itertools import combinations

from shelfwatch.analysis.authors import resolve_author_names
from shelfwatch.cli import main
from shelfwatch.plans.records import PUBLISH_CURRENT_BANS_SQL, build_browse_catalog
from tests.support import (
    collect_multiset,
    fold,
    make_df,
    reference_components,
    is_one_edit_apart,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def reference_catalog(data_dir):
    published_sql = f"SELECT title, state, author, date FROM ({PUBLISH_CURRENT_BANS_SQL}) WHERE outcome = 'published'"
    bans = run_sql(published_sql, data_dir)[1]
    flags = read_table_rows(data_dir, "flagged_titles")
    counts = Counter(fold(title) for title, *_ in bans)
    for keys in reference_components(
        counts, (pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair))
    ):
        _, states, authors, dates = zip(*(ban for ban in bans if fold(ban[0]) in keys))
        yield (
            min(keys, key=lambda key: (-counts[key], key)),
            min(
                filter(None, authors),
                key=lambda author: (-authors.count(author), author),
                default=None,
            ),
            *(len(keys), len(states), tuple(sorted(set(states)))),
            min((fold(date)[:4] for date in dates if fold(date)), default=None),
            sum(
                fold(flag["title"]) in keys and flag["state"] in (None, *states)
                for flag in flags
            ),
        )


def test_catalog_matches_brute_force_reference(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        expected = Counter(reference_catalog(data_dir))
        assert (
            expected
            and collect_multiset(build_browse_catalog(spark, data_dir)) == expected
        )


def test_catalog_links_tables_and_overwrites_existing_output(spark, tmp_path):
    spellings = [
        ("north", "Salt Roads", "Quill"),
        ("south", "salt  roads", "Penn"),
        ("north", "Salt Rods", "", "2019"),
    ]
    flags = [
        (1, "SALT RODS", None, "seen"),
        (2, "Salt Rods", "south"),
        (3, "Salt Rods", "east"),
        (4, None),
    ]
    tables = {
        "submitted_records": [
            (n, n, 1, *record) for n, record in enumerate([*spellings, ("east", "X")])
        ],
        "flagged_titles": flags,
    }
    output_dir = tmp_path / "out"
    (output_dir / "bans").mkdir(parents=True)
    spark.range(9).write.mode("append").parquet(str(output_dir / "bans"))
    main(["catalog", write_tables(tmp_path / "data", tables), str(output_dir)])
    publications, bans, flags = (
        spark.read.parquet(str(output_dir / name))
        for name in ("publications", "bans", "flags")
    )
    assert collect_rows(publications) == [
        ("salt roads", "Penn", 2, 3, ("north", "south"), "2019", 2)
    ]
    assert sorted(collect_rows(bans, "record_id", "canonical_title")) == [
        (n, "salt roads") for n in range(3)
    ]
    expected_flags = [
        (1, "seen", "salt roads"),
        (2, None, "salt roads"),
        (3, None, None),
        (4, None, None),
    ]
    assert (
        sorted(collect_rows(flags, "flag_id", "note", "canonical_title"))
        == expected_flags
    )


def test_commas_in_author_names_are_disambiguated_by_other_records(spark):
    expected = {
        "Nora Quill": ["nora quill"],
        'Ivo\xa0Penn & "Zoë Rook";': ["ivo penn", "zoë rook"],
        "QUILL, NORA": ["nora quill"],
        "Rook, Zoe\u0308 and Quill": ["quill", "zoë rook"],
        "Nora Quill, Ivo Penn, Nora Quill": ["ivo penn", "nora quill"],
        "Nora Quill, Ada Unheard": ["nora quill, ada unheard"],
        "Nora Quill,, Ivo Penn": ["nora quill,, ivo penn"],
        "Nora and\t": ["nora"],
        ' , " ': [],
        None: [],
    }
    records = [
        (n, 1, n, f"state {n % 2}", None, author) for n, author in enumerate(expected)
    ]
    actual = sorted(
        collect_rows(resolve_author_names(make_df(spark, records, "submitted_records")))
    )
    assert [row[:2] for row in actual] == [
        (n, key) for n, keys in enumerate(expected.values()) for key in keys
    ]
    assert {row[1:] for row in actual} > {("nora quill", 3, 1), ("ivo penn", 2, 2)}
