"""Tests for connected components, title variants and similar lists against brute-force pairwise comparison."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from shelfwatch.analysis.flags import search_flagged_titles
from shelfwatch.operators.components import connected_components
from shelfwatch.plans.titles import similar_lists, title_variant_clusters
from tests.odd_tables import TITLES
from tests.support import (
    collect_multiset,
    get_executed_plan,
    fold,
    make_df,
    reference_components,
    is_one_edit_apart,
    collect_rows,
    read_table_rows,
    write_tables,
)


def test_connected_components_of_chains_stars_and_cycles(spark):
    edges = [
        *pairwise(range(120)),
        *((200, leaf) for leaf in range(201, 260)),
        (300, 301),
        (301, 300),
        (400, 400),
    ]
    nodes_by_component = defaultdict(set)
    components_df = connected_components(make_df(spark, edges, "a int, b int"))
    assert not re.search("Coalesce|Arrow|Python", get_executed_plan(components_df))
    for node, component in collect_rows(components_df):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == reference_components(
        {node for edge in edges for node in edge}, edges
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_title_variants_cluster_transitively_by_single_edits(spark, tmp_path):
    # Generate synthetic typos, many of them around the 64th and 128th characters.
    rng, titles = random.Random(4), list(TITLES)
    for length in (7, 8, 9, 20, 63, 64, 65, 66, 127, 128, 129, 130) * 4:
        title = "".join(rng.choices("abé🕯1", k=length))
        for _ in range(8):
            edit_pos = min(
                rng.choice([0, 63, 64, 65, 128, len(title) - 1, rng.randrange(length)]),
                len(title),
            )
            title = (
                title[:edit_pos]
                + rng.choice(["", "a", "z", "2", "🕯"])
                + title[edit_pos + rng.randrange(2) :]
            )
            titles += [title] * rng.randrange(3)
    records = [
        (n, 1, n, rng.choice("pqrstuvw"), title) for n, title in enumerate(titles)
    ]

    counts = Counter(filter(None, map(fold, titles)))
    expected = []
    for cluster in reference_components(
        counts, (pair for pair in combinations(counts, 2) if is_one_edit_apart(*pair))
    ):
        canonical = min(cluster, key=lambda key: (-counts[key], key))
        states = {state for *_, state, title in records if fold(title) in cluster}
        expected += [
            (key, counts[key], canonical, len(cluster), len(states)) for key in cluster
        ]
    data_dir = write_tables(tmp_path, {"submitted_records": records})
    assert collect_multiset(title_variant_clusters(spark, data_dir)) == Counter(
        expected
    )


def brute_force_similar_pairs(data_dir):
    list_id_by_doc = {
        row["doc_id"]: row["list_id"]
        for row in read_table_rows(data_dir, "deliveries")
        if row["list_id"] is not None
    }
    titles_by_doc = defaultdict(set)
    for record in read_table_rows(data_dir, "submitted_records"):
        titles_by_doc[record["doc_id"]] |= {fold(record["title"])} - {""}
    for a, b in combinations(
        sorted(
            doc_id
            for doc_id in titles_by_doc
            if len(titles_by_doc[doc_id]) >= 5 and doc_id in list_id_by_doc
        ),
        2,
    ):
        intersection_size = len(titles_by_doc[a] & titles_by_doc[b])
        union_size = len(titles_by_doc[a] | titles_by_doc[b])
        if (
            list_id_by_doc[a] != list_id_by_doc[b]
            and 10 * intersection_size >= 7 * union_size
        ):
            yield a, b, intersection_size, round(intersection_size / union_size, 12)


@pytest.fixture
def copied_lists(tmp_path):
    """Write groups of duplicate and near-duplicate documents, within and across lists."""
    rng = random.Random(6)
    records = []
    deliveries = []
    for doc_id in range(120):
        group_id = doc_id % 6
        title_ids = rng.sample(
            range(4 + 2 * group_id), 4 + 2 * group_id - rng.choice([0, 0, 1, 3])
        )
        records += [
            {"doc_id": doc_id, "title": rng.choice(["T", " t"]) + f"{group_id}.{n}"}
            for n in title_ids * 2
        ]
        deliveries.append((doc_id, rng.choice([None, 1, 1, 1, 2, 3, doc_id])))
    return write_tables(
        tmp_path, {"submitted_records": records, "deliveries": deliveries[:-3]}
    )


@pytest.fixture
def crowded_lists(tmp_path):
    """Write hundreds of lists sampled from a few titles, so even the rarest titles appear in many lists."""
    rng = random.Random(8)
    records = [
        {"doc_id": doc_id, "title": f"T{n}"}
        for doc_id in range(500)
        for n in rng.choices(range(16), range(1, 17), k=rng.randrange(5, 20))
    ]
    return write_tables(
        tmp_path,
        {
            "submitted_records": records,
            "deliveries": [(n, n % 400) for n in range(500)],
        },
    )


@pytest.mark.parametrize("tables", ["copied_lists", "crowded_lists", "medium_dir"])
def test_similar_lists_match_brute_force_pairs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = collect_multiset(similar_lists(spark, data_dir))
    expected = Counter(brute_force_similar_pairs(data_dir))
    assert expected and actual == expected


def test_very_long_flagged_title_requires_all_words_to_match(spark):
    title = " ".join(f"w{n}" for n in range(15_000))
    records_df = make_df(
        spark,
        [(1, 1, 1, "north", f"{title} x"), (2, 1, 2, "north", title[:-1])],
        "submitted_records",
    )
    matches_df = search_flagged_titles(
        make_df(spark, [(1, title)], "flagged_titles"), records_df
    )
    assert collect_rows(matches_df) == [(1, 1, f"{title} x", 1, 1)]


def test_searches_sharing_rarest_word_match_brute_force_results(spark):
    vocabulary = "abcdefg"
    titles = [
        " ".join(words)
        for size in (1, 3, 5)
        for words in combinations(vocabulary, size)
    ]
    flags = list(
        enumerate(
            ", ".join(words)
            for size in (1, 2, 3, 6)
            for words in combinations(vocabulary, size)
        )
    )
    expected = []
    for flag_id, flag in flags:
        matches = sorted(
            (len(title), title)
            for title in titles
            if set(flag.split(", ")) <= set(title.split())
        )
        expected += [
            (flag_id, rank, title) for rank, (_, title) in enumerate(matches[:5], 1)
        ]
    records_df = make_df(
        spark,
        [{"state": "north", "title": title} for title in titles],
        "submitted_records",
    )
    matches_df = search_flagged_titles(
        make_df(spark, flags, "flagged_titles"), records_df
    )
    assert sorted(collect_rows(matches_df, "flag_id", "place", "title_key")) == expected
