"""Test SimHash fingerprints and clusters against brute force, and verify the covering mask guarantee."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shelfwatch.llm import queries
from shelfwatch.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shelfwatch.session import overriding
from tests.llm.support import documents, edge_case_documents, generate_text
from tests.support import collect_multiset, make_df, collect_rows, read_table_rows

LONG_TEXT = generate_text(50, 3000)
NEAR_DUPLICATES = [
    (20, LONG_TEXT),
    (21, LONG_TEXT.upper()),
    (22, LONG_TEXT + " more"),
    (None, LONG_TEXT),
]
INPUT_DOCS = [*edge_case_documents(), *NEAR_DUPLICATES, (23, "one"), (24, "a b c d e")]


def reference_simhash(text):
    tokens = (text or "").encode().lower().split()
    shingles = [
        b" ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def groups(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_hamming_distance(values):
    return groups(
        values,
        (
            (a, b)
            for a, b in combinations(set(values), 2)
            if ((a ^ b) % 2**64).bit_count() <= 4
        ),
    )


def brute_force_clusters(input_rows):
    fingerprints = [
        (doc_id, reference_simhash(text))
        for doc_id, text in {row[:2] for row in input_rows}
    ]
    components = cluster_by_hamming_distance([value for _, value in fingerprints])
    return Counter(
        (
            doc_id,
            value,
            min(
                (
                    n
                    for n, other in fingerprints
                    if n is not None and other in components[value]
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    )


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_masks_cover_every_combination_of_differing_bits(distance):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], distance)],
        np.uint64,
    )
    masks = np.array(build_covering_masks(distance), np.int64).view(np.uint64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert np.bitwise_count(masks).min() >= 32


def test_tiling_skewed_bucket_preserves_connected_components(spark):
    rng = random.Random(1)
    values = {
        sum(1 << bit for bit in rng.sample(range(40), 6)) - 2**63 for _ in range(700)
    }
    values |= {(1 << 4 * step) - 1 for step in range(16)}
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        edges = collect_rows(
            find_near_duplicate_edges(
                make_df(spark, [(value,) for value in values], "fingerprint bigint"),
                4,
                tile_rows=4,
            )
        )
    assert (
        groups(values, edges) == cluster_by_hamming_distance(values)
        and 5 < len(set(cluster_by_hamming_distance(values).values())) < 500
    )


def test_groups_match_brute_force_on_edge_cases(spark):
    actual = collect_rows(find_near_duplicate_groups(documents(spark, INPUT_DOCS)))
    assert Counter(
        (doc_id, value % 2**64, component) for doc_id, value, component in actual
    ) == brute_force_clusters(INPUT_DOCS)
    assert not collect_rows(find_near_duplicate_groups(documents(spark, [])))


def test_deduplication_keeps_one_row_per_group(spark):
    docs = documents(
        spark, [*INPUT_DOCS, *((1000 + i, generate_text(7)) for i in range(500))]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (n,) for n in (1, 4, 5, 6, 7, 9, 9, None, -(2**63), 20, 24)
    )


def test_near_duplicates_query_on_sample_corpus(spark, medium_dir):
    expected = brute_force_clusters(
        [
            (doc["doc_id"], doc["text"])
            for doc in read_table_rows(medium_dir, "documents")
        ]
    )
    assert any(doc_id != component for doc_id, _, component in expected)
    expected_hex = Counter(
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    )
    assert collect_multiset(queries.near_duplicates(spark, medium_dir)) == expected_hex
