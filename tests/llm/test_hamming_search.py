"""Test that multi-index hashing returns the same nearest neighbours as brute-force search."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import queries
from shelfwatch.llm.hamming_search import CodeIndex, nearest_codes, sign_code
from tests.llm.support import run_sql, add_conflicting_columns
from tests.support import collect_multiset, get_executed_plan, collect_rows


def make_codes_df(spark, rows, n_bits):
    def to_int64_words(code):
        return (
            None
            if code is None
            else [
                ((code >> shift) + 2**63) % 2**64 - 2**63
                for shift in range(0, n_bits, 64)
            ]
        )

    ids = pa.array([row_id for row_id, _ in rows], pa.int64())
    codes = pa.array([to_int64_words(code) for _, code in rows], pa.list_(pa.int64()))
    return add_conflicting_columns(
        spark.createDataFrame(pa.table({"id": ids, "code": codes}))
    )


def brute_force_knn(query_rows, corpus, k):
    query_rows, corpus = (
        {row for row in table if None not in row} for table in (query_rows, corpus)
    )
    return sorted(
        (query_id, rank, neighbor_id, distance)
        for query_id, query in query_rows
        for rank, (distance, neighbor_id) in enumerate(
            sorted(((query ^ c).bit_count(), n) for n, c in corpus)[:k], 1
        )
    )


@pytest.mark.parametrize(("n_bits", "shard_rows"), [(64, 200), (100, 10_000)])
def test_matches_brute_force_with_clusters_duplicates_and_outliers(
    spark, n_bits, shard_rows
):
    rng = random.Random(n_bits)
    centre = rng.getrandbits(n_bits)
    codes = [centre] * 300 + [
        centre ^ rng.getrandbits(n_bits) & rng.getrandbits(n_bits) for _ in range(600)
    ]
    corpus = [*enumerate(codes), (0, centre), (None, centre), (5000, None)]
    query_rows = [
        *corpus[::37],
        *corpus[-3:],
        (6000, centre ^ (2**n_bits - 1)),
        (6001, rng.getrandbits(n_bits)),
    ]
    input_dfs = (make_codes_df(spark, rows, n_bits) for rows in (query_rows, corpus))
    neighbors_df = nearest_codes(
        *input_dfs, n_bits, k=7, shard_rows=shard_rows, block_rows=10
    )
    assert sorted(collect_rows(neighbors_df)) == brute_force_knn(query_rows, corpus, 7)


@pytest.mark.parametrize(
    ("asked", "corpus"), [([(1, 1)], [(2, 6), (3, 1)]), ([], [(1, 1)]), ([(1, 1)], [])]
)
def test_fewer_than_k_rows_or_empty_input(spark, asked, corpus):
    neighbors_df = nearest_codes(
        make_codes_df(spark, asked, 3), make_codes_df(spark, corpus, 3), 3
    )
    assert sorted(collect_rows(neighbors_df)) == brute_force_knn(asked, corpus, 10)


def test_skewed_buckets_are_split_and_probe_avoids_corpus_shuffle_for_any_block_count(
    spark,
):
    # Only odd bits are set, so all codes share one bucket of the first hash table.
    corpus = [(n, int("0".join(f"{n:011b}") + "0", 2)) for n in range(2048)]
    index = CodeIndex.build(make_codes_df(spark, corpus, 24), 24, k=3, shard_rows=600)
    shard_sizes = [
        len(pq.read_table(shard))
        for shard in Path(index.folder.removeprefix("file:")).glob("shard=*")
    ]
    assert sum(shard_sizes) == 2 * len(corpus) and max(shard_sizes) <= 600

    queries_df = make_codes_df(spark, corpus[::50], 24)
    codes_df = queries_df.select("code", F.lit(24).alias("bound"))
    single_block_df, multi_block_df = (
        index.probe(codes_df, range(2), n_blocks) for n_blocks in (1, 3)
    )
    upstream_plan = (
        get_executed_plan(multi_block_df).partition("MapInArrow")[2].partition("\n")[2]
    )
    # Only the queries and the small cell table are scanned before the tasks open their shards.
    assert sorted(
        re.findall(r"Scan (?:parquet |ExistingRDD)?\[(\w+)", upstream_plan)
    ) == ["code", "table"]
    assert collect_multiset(single_block_df) == collect_multiset(multi_block_df)
    assert sorted(collect_rows(index.search(queries_df))) == brute_force_knn(
        corpus[::50], corpus, 3
    )


def test_sign_code_handles_edge_case_vectors(spark):
    vectors = [[1.0, -1.0, 0.0, 2.0], [None, float("nan"), 1.0], [], None, [1.0] * 70]
    df = spark.createDataFrame(
        pa.table({"vector": pa.array(vectors, pa.list_(pa.float32()))})
    )
    assert collect_rows(df, sign_code("vector", 66).alias("code")) == [
        ((9, 0),),
        ((4, 0),),
        ((0, 0),),
        (None,),
        ((-1, 3),),
    ]


def test_nearest_embeddings_has_full_recall(spark, medium_dir):
    columns, expected = run_sql(
        queries.NEAREST_EMBEDDINGS_SQL, medium_dir, "embeddings"
    )
    neighbors_df = queries.nearest_embeddings(spark, medium_dir)
    assert (
        neighbors_df.columns == columns
        and expected
        and sorted(collect_rows(neighbors_df)) == sorted(expected)
    )
