"""Test that shards contain every token once, are ordered only by the shuffle key, and can be read from any slot."""

from collections import Counter, defaultdict
from hashlib import sha256
from math import isqrt
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shelfwatch.llm import queries, token_shards
from shelfwatch.llm.byte_bpe import make_vocabulary
from shelfwatch.llm.permutation import permute
from shelfwatch.llm.tasks.shard_files import Manifest, read_sequences
from shelfwatch.llm.token_shards import write_training_shards
from shelfwatch.session import overriding
from shelfwatch.sources.folders import publish_table
from tests.llm.support import (
    documents,
    library_encoder,
    edge_case_documents,
    generate_text,
)
from tests.support import make_df, collect_rows, read_table_rows

INPUT_DOCS = [
    *edge_case_documents(),
    *((100 + i, generate_text(i, i)) for i in range(100)),
]
SHARD_LAYOUT = {"sequence_length": 128, "sequences_per_shard": 100}


def read_shard_bytes(shard_dir):
    return {path.name: path.read_bytes() for path in Path(shard_dir).glob("*.bin")}


@pytest.fixture(scope="module")
def written(spark, vocabulary, tmp_path_factory):
    shard_dir = str(tmp_path_factory.mktemp("shards"))
    return shard_dir, sorted(
        write_training_shards(
            documents(spark, INPUT_DOCS), vocabulary, shard_dir, **SHARD_LAYOUT
        ).collect()
    )


def test_permutations_are_bijective_and_depend_on_key(spark):
    sizes = [*range(1, 40), 1024, 1025, 5000]
    df = make_df(
        spark, [(key, size) for key in (1, 2) for size in sizes], "key int, size bigint"
    )
    df = df.withColumn("index", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
    permutations = defaultdict(list)
    for key, size, _, slot in sorted(
        collect_rows(
            df.withColumn("slot", permute(*map(F.col, ("index", "size", "key"))))
        )
    ):
        permutations[key, size].append(slot)
    assert all(
        sorted(permutation) == list(range(size))
        for (_, size), permutation in permutations.items()
    )
    assert (
        np.abs(
            np.corrcoef([range(5000), permutations[1, 5000], permutations[2, 5000]])
            - np.eye(3)
        ).max()
        < 0.06
    )


def test_shards_round_trip_every_document(written, vocabulary):
    shard_dir, index = written
    sequences = list(read_sequences(shard_dir))
    assert (
        [row.slot for row in index]
        == list(range(len(sequences)))
        != [row.sequence_no for row in index]
    )
    unshuffled_index = sorted(index, key=lambda row: row.sequence_no)
    stream = np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in unshuffled_index]
    )
    actual = np.split(stream, np.flatnonzero(stream == vocabulary.size) + 1)[:-1]
    expected = Counter(
        (*library_encoder(vocabulary)(text or ""), vocabulary.size)
        for _, text, *_ in INPUT_DOCS
    )
    assert Counter(tuple(ids.tolist()) for ids in actual) == expected
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, *_ in INPUT_DOCS
    }


def test_index_has_fixed_stride_and_reads_resume_from_any_slot(written):
    shard_dir, index = written
    files = read_shard_bytes(shard_dir)
    assert len(files) > 3 and {len(files[name]) for name in sorted(files)[:-1]} == {
        100 * 256
    }
    assert all(
        sha256(files[row.shard][row.byte_offset :][:256]).hexdigest() == row.sha256
        for row in index
    )
    for slot in (99, 100, 257, len(index)):
        assert [sha256(ids).hexdigest() for ids in read_sequences(shard_dir, slot)] == [
            row.sha256 for row in index[slot:]
        ]


def test_order_depends_on_key_not_partitioning(spark, written, vocabulary, tmp_path):
    docs = documents(spark, INPUT_DOCS[::-1]).repartition(3)
    with overriding(spark, {"spark.sql.shuffle.partitions": "9"}):
        write_training_shards(docs, vocabulary, f"{tmp_path}/same", **SHARD_LAYOUT)
    write_training_shards(docs, vocabulary, f"{tmp_path}/other", key=1, **SHARD_LAYOUT)
    assert (
        read_shard_bytes(f"{tmp_path}/same")
        == read_shard_bytes(written[0])
        != read_shard_bytes(f"{tmp_path}/other")
    )


def test_slots_match_reference_feistel_network_with_cycle_walking(written):
    _, index = written
    radix = isqrt(len(index)) + 1

    def encrypt(value):
        high, low = divmod(value, radix)
        for round_no in range(1, 9):
            digest = 42
            for hash_input, n_bytes in ((0, 4), (round_no, 4), (low, 8)):
                digest = xxhash.xxh64_intdigest(
                    hash_input.to_bytes(n_bytes, "little"), digest
                )
            high, low = low, (high + digest - (digest >> 63 << 64)) % radix
        return high * radix + low

    for row in index:
        slot = encrypt(row.sequence_no)
        while slot >= len(index):
            slot = encrypt(slot)
        assert slot == row.slot


def test_interrupted_write_caches_nothing_and_can_be_retried(
    spark, written, vocabulary, tmp_path
):
    def publish_then_fail(*args):
        publish_table(*args)
        assert set(spark._jsc.getPersistentRDDs()) <= cached_before
        raise InterruptedError

    cached_before = set(spark._jsc.getPersistentRDDs())
    with patch.object(token_shards, "publish_table", publish_then_fail), pytest.raises(
        InterruptedError
    ):
        write_training_shards(
            documents(spark, INPUT_DOCS), vocabulary, str(tmp_path), **SHARD_LAYOUT
        )
    (tmp_path / "shard-00000001.bin").write_bytes(b"half")
    with pytest.raises(FileExistsError, match="layout"):
        write_training_shards(
            documents(spark, INPUT_DOCS),
            vocabulary,
            str(tmp_path),
            key=1,
            **SHARD_LAYOUT,
        )
    index = write_training_shards(
        documents(spark, INPUT_DOCS), vocabulary, str(tmp_path), **SHARD_LAYOUT
    )
    assert (
        read_shard_bytes(tmp_path) == read_shard_bytes(written[0])
        and sorted(index.collect()) == written[1]
    )


def test_large_vocabulary_uses_four_byte_token_ids(spark, tmp_path):
    large_vocabulary = make_vocabulary(
        {**{bytes([byte]): byte for byte in range(256)}, b"ab": 70_000}
    )
    write_training_shards(
        documents(spark, [(1, "abc")]),
        large_vocabulary,
        str(tmp_path),
        sequence_length=4,
    )
    assert [ids.tolist() for ids in read_sequences(str(tmp_path))] == [
        [70_000, 99, 70_001, 70_001]
    ]


def test_empty_input_writes_no_shards_and_existing_output_raises(
    spark, vocabulary, tmp_path
):
    assert not collect_rows(
        write_training_shards(documents(spark, []), vocabulary, str(tmp_path))
    )
    assert Manifest.load(str(tmp_path)).n_sequences == 0 and not read_shard_bytes(
        tmp_path
    )
    with pytest.raises(FileExistsError):
        write_training_shards(documents(spark, INPUT_DOCS), vocabulary, str(tmp_path))


def test_training_shards_query_writes_all_tokens(spark, small_dir, vocabulary):
    n_tokens = sum(
        len(library_encoder(vocabulary)(doc["text"])) + 1
        for doc in read_table_rows(small_dir, "documents")
    )
    assert (
        sum(
            n
            for (n,) in collect_rows(
                queries.training_shards(spark, small_dir), "n_tokens"
            )
        )
        == n_tokens
    )
