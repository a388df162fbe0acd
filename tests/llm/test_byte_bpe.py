"""Test that BPE merge replay matches tiktoken's token ids and that decoding restores the text."""

import sys
from collections import Counter
from hashlib import sha256
from itertools import batched
from unittest.mock import patch

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import queries
from shelfwatch.llm.byte_bpe import decode, encode, make_vocabulary
from shelfwatch.llm.tasks import merge_replay
from shelfwatch.llm.tasks.merge_replay import decode_ids, encode_batches, encode_texts
from tests.llm.support import documents, library_encoder, edge_case_documents
from tests.support import (
    collect_multiset,
    get_executed_plan,
    collect_rows,
    read_table_rows,
)

TEXT_FRAGMENTS = [
    *"aazA1 \n\t\r\x00\x1c\x85\xa0'.!é中😀٣\u0301\u2003",
    "'s",
    "'ll",
    "'re",
    "the",
    "  ",
    "<|endoftext|>",
]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=20
    )
)
def test_edge_case_texts_match_tiktoken_and_round_trip(vocabulary, texts):
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary)
    assert ids.to_pylist() == list(map(library_encoder(vocabulary), texts))
    assert decode_ids(ids, vocabulary).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    st.lists(st.text("ab ", max_size=40)),
)
def test_arbitrary_merge_ranks_match_tiktoken(merges, texts):
    tokens = [bytes([byte]) for byte in range(256)] + [
        merge.encode() for merge in merges
    ]
    custom_vocab = make_vocabulary({token: rank for rank, token in enumerate(tokens)})
    texts += ["ab" * 9, "a" * 11, "aab" * 7]
    assert encode_texts(pa.array(texts), custom_vocab).to_pylist() == list(
        map(library_encoder(custom_vocab), texts)
    )


def test_pretokenization_matches_tiktoken_for_all_unicode_characters(vocabulary):
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(f"{char}'s a{char}'s\n\n{char} " for char in chunk)
        for chunk in batched(chars, 2000)
    ]
    batches = encode_batches([pa.record_batch({"text": texts})], vocabulary, 1 << 20)
    actual = (
        row.values.to_numpy().tolist() for batch in batches for row in batch["ids"]
    )
    assert [
        text[0]
        for text, ids in zip(texts, actual, strict=True)
        if ids != library_encoder(vocabulary)(text)
    ] == []


def encode_individually(texts, vocabulary):
    batches = (pa.record_batch({"text": [text]}) for text in texts)
    return [
        ids
        for batch in encode_batches(batches, vocabulary, 1000)
        for ids in batch["ids"].to_pylist()
    ]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join), max_size=8
    ),
    st.integers(0, 200),
)
def test_ids_are_independent_of_cache_size(vocabulary, texts, cache_bytes):
    texts += texts[::-1]
    with patch.object(merge_replay, "_REMEMBERED_BYTES", cache_bytes):
        assert encode_individually(texts, vocabulary) == list(
            map(library_encoder(vocabulary), texts)
        )


def test_merges_are_replayed_only_on_cache_misses(vocabulary, monkeypatch):
    monkeypatch.setattr(merge_replay, "_REMEMBERED_BYTES", len(" salt"))
    with patch.object(
        merge_replay, "_encode_chunks", wraps=merge_replay._encode_chunks
    ) as encode_spy:
        encode_individually([" salt road", " rime", " salt road rime"], vocabulary)
    replayed = [call.args[0].to_pylist() for call in encode_spy.call_args_list]
    assert replayed == [[b" salt", b" road"], [b" rime"], [b" road"]]


def test_very_long_word_and_whitespace_run_round_trip(vocabulary):
    texts = ["a" * 1_000_001, " " * 1_000_000 + "x"]
    ids = encode_texts(pa.array(texts), vocabulary)
    assert ids[0].as_py() == library_encoder(vocabulary)(texts[0])
    assert decode_ids(ids, vocabulary).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_in_small_batches_without_shuffle(spark, vocabulary):
    docs_df = documents(spark, edge_case_documents())
    reference_encoder = library_encoder(vocabulary)
    decoded_df = decode(encode(docs_df, vocabulary, slab_bytes=300), vocabulary)
    texts = [(doc_id, text or "") for doc_id, text, *_ in edge_case_documents()]
    assert collect_multiset(decoded_df) == Counter(
        (doc_id, tuple(reference_encoder(text)), text.encode())
        for doc_id, text in texts
    )
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert not collect_rows(decode(encode(docs_df.limit(0), vocabulary), vocabulary))


def test_unknown_ids_decode_to_null(vocabulary):
    ids = pa.array(
        [[64], [64, vocabulary.size], None, [-1], [], [None], [65]],
        pa.list_(pa.int32()),
    )
    assert decode_ids(ids, vocabulary).to_pylist() == [
        b"a",
        None,
        None,
        None,
        b"",
        None,
        b"b",
    ]


def test_token_digests_match_tiktoken_on_sample_corpus(spark, medium_dir, vocabulary):
    def compute_digests(doc):
        ids = library_encoder(vocabulary)(doc["text"])
        texts = (" ".join(map(str, ids)), doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert collect_multiset(queries.token_digests(spark, medium_dir)) == Counter(
        map(compute_digests, read_table_rows(medium_dir, "documents"))
    )
