"""Test source mixing against exact fractional targets and the words of the input documents."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import groupby

import numpy as np
import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.mixing import MixtureConfig, mix_sources
from shelfwatch.session import overriding
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    uses_python_udf,
    words,
)
from tests.support import collect_multiset, collect_rows, read_table_rows

INPUT_DOCS = [
    *edge_case_documents(),
    (20, "", None, "wordless"),
    *(
        (
            100 + n,
            generate_text(n, 5 * n),
            None,
            ["a", "B", "\uff5e", "😀", None][n % 5],
        )
        for n in range(150)
    ),
]
PLACEMENT_COLUMNS = ("source_key.source", "offset", "size", "document.doc_id")
RECIPE = queries.MIX_RECIPE._replace(block_words=16, shard_blocks=64)


def expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, remaining = {}, Fraction(3, 2) * sum(source_sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped = {
            source: 2 * source_sizes[source]
            for source, share in shares.items()
            if share > 2 * source_sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining = targets | capped, remaining - sum(capped.values())
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def check_usage(usage, input_rows):
    source_sizes, sampled_words = Counter(), Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = expected_targets(source_sizes)
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        (doc_id, len(words(text)), source) for doc_id, text, _, source in input_rows
    )
    for row in usage:
        assert row.source_size == source_sizes[
            row.source
        ] and row.target == pytest.approx(float(targets[row.source]))
        assert abs(sampled_words[row.source] - row.target) <= 0.5
        full_epochs = sampled_words[row.source] // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(2, full_epochs + 1) * row.size


@pytest.fixture(scope="module")
def mixture(spark):
    return mix_sources(documents(spark, INPUT_DOCS), RECIPE)


def test_each_source_meets_its_target(mixture):
    check_usage(mixture.usage().collect(), INPUT_DOCS)
    assert not uses_python_udf(mixture.documents())


def test_blocks_are_full_and_shards_are_multinomial_draws(mixture):
    shards = defaultdict(dict)
    partial_blocks = Counter()
    for block in mixture.blocks().collect():
        assert shards[block.shard].setdefault(block.slot, block) is block
        partial_blocks[block.source] += (
            sum(len(words(part.text)) for part in block.parts) != 16
        )
    assert max(partial_blocks.values()) <= 3 and all(
        sorted(slots) == list(range(len(slots))) for slots in shards.values()
    )
    counts = [
        sum(block.source == "b" for block in slots.values())
        for slots in shards.values()
        if len(slots) == 64
    ]
    proportion = np.mean(counts) / 64
    assert len(counts) > 80 and np.var(counts) == pytest.approx(
        64 * proportion * (1 - proportion), rel=0.4
    )


def test_word_level_slot_replay_matches_usage_and_row_order(mixture):
    streams = defaultdict(list)
    word_slots = defaultdict(dict)
    for source, offset, size, doc_id in sorted(
        collect_rows(mixture.packed, *PLACEMENT_COLUMNS), key=lambda row: row[1:3]
    ):
        assert offset == len(streams[source])
        streams[source] += [
            ((source, offset, doc_id), word_index) for word_index in range(size)
        ]
    for slot in mixture.slots.collect():
        for doc_key, word_index in streams[slot.source_key.source][
            16 * slot.block_no :
        ][: slot.block_size]:
            word_slots[doc_key, slot.epoch][word_index] = slot.shard, slot.slot

    sampled_words, spans = Counter(), []
    for ((_, offset, doc_id), _), slot_by_word in word_slots.items():
        sampled_words[doc_id] += len(slot_by_word)
        for _, span in groupby(
            enumerate(sorted(slot_by_word)), lambda pair: pair[1] - pair[0]
        ):
            (_, first_word), *rest = span
            spans.append((slot_by_word[first_word], offset, doc_id, len(rest) + 1))
    assert sampled_words == Counter(
        dict(collect_rows(mixture.usage().groupBy("doc_id").sum("taken")))
    )
    mixed_sizes = [
        (doc_id, len(words(text)))
        for doc_id, text in collect_rows(mixture.documents(), "doc_id", "text")
    ]
    assert mixed_sizes == [span[2:] for span in sorted(spans)] and len(spans) > len(
        word_slots
    )


def test_mixed_documents_are_contiguous_spans_matching_usage(mixture):
    mixed_df = mixture.documents()
    sampled_words = Counter()
    originals = defaultdict(list)
    for doc_id, text, *_ in INPUT_DOCS:
        originals[doc_id].append(text)
    for doc_id, text in collect_rows(mixed_df, "doc_id", "text"):
        sampled_words[doc_id] += len(words(text))
        assert any(text in (original or "") for original in originals[doc_id])
    assert mixed_df.columns == mixture.docs.columns
    assert sampled_words == Counter(
        dict(collect_rows(mixture.usage().groupBy("doc_id").sum("taken")))
    )


def test_mixture_depends_on_seed_not_partitioning(spark, mixture):
    def collect_placements(mix):
        return collect_multiset(
            mix.pieces(), "shard", "slot", "document.doc_id", "first_word", "n_words"
        )

    docs = documents(spark, INPUT_DOCS[::-1]).repartition(5)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, shuffle_conf):
        actual = collect_placements(mix_sources(docs, RECIPE))
    assert (
        actual
        == collect_placements(mixture)
        != collect_placements(mix_sources(docs, RECIPE._replace(seed=1)))
    )


def test_named_weight_targets_are_capped_at_max_epochs(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 10), None, "a"),
            (2, generate_text(2, 30), None, None),
            (3, generate_text(3), None, "c"),
        ],
    )
    usage = mix_sources(
        docs, MixtureConfig({"a": 1, None: 1}, scale=5, max_epochs=3)
    ).usage()
    assert sorted(collect_rows(usage, "doc_id", "target", "taken")) == [
        (1, 30, 30),
        (2, 90, 90),
        (3, 0, 0),
    ]


def test_corpus_without_words_has_zero_usage(spark):
    assert collect_rows(mix_sources(documents(spark, [(1, None)]), RECIPE).usage()) == [
        (1, 0, 0, 0.0, 0, None)
    ]


def test_source_mix_query_on_sample_corpus(spark, medium_dir):
    input_rows = [
        (doc["doc_id"], doc["text"], None, doc["source"])
        for doc in read_table_rows(medium_dir, "documents")
    ]
    check_usage(queries.source_mix(spark, medium_dir).collect(), input_rows)
