"""Test compression-based language identification against held-out labels."""

import re
import zlib
from itertools import batched, permutations

import pytest
import zstandard

from shelfwatch.llm import queries
from shelfwatch.llm.language_id import (
    LanguageModel,
    identify_languages,
    filter_identified_languages,
)
from shelfwatch.llm.tasks.compression import COMPRESSION_LEVEL, CHUNK_BYTES
from tests.llm.support import (
    SYLLABLES,
    documents,
    edge_case_documents,
    generate_text,
    write_documents,
)
from tests.support import collect_multiset, collect_rows, read_table_rows

LANGUAGE_PAIRS = list(permutations(SYLLABLES, 2))
TRAINING_DOCS = [
    (100 + i, generate_text(100 + i, 200, lang), lang)
    for i, lang in enumerate([*SYLLABLES] * 12)
]


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(documents(spark, TRAINING_DOCS))


def test_held_out_accuracy(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert {row.doc_id for row in held_out} == set(filter(is_held_out, labels)) and len(
        predictions
    ) == len(labels)
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )
    assert sum(row.rejected for row in predictions) <= 0.02 * len(predictions)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, text, "leaked" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in TRAINING_DOCS
    ]
    predictions_df = queries.document_languages(spark, write_documents(tmp_path, rows))
    assert dict(collect_rows(predictions_df, "doc_id", "lang_pred")) == {
        doc_id: lang for doc_id, _, lang in TRAINING_DOCS
    }


def test_edge_case_rows(spark, model):
    predictions = collect_rows(
        identify_languages(documents(spark, edge_case_documents()), model)
    )
    assert len(predictions) == len(edge_case_documents())
    assert {row for row in predictions if row[1] == "und"} == {
        (n, "und", 0.0, True) for n in (1, 2, 3, None, -(2**63))
    }
    assert [
        (lang, rejected) for n, lang, _, rejected in predictions if n in (6, 7, 8)
    ] == [("north", False)] * 4


def test_classifies_on_full_text_and_rejects_unknown_script(spark, model):
    docs_df = documents(
        spark,
        [
            (
                1,
                generate_text(1, 2000) + generate_text(2, 6000, "south").upper(),
                "north",
            ),
            (2, "これは 何語 ですか"),
        ],
    )
    filtered_df = filter_identified_languages(docs_df, model)
    assert filtered_df.columns == docs_df.columns and collect_rows(
        filtered_df, "doc_id", "lang", "verdict"
    ) == [(1, "south", "extra")]


def test_tie_predicts_alphabetically_first_language_and_is_rejected(spark):
    tied_model = LanguageModel(
        {"b": generate_text(1).encode(), "a": generate_text(1).encode()}
    )
    assert collect_rows(
        identify_languages(documents(spark, [(1, generate_text(2))]), tied_model)
    ) == [(1, "a", 0.0, True)]


def test_fit_ignores_partitioning_duplicates_and_shared_passages(spark, model):
    with_footer = [
        (doc_id, f"{text}.Shared footer", lang) for doc_id, text, lang in TRAINING_DOCS
    ]
    rows = [
        *reversed(with_footer),
        *[with_footer[0]] * 50,
        (1, None, "north"),
        (2, "Text", None),
        (3, "42", "none"),
    ]
    assert LanguageModel.fit(documents(spark, rows).repartition(5)) == model


def test_single_language_empty_model_and_empty_input(spark, model):
    docs_df = documents(spark, [(1, generate_text(1))])
    single_lang_model = LanguageModel({"north": model.dictionaries["north"]})
    assert collect_multiset(
        identify_languages(docs_df, single_lang_model), "lang_pred", "rejected"
    ) == {("north", False): 1}
    assert collect_rows(
        identify_languages(docs_df, LanguageModel.fit(docs_df.limit(0)))
    ) == [(1, "und", 0.0, True)]
    assert not collect_rows(identify_languages(docs_df.limit(0), model))
    with pytest.raises(ValueError, match="No language"):
        filter_identified_languages(docs_df, LanguageModel.fit(docs_df))


def test_rare_languages_do_not_degrade_accuracy(spark, medium_dir, tmp_path):
    rows = [
        (doc["doc_id"], doc["text"], doc["lang"])
        for doc in read_table_rows(medium_dir, "documents")
    ]
    rare_rows = [
        (-n, f"{generate_text(n, 6, 'east')}.", f"rare{n}") for n in range(1, 300)
    ]
    predictions_df = queries.document_languages(
        spark, write_documents(tmp_path, rows + rare_rows)
    )
    predictions = {row.doc_id: row for row in predictions_df.collect()}
    correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, _, lang in rows
        if is_held_out(doc_id)
    ]
    assert sum(correct) >= 0.97 * len(correct) and sum(
        predictions[row[0]].rejected for row in rows
    ) <= 0.02 * len(rows)
    rare_correct = [
        predictions[doc_id].lang_pred == lang
        for doc_id, _, lang in rare_rows
        if not is_held_out(doc_id)
    ]
    assert len(rare_correct) > 200 and sum(rare_correct) >= 0.97 * len(rare_correct)


def test_fit_falls_back_to_shared_passages(spark):
    docs_df = documents(spark, [(1, "Hello world", "en"), (2, "Hello world", "de")])
    assert (
        collect_rows(
            identify_languages(docs_df, LanguageModel.fit(docs_df)),
            "lang_pred",
            "rejected",
        )
        == [("de", True)] * 2
    )


def test_training_sample_is_bounded_with_null_ids(spark):
    docs_df = documents(spark, [(None, f"text{'x' * n}", "north") for n in range(100)])
    assert (
        len(
            LanguageModel.fit(docs_df, docs_per_language=10)
            .dictionaries["north"]
            .split()
        )
        == 10
    )


def test_predictions_match_brute_force_compression(spark, model):
    def get_compressed_size(text, content):
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=COMPRESSION_LEVEL)
        compressor = zstandard.ZstdCompressor(
            level=COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
        )
        data = " ".join(re.findall(r"[^\W\d]+", text.lower())).encode()
        return sum(
            len(compressor.compress(bytes(chunk)))
            for chunk in batched(data, CHUNK_BYTES)
        )

    texts = [
        f"{generate_text(n, 3 * n + 1, lang_a)} 7 {generate_text(n, 40, lang_b)}"
        for n in range(0, 200, 9)
        for lang_a, lang_b in LANGUAGE_PAIRS
    ]
    for doc_id, *prediction in collect_rows(
        identify_languages(documents(spark, list(enumerate(texts))), model)
    ):
        sizes = [
            (get_compressed_size(texts[doc_id], content), lang)
            for lang, content in model.dictionaries.items()
        ]
        (best_size, lang), (second_size, _), _ = sorted(sizes)
        assert prediction == [
            lang,
            pytest.approx(1 - best_size / second_size),
            100 * best_size > 99 * second_size,
        ]
