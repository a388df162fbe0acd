"""Test that each stage's output feeds the next, using a corpus with injected cases. The credential is fake."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwatch.scratch import store
from tests.llm.support import (
    SYLLABLES,
    documents,
    library_encoder,
    edge_case_documents,
    generate_text,
    words,
    write_documents,
)
from tests.support import collect_multiset, collect_rows

CLEAN_DOCS = [
    (100 + n, generate_text(100 + n, 400, lang), lang, f"source{n % 2}")
    for n, lang in enumerate([*SYLLABLES] * 10)
]
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1], "north", "source0"),
    (201, CLEAN_DOCS[0][1].upper().replace(" ", "  "), "north", "source1"),
    (202, f"{generate_text(202)} password = Zq8RmT4vWx2L", "north", "source0"),
]


def test_each_stage_produces_expected_output(spark, vocabulary):
    docs = documents(
        spark, [*CLEAN_DOCS, *INJECTED_DOCS, *edge_case_documents()]
    ).selectExpr("*", "0L AS n_chars")
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], ""), name))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    identified, deduplicated, redacted, mixed = (
        collect_multiset(result, "doc_id", "text") for result in results[1:-1]
    )

    assert all(row[:2] in identified for row in CLEAN_DOCS + INJECTED_DOCS) and all(
        text.strip() for _, text in identified
    )
    assert sorted(doc_id for doc_id, _ in (identified - deduplicated).elements()) == [
        7,
        8,
        200,
        201,
    ]
    assert list(deduplicated - redacted) == [INJECTED_DOCS[2][:2]]
    assert list(redacted - deduplicated) == [
        (202, f"{generate_text(202)} password = [REDACTED]")
    ]
    words_before, words_after = (
        sum(len(words(text)) for _, text in stage.elements())
        for stage in (redacted, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 4 and max(mixed.values()) == 2
    assert not collect_rows(results[-2].where("n_chars != length(text)"))
    encoder = library_encoder(vocabulary)
    assert collect_multiset(results[-1], "doc_id", "ids") == Counter(
        (n, tuple(encoder(text))) for n, text in mixed.elements()
    )


def test_empty_input(spark, tmp_path):
    assert not collect_rows(corpus_pipeline.run(spark, write_documents(tmp_path, [])))


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    data_dir = write_documents(tmp_path, [(1, "raw", "north", "a")])

    def run_pipeline(*suffixes):
        """Run the pipeline with stub stages that each append a suffix to the text."""
        stubs = [
            lambda _, docs, __, suffix=suffix: docs.withColumn(
                "text", F.concat("text", suffix)
            )
            for suffix in suffixes
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", list(zip("abc", stubs)))
        return collect_rows(
            corpus_pipeline.run_resumable(spark, data_dir, f"{tmp_path}/out"), "text"
        )

    with pytest.raises(PySparkException, match="stopped"):
        run_pipeline(
            F.lit(" a1"), F.raise_error("stopped").cast("string"), F.lit(" c1")
        )
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["a"]
    assert run_pipeline(F.lit(" a2"), F.lit(" b2"), F.lit(" c2")) == [("raw a1 b2 c2",)]
    assert run_pipeline(F.lit(" a3"), F.lit(" b3"), F.lit(" c3")) == [("raw a1 b2 c2",)]


def test_resumable_run_writes_every_stage_for_empty_input(spark, tmp_path):
    assert not collect_rows(
        corpus_pipeline.run_resumable(
            spark, write_documents(tmp_path, []), f"{tmp_path}/out"
        )
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == dict(
        corpus_pipeline.STAGES
    ).keys()
