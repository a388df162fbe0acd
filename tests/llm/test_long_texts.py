"""Test that the operators process a 30 MB text in full on a small JVM heap. The embedded credential is fake."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from hashlib import sha256

import corpus_pipeline
from shelfwatch.llm.periodic_runs import find_periodic_runs
from shelfwatch.llm.quality import compute_quality_metrics
from shelfwatch.session import local_session
from tests.llm.support import SYLLABLES, generate_text, words, write_documents
from tests.support import collect_rows

PASSAGE = f"{generate_text(1, 2000)} password = Zq8RmT4vWx2L\n"
N_PASSAGES = 30_000_000 // len(PASSAGE)


def run_on_a_small_heap(data_dir):
    spark = local_session(2, {"spark.driver.memory": "1800m"})
    long_text_df = spark.read.parquet(f"{data_dir}/documents.parquet").where(
        "doc_id = 0"
    )
    try:
        return (
            collect_rows(
                compute_quality_metrics(long_text_df), "n_words", "n_repeat_words"
            ),
            collect_rows(find_periodic_runs(long_text_df), "runs.period"),
            collect_rows(
                corpus_pipeline.run(spark, data_dir).where("doc_id = 0"),
                "decoded_sha256",
            ),
        )
    finally:
        spark.stop()


def test_quality_metrics_periodic_runs_and_full_pipeline_on_small_heap(tmp_path):
    other_docs = [
        (n, generate_text(n, 400, lang), lang, "b")
        for n, lang in enumerate([*SYLLABLES] * 5, start=2)
    ]
    data_dir = write_documents(
        tmp_path, [(0, PASSAGE * N_PASSAGES, "north", "a"), *other_docs]
    )
    # Heap size is fixed at JVM startup, so run in a separate process.
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        counts, periods, digests = pool.submit(run_on_a_small_heap, data_dir).result()
    n_words = len(words(PASSAGE))
    assert counts == [(n_words * N_PASSAGES,) * 2] and periods == [((n_words,),)]
    redacted_text = PASSAGE.replace("Zq8RmT4vWx2L", "[REDACTED]") * N_PASSAGES
    assert (sha256(redacted_text.encode()).hexdigest(),) in digests
