"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes all rows of ``docs``. Its output is
written to Parquet and read back as the next stage's input, so losing an executor recomputes at most part
of one stage. Every stage except the last preserves the columns of ``docs``, including extra ones.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import byte_bpe, language_id, mixing, queries, secret_scan, simhash
from shelfwatch.llm.tables import read_documents
from shelfwatch.scratch import store
from shelfwatch.sources.folders import HadoopFolder, publish_table


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the detected language and drop documents whose language cannot be identified.

    Null texts and texts with no letters are dropped. The model is trained on the rows that have a
    ``lang`` label. If there are none, it raises ``ValueError`` instead of dropping every document.
    """
    return language_id.filter_identified_languages(
        docs, language_id.LanguageModel.fit(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact every detected secret. No rows are dropped, and null text stays null."""
    return _with_char_count(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size, in sampling order. Rows with no words are dropped.

    A document is used at most twice. If it is partially sampled, each contiguous span becomes a separate row.
    """
    return _with_char_count(mixing.mix_sources(docs, queries.MIX_RECIPE).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` (none for null text), with digests of the ids and the decoded text."""
    vocabulary = byte_bpe.load_vocabulary(queries.VOCABULARY_FILE)
    return queries.with_token_digests(byte_bpe.encode_and_decode(docs, vocabulary))


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take ``<sf_dir>/documents.parquet`` through all stages."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages like ``run``, checkpointing each stage's output to ``<output_dir>/<stage name>``.

    Output is published only when complete. After an interruption, the same call resumes at the first
    stage with no output and recomputes all later stages. Use a separate ``output_dir`` for each input dataset.
    """
    folder = HadoopFolder(spark, output_dir)
    docs = read_documents(spark, sf_dir)
    is_finished = True
    for name, stage in STAGES:
        is_finished = is_finished and folder.exists(name)
        if not is_finished:
            publish_table(stage(spark, docs, sf_dir), output_dir, name)
        docs = spark.read.parquet(f"{folder.path}/{name}")
    return docs
