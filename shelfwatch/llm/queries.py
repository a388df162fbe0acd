"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

Large outputs are returned as digests, so two runs are cheap to compare. Where SQL can express a result,
or the part that does not depend on a trained model, the equivalent DuckDB SQL follows the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import (
    byte_bpe,
    hamming_search,
    licenses,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_shards,
)
from shelfwatch.llm.language_id import LanguageModel, identify_languages
from shelfwatch.llm.tables import read_corpus_table, read_documents
from shelfwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    evaluate_on_unseen_hosts,
    filter_urls,
    label_by_rules,
)
from shelfwatch.scratch import materialize, scratch_folder

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIX_RECIPE = mixing.MixtureConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, training the tree model on the URLs that the rules label.

    ``held_out_accuracy`` is measured on unseen hosts and indicates how reliable verdicts are when no rule matches.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled = materialize(label_by_rules(pages, URL_RULES).dropna())
    accuracy = F.lit(evaluate_on_unseen_hosts(labelled).accuracy).cast("double")
    return (
        filter_urls(pages, URL_RULES, UrlModel.fit(labelled))
        .drop("url")
        .withColumn("held_out_accuracy", accuracy)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, by Hamming distance between sign bits."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    n_bits = vectors.agg(F.max(F.array_size("embedding"))).first()[0] or 1
    codes = vectors.select(
        F.col("vec_id").alias("id"),
        hamming_search.sign_code("embedding", n_bits).alias("code"),
    )
    return hamming_search.nearest_codes(
        codes.where(F.col("id") % 100 == 0), codes, n_bits, k=10
    )


NEAREST_EMBEDDINGS_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string([if(x > 0, '1', '0') FOR x IN embedding], '')::BIT AS code
    FROM embeddings WHERE embedding IS NOT NULL
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id, bit_count(xor(q.code, c.code))::INT AS distance
    FROM codes q, codes c WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank,
       neighbor_id, distance
FROM distances QUALIFY rank <= 10
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of them and flagging the rest as ``held_out``."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, LanguageModel.fit(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def with_token_digests(encoded_docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the token count, SHA-256 digests of the token ids and decoded bytes, and ``ids``."""
    return encoded_docs.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through the tokenizer and return its token count and digests."""
    encoded_docs = byte_bpe.encode_and_decode(
        read_documents(spark, data_dir), byte_bpe.load_vocabulary(VOCABULARY_FILE)
    )
    return with_token_digests(encoded_docs).drop("ids")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document."""
    docs = read_documents(spark, data_dir)
    return licenses.scan_licenses(
        docs, licenses.LicenseModel.fit(licenses.standard_notices(spark), docs)
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled token sequences to the shared scratch folder, and return the index."""
    docs = read_documents(spark, data_dir)
    vocabulary = byte_bpe.load_vocabulary(VOCABULARY_FILE)
    return token_shards.write_training_shards(
        docs, vocabulary, scratch_folder(spark, "token-shards")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    base_kinds = [kind.name for kind in secret_scan.BASE_SECRET_PATTERNS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("verdict", secret_scan.LIVE),
        count_findings("verdict", secret_scan.EXAMPLE),
        F.array_join("findings.verdict", ",").alias("verdicts"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject each document, using per-language thresholds calibrated on the labels."""
    labels = read_corpus_table(spark, data_dir, "labels")
    verdicts = quality.evaluate_quality(
        read_documents(spark, data_dir), labels, stratum="lang"
    )
    return verdicts.drop("stratum").withColumn(
        "failed_rules", F.array_join("failed_rules", ",")
    )


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT doc_id, place FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM twins, range(3) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mixture 1.5 times the size of the corpus."""
    return mixing.mix_sources(read_documents(spark, data_dir), MIX_RECIPE).usage()
