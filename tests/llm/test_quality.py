"""Test counts against SQL, the binomial bound against integer arithmetic, and false rejection rates by simulation."""

import random
from collections import Counter
from itertools import accumulate, takewhile
from math import comb

from pyspark.sql import functions as F

from shelfwatch.llm import queries
from shelfwatch.llm.quality import (
    RiskBound,
    binomial_tolerance_rank,
    apply_cutoffs,
    evaluate_quality,
    compute_quality_metrics,
    select_cutoffs,
)
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    run_sql,
    uses_python_udf,
    add_conflicting_columns,
    words,
    write_documents,
)
from tests.support import collect_multiset, make_df, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    counts = (
        len(tokens),
        len("".join(tokens)),
        sum(map("".join(tokens).count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return *counts, len(repeated), len(tokens) < 50 or 2 * len(repeated) > len(tokens)


def test_metrics_match_reference_on_random_and_edge_case_texts(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["a", "b", "😀#", "<|>", "\xa0", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [text for _, text, *_ in edge_case_documents()] + [
        "".join(rng.choices(fragments, k=n)) for n in range(400)
    ]
    input_rows = list(
        enumerate(
            [
                *texts,
                "a a a a",
                "x y z " * 10_000,
                generate_text(1, 1023) + " \n" + generate_text(1, 1026),
            ]
        )
    )
    columns, expected = run_sql(
        queries.QUALITY_COUNTS_SQL, write_documents(tmp_path, input_rows), "documents"
    )
    assert sorted(expected) == [
        (doc_id, *reference_counts(text)) for doc_id, text in input_rows
    ]
    assert collect_multiset(
        compute_quality_metrics(documents(spark, input_rows)), *columns
    ) == Counter(expected)
    long_doc_metrics_df = compute_quality_metrics(
        documents(spark, input_rows * 2), long_bytes=0
    )
    assert collect_multiset(long_doc_metrics_df, *columns) == Counter(
        expected * 2
    ) and not uses_python_udf(long_doc_metrics_df)


def test_binomial_bound_is_exact(spark):
    def exact_rank(n):
        tails = accumulate(comb(n, k) * 19 ** (n - k) for k in range(n + 1))
        return len(list(takewhile((20**n // 80).__ge__, tails)))

    sizes = [0, 1, 85, 86, 200, 1000, 20_000]
    sizes_df = make_df(spark, [(n,) for n in sizes], "n bigint")
    assert collect_rows(
        sizes_df, binomial_tolerance_rank(F.col("n"), 0.05, 1 / 80).alias("blocks")
    ) == [(exact_rank(n),) for n in sizes]


def test_false_rejection_rate_is_bounded_in_every_stratum(spark):
    # Bad documents overlap good ones on two metrics and have a higher weight, so only the bound limits the cutoffs.
    metrics_df = spark.range(200_000).selectExpr(
        "id AS doc_id",
        "nullif(id % 20, 0) AS stratum",
        "CAST(pmod(hash(id, 0), 2) AS int) AS quality",
        "1000L AS n_words",
        "5000L AS word_chars",
        "pmod(xxhash64(id, 1), 2000) + 500 * (1 - quality) AS n_symbols",
        "0L AS n_dup_lines",
        "pmod(xxhash64(id, 2), 400) + 100 * (1 - quality) AS n_repeat_words",
        "false AS base_failed",
    )
    cutoffs = select_cutoffs(
        metrics_df,
        metrics_df.where("doc_id < 30000"),
        RiskBound(false_rejection=0.1, good_worth=0.1),
    )
    holdout_df = apply_cutoffs(metrics_df.where("doc_id >= 30000"), cutoffs)
    rates = collect_rows(
        holdout_df.groupBy("stratum", "quality").agg(
            F.avg((~F.col("kept")).cast("int"))
        )
    )
    assert len(rates) == 40 and all(
        0 < rate <= 0.1 if is_good else rate > 0.4 for _, is_good, rate in rates
    )


def test_more_strata_require_more_labels_per_stratum(spark):
    noisy_text = " ".join(f"{word}#$%" for word in generate_text(1).split())
    input_rows = [(doc_id, generate_text(doc_id), "north") for doc_id in range(65)]
    input_rows += [(100, noisy_text, "north"), (101, generate_text(1), "south")]
    labels = [(doc_id, int(doc_id != 100)) for doc_id, *_ in input_rows]

    def collect_rejected(label_rows):
        verdicts_df = evaluate_quality(
            documents(spark, input_rows), make_df(spark, label_rows, LABELS_SCHEMA)
        )
        return collect_rows(verdicts_df.where("NOT kept"), "doc_id", "failed_rules")

    assert collect_rejected(labels[:-1]) == [(100, ("symbols",))]
    assert collect_rejected(labels * 3) == []


def test_handles_edge_case_documents_and_labels(spark):
    labels = add_conflicting_columns(
        make_df(spark, [(7, 1), (7, 0), (None, 1), (8, None), (9, 5)], LABELS_SCHEMA)
    )
    verdicts_df = evaluate_quality(documents(spark, edge_case_documents()), labels)
    assert collect_multiset(verdicts_df, "doc_id", "kept") == Counter(
        (n, len(text or "") > 100) for n, text, *_ in edge_case_documents()
    )
    assert not collect_rows(evaluate_quality(documents(spark, []), labels.limit(0)))


def test_quality_verdicts_query_on_sample_corpus(spark, medium_dir):
    verdicts_df = queries.quality_verdicts(spark, medium_dir)
    columns, expected = run_sql(queries.QUALITY_COUNTS_SQL, medium_dir, "documents")
    assert collect_multiset(verdicts_df, *columns) == Counter(
        expected
    ) and not uses_python_udf(verdicts_df)
    labels = {
        label["doc_id"]: label["quality"]
        for label in read_table_rows(medium_dir, "labels")
    }
    cutoff_rejections = Counter(
        labels.get(row.doc_id)
        for row in verdicts_df.where("NOT kept AND NOT base_failed").collect()
    )
    assert (
        cutoff_rejections[0] >= 10
        and cutoff_rejections[1] <= 2
        and not collect_rows(verdicts_df.where("kept AND base_failed"))
    )
