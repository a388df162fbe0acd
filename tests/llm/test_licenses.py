"""Test the license classifier on notices outside its training set."""

import re
import zlib
from importlib import metadata
from pathlib import Path

import numpy as np
import pytest

from shelfwatch.llm import license_texts, queries
from shelfwatch.llm.licenses import (
    N_FEATURES,
    UNKNOWN,
    LicenseModel,
    scan_licenses,
    standard_notices,
)
from tests.llm.support import (
    documents,
    edge_case_documents,
    generate_text,
    uses_python_udf,
)
from tests.support import get_executed_plan, make_df, collect_rows, read_table_rows

# Synthetic license notices and hard negatives.
HELD_OUT_NOTICES = {
    "This project is available under the MIT licence.": "mit",
    "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software.": "mit",
    'Use of the code is governed by the Apache License 2.0 (the "License").': "apache",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted if": "bsd",
    "The program is free software under the GNU General Public License v2 or later.": "gpl",
    "Our library comes under the GNU Lesser General Public License, version 2.1.": "lgpl",
    "The server is published under the GNU Affero General Public License.": "agpl",
    "Covered by the Mozilla Public License 1.1.": "mpl",
    "Text is available under CC BY-SA 3.0.": "cc-by-sa",
    "Photo: CC BY-NC-ND 2.0": "cc-by-nc",
    "Shared under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Copyright 2020 Salt Road Press. ALL RIGHTS RESERVED.": "proprietary",
    "Licensed under the Harbor Community License.": UNKNOWN,
    "Released under the Eclipse Public License 1.0.": UNKNOWN,
    "Fishing here needs a license from the general office.": UNKNOWN,
    "The MPL cricket season opens in May.": UNKNOWN,
    "This code is not licensed under the GPL.": UNKNOWN,
    "Unlike the GNU General Public License, our terms are short.": UNKNOWN,
    "Ich gehe mit dem Hund und mit der Katze.": UNKNOWN,
}
# Debian-based systems ship full license texts in this directory. Their labels are keyed by file name prefix.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FULL_TEXT_LABELS = {
    "Apache": "apache",
    "Artistic": UNKNOWN,
    "BSD": "bsd",
    "CC0": "public-domain",
    "GFDL": UNKNOWN,
    "GPL": "gpl",
    "LGPL": "lgpl",
    "MPL": "mpl",
}
# Existing test dependencies, mapped to the family of their bundled license.
PACKAGE_LICENSES = {
    "pytest": "mit",
    "tiktoken": "mit",
    "xxhash": "bsd",
    "zstandard": "bsd",
}
SAMPLE_NOTICES = {
    "GNU General": "gpl",
    "All rights reserved": "proprietary",
    "CC BY-NC": "cc-by-nc",
    "MIT License": "mit",
    "Apache License": "apache",
}


@pytest.fixture(scope="module")
def model(spark):
    return LicenseModel.fit(
        standard_notices(spark),
        documents(spark, edge_case_documents()),
        max_background=500,
    )


def test_classifies_unseen_notices_standalone_and_after_prose(spark, model):
    texts = [
        *HELD_OUT_NOTICES,
        *(f"{generate_text(1, 300)}\n{notice}" for notice in HELD_OUT_NOTICES),
    ]
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), model)
    actual = {
        texts[doc_id][-120:]: family
        for doc_id, family in collect_rows(scanned_df, "doc_id", "license")
    }
    assert actual == dict(
        zip((text[-120:] for text in texts), [*HELD_OUT_NOTICES.values()] * 2)
    )
    assert not uses_python_udf(scanned_df) and "Exchange" not in get_executed_plan(
        scanned_df
    )


def test_prediction_is_confirmed_only_by_template_match(spark, model):
    docs_df = documents(
        spark, [(1, "Released under the MIT License.\n\nAll rights reserved.")]
    )
    (result,) = scan_licenses(
        docs_df, model, {"mit": ["MIT License"], "proprietary": ["Trade secret"]}
    ).collect()
    assert [
        (finding.paragraph_no, finding.family, finding.confirmed)
        for finding in result.findings
    ] == [
        (0, "mit", True),
        (1, "proprietary", False),
    ]
    assert (result.license, result.families) == ("mit", ["mit"])


def test_classifies_full_license_texts(spark, model):
    paths = {
        name: next(file for file in metadata.files(name) if file.name == "LICENSE")
        for name in PACKAGE_LICENSES
    }
    paths |= {
        path.name: path
        for prefix in FULL_TEXT_LABELS
        for path in SYSTEM_LICENSES_DIR.glob(f"{prefix}*")
    }
    docs_df = make_df(
        spark,
        [(name, path.read_text()) for name, path in paths.items()],
        "doc_id string, text string",
    )
    actual = collect_rows(
        scan_licenses(docs_df, model), "doc_id", "license", "families"
    )
    assert [row[:2] for row in actual] == [
        (name, (PACKAGE_LICENSES | FULL_TEXT_LABELS)[name.partition("-")[0]])
        for name in paths
    ]
    assert not any("proprietary" in families for *_, families in actual)


def test_probabilities_match_reference_softmax(spark, model):
    def classify(text):
        words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        ngrams = [*words, *map(" ".join, zip(words, words[1:]))]
        features = {
            zlib.crc32(ngram.encode()) % N_FEATURES for ngram in ngrams
        } & model.weights.keys()
        exp_logits = np.exp(
            np.sum([model.intercepts, *map(model.weights.get, features)], axis=0)
            / model.temperature
        )
        return model.families[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum()
        )

    texts = [*HELD_OUT_NOTICES, "", *(generate_text(n, 50) for n in range(20))]
    predictions_df = documents(spark, list(enumerate(texts))).select(
        model.classify("text").alias("guess")
    )
    assert collect_rows(predictions_df, "guess.*") == list(map(classify, texts))


def test_calibration_notices_are_excluded_from_training(model):
    notices = license_texts.labelled_notices()
    training, held_out = (
        {row["text"] for row in notices if row["held_out"] == flag}
        for flag in (False, True)
    )
    assert len(held_out) > 100 and not training & held_out
    assert (
        not {
            zlib.crc32(ngram) % N_FEATURES
            for ngram in (b"fall under", b"reuse", b"beer")
        }
        & model.weights.keys()
    )


def test_edge_case_rows(spark, model):
    rows = [
        *edge_case_documents(),
        *[(20, generate_text(1, 30_000) + ".\nReleased under the MIT License.")] * 2,
    ]
    actual = collect_rows(
        scan_licenses(documents(spark, rows), model), "doc_id", "license"
    )
    assert (
        len(actual) == len(rows)
        and [row for row in actual if row[1] != UNKNOWN] == [(20, "mit")] * 2
    )
    assert not collect_rows(scan_licenses(documents(spark, []), model))


def test_model_without_training_notices_predicts_unknown(spark):
    docs_df = documents(spark, [(1, "Released under the MIT License.")])
    empty_model = LicenseModel.fit(
        make_df(spark, [(None, "text"), ("mit", None)], "family string, text string"),
        docs_df,
    )
    assert collect_rows(scan_licenses(docs_df, empty_model), "license") == [(UNKNOWN,)]


def test_document_licenses_finds_sample_notices_without_false_positives(
    spark, medium_dir
):
    expected = {
        doc["doc_id"]: tuple(
            sorted(
                family
                for phrase, family in SAMPLE_NOTICES.items()
                if phrase in doc["text"]
            )
        )
        for doc in read_table_rows(medium_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            collect_rows(
                queries.document_licenses(spark, medium_dir), "doc_id", "families"
            )
        )
        == expected
    )
