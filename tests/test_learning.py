"""Tests that evaluate the models on held-out labels."""

import logging
from collections import Counter, defaultdict
from statistics import mean

import pytest

from shelfwatch.analysis.reasons import split_reasons
from shelfwatch.learning.column_targets import (
    mapping_agreement_rate,
    proposed_mappings,
    suggest_targets,
)
from shelfwatch.plans.models import (
    learn_entry_authors,
    learn_publication_type,
    suggest_column_mappings,
)
from shelfwatch.plans.reasons import cluster_rejection_reasons
from shelfwatch.sources.tables import read_tables
from tests.support import make_df, collect_rows, read_table_rows, write_tables


def collect_by_entry_id(df):
    return {entry_id: tuple(rest) for entry_id, *rest in collect_rows(df)}


@pytest.fixture(scope="module")
def held_out(medium_dir):
    labels = [
        label
        for label in read_table_rows(medium_dir, "entry_labels")
        if label["held_out"]
    ]
    assert len(labels) >= 150
    return labels


@pytest.fixture(scope="module")
def spoilt_dir(medium_dir, tmp_path_factory):
    """Write a copy of the entry tables with corrupted held-out labels, to detect label leakage."""
    overrides = {"label_type": "book", "label_author": "e"}
    labels = [
        label | overrides if label["held_out"] else label
        for label in read_table_rows(medium_dir, "entry_labels")
    ]
    tables = {
        "entry_texts": read_table_rows(medium_dir, "entry_texts"),
        "entry_labels": labels,
    }
    return write_tables(tmp_path_factory.mktemp("spoilt"), tables)


def test_publication_type_model_is_accurate_without_label_leakage(
    spark, medium_dir, spoilt_dir, held_out, caplog
):
    with caplog.at_level(logging.INFO, "shelfwatch"):
        predictions = collect_by_entry_id(learn_publication_type(spark, medium_dir))
    accuracy = mean(
        predictions[label["entry_id"]][:2] == ("held_out", label["label_type"])
        for label in held_out
    )
    assert accuracy >= 0.9
    assert str(accuracy)[:6] in caplog.text
    assert all(
        0 <= p <= 1 and (predicted_type == "periodical") == (p >= 0.5)
        for _, predicted_type, p in predictions.values()
    )
    assert predictions == collect_by_entry_id(learn_publication_type(spark, spoilt_dir))


def test_author_model_is_accurate_without_label_leakage(
    spark, medium_dir, spoilt_dir, held_out
):
    predictions = collect_by_entry_id(learn_entry_authors(spark, medium_dir))
    correct_by_has_author = defaultdict(list)
    for label in held_out:
        correct_by_has_author[label["label_author"] is not None].append(
            predictions[label["entry_id"]] == ("held_out", label["label_author"])
        )
    assert (
        mean(correct_by_has_author[True]) >= 0.75
        and mean(correct_by_has_author[False]) >= 0.85
    )

    author_by_text = {}
    for entry in read_table_rows(medium_dir, "entry_texts"):
        author = predictions[entry["entry_id"]][1]
        assert author is None or (author and author in entry["text"])
        assert author_by_text.setdefault(entry["text"], author) == author
    assert predictions == collect_by_entry_id(learn_entry_authors(spark, spoilt_dir))


def test_models_handle_minimal_training_data(spark, tmp_path):
    tables = {
        "entry_texts": [
            (1, "Harbor Digest"),
            (2, None),
            (3, " "),
            (4, "İstanbul by Night"),
        ],
        "entry_labels": [
            (1, "periodical", None, False),
            (3, "flyer", "Nobody", False),
            (9, "book", None, False),
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    types = {
        entry_id: row[:2]
        for entry_id, row in collect_by_entry_id(
            learn_publication_type(spark, data_dir)
        ).items()
    }
    assert types == {
        1: ("train", "periodical"),
        **dict.fromkeys((2, 3, 4), ("unlabelled", "periodical")),
    }
    authors = collect_by_entry_id(learn_entry_authors(spark, data_dir))
    assert authors == {
        1: ("train", None),
        2: ("unlabelled", None),
        3: ("train", None),
        4: ("unlabelled", None),
    }


def test_reasons_are_clustered_by_shared_words_and_rule_codes(spark, tmp_path):
    themes = [
        ["nudity", "drawings with nudity", "nude photographs"],
        ["road maps", "maps of the area", "local map"],
        ["graphic violence", "violence against staff", "fighting scenes"],
    ]
    templates = {
        "north": "Rule 4.{n} Contains {w} (page 3)",
        "south": "B{n} - Describes {w}",
        "east": "Not permitted: {w}",
    }
    records = [
        {"state": state, "rejection_reason": template.format(n=n, w=phrase)}
        for state, template in templates.items()
        for n, phrases in enumerate(themes)
        for phrase in phrases
    ]
    records += [
        {"state": "west", "rejection_reason": reason} for reason in (None, " ; ", "17")
    ]
    result = cluster_rejection_reasons(
        spark, write_tables(tmp_path, {"submitted_records": records})
    )
    theme_by_reason = dict(collect_rows(result, "reason", "theme"))
    assert len(theme_by_reason) == 28 and theme_by_reason["17"] == "unknown"
    theme_names = [
        {
            theme
            for reason, theme in theme_by_reason.items()
            if reason.endswith(tuple(phrases))
        }
        for phrases in themes
    ]
    assert theme_names == [{"nudity"}, {"map"}, {"violence"}]


def test_clustering_uses_text_after_quotation(spark, tmp_path):
    reasons = ["road maps", "maps", 'B2, reviewer wrote "nudity" about maps', "nudity"]
    records = [{"state": "north", "rejection_reason": reason} for reason in reasons]
    result = cluster_rejection_reasons(
        spark, write_tables(tmp_path, {"submitted_records": records})
    )
    assert dict(collect_rows(result, "reason", "theme"))[reasons[2].lower()] == "map"


def test_clustered_themes_agree_with_manual_labels(spark, medium_dir):
    records, labels = read_tables(
        spark, medium_dir, "submitted_records", "reason_labels"
    )
    labelled = records.join(labels, "record_id").withColumn(
        "reason", split_reasons("rejection_reason")[0]
    )
    clustered = labelled.join(
        cluster_rejection_reasons(spark, medium_dir), ["state", "reason"]
    )
    pair_counts = Counter(collect_rows(clustered, "theme", "label_theme"))
    for axis in (0, 1):
        max_counts = {
            pair[axis]: count for pair, count in reversed(pair_counts.most_common())
        }
        assert sum(max_counts.values()) >= 0.85 * pair_counts.total()


def test_suggested_targets_agree_with_existing_mappings(spark, medium_dir):
    assert mapping_agreement_rate(suggest_column_mappings(spark, medium_dir)) >= 0.95


def test_suggestions_ignore_headers_and_same_state_mappings(spark):
    rows = [("north", ["Name", "Day", " "], ["The Salt Road", "3/7/2019", "x"])] * 2
    rows += [("south", ["name", "DAY ", "Blank"], ["4/8/2020", "The Rime", " "])]
    cells = spark.createDataFrame(
        rows, "state string, headers array<string>, cells array<string>"
    )
    mappings = [
        ("north", "name", "title"),
        ("north", "Day", "date"),
        ("south", "name", "author"),
    ]
    suggestions = suggest_targets(cells, make_df(spark, mappings, "column_mappings"))
    expected_south = [
        ("south", "day", 1, None, "title"),
        ("south", "name", 1, "author", "date"),
    ]
    assert sorted(collect_rows(suggestions.where("state = 'south'"))) == expected_south
    assert collect_rows(proposed_mappings(suggestions)) == [("south", "day", "title")]
