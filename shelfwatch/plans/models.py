"""Queries that train models on manual labels and generate predictions for every entry."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.learning import column_targets
from shelfwatch.learning.classifier import label_split
from shelfwatch.learning.entry_authors import AuthorModel
from shelfwatch.learning.publication_type import TypeModel, usable_labels
from shelfwatch.operators.skew import ensure_min_parallelism
from shelfwatch.plans.inputs import stage_raw_files
from shelfwatch.scratch import materialize, scratch_folder
from shelfwatch.sources.folders import publish_table
from shelfwatch.sources.raw_files import filter_readable
from shelfwatch.sources.tables import read_table, read_tables
from shelfwatch.sources.tabular import ROW_READERS, scan_tabular

log = logging.getLogger(__name__)


def learn_publication_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the publication type model, log its held-out accuracy, and predict each entry's type."""
    entries, labels = read_tables(spark, data_dir, "entry_texts", "entry_labels")
    model = TypeModel.fit(entries, labels)
    log.info(
        "Held-out accuracy of the type model: %s",
        model.held_out_accuracy(entries, labels),
    )
    predictions = model.predict(
        ensure_min_parallelism(entries).join(usable_labels(labels), "entry_id", "left")
    )
    return predictions.select(
        "entry_id", label_split().alias("label_role"), "predicted_type", "p_periodical"
    )


def learn_entry_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the author model, log its held-out metrics, and predict each entry's author."""
    entries, labels = read_tables(spark, data_dir, "entry_texts", "entry_labels")
    model = AuthorModel.fit(entries, labels)
    log.info(
        "Held-out authors found: %s; rightly left empty: %s",
        *model.held_out_rates(entries, labels),
    )
    predictions = model.predict(entries).join(labels, "entry_id", "left")
    return predictions.select(
        "entry_id", label_split().alias("label_role"), "predicted_author"
    )


def suggest_column_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a target for each column of the tabular files, based on other states' mapped columns."""
    raw_dir = stage_raw_files(spark, data_dir, *ROW_READERS)
    output_dir = scratch_folder(spark, "mappings")
    rows = materialize(filter_readable(scan_tabular(spark, raw_dir, *ROW_READERS)))
    suggestions = materialize(
        column_targets.suggest_targets(
            rows, read_table(spark, data_dir, "column_mappings")
        )
    )
    publish_table(column_targets.proposed_mappings(suggestions), output_dir, "proposed")
    log.info(
        "Agreement with known mappings: %s; see %s/proposed",
        column_targets.mapping_agreement_rate(suggestions),
        output_dir,
    )
    return suggestions
