"""Resumable backfill that cleans bulleted lists in monthly batches."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions.aggregates import sum_if
from shelfwatch.functions.dates import to_utc_date
from shelfwatch.functions.periodicals import DEFAULT_KEYWORDS
from shelfwatch.functions.styles import DEFAULT_STYLE, ListStyle, Style
from shelfwatch.operators.keywords import Keywords, prepare_keywords
from shelfwatch.operators.outline import outline_candidates
from shelfwatch.operators.skew import prefilter_by_key_hash, lookup_join
from shelfwatch.operators.versions import newest_row
from shelfwatch.schemas import RECORD_SCHEMA, UNKNOWN
from shelfwatch.scratch import materialize
from shelfwatch.sources.folders import HadoopFolder, publish_table
from shelfwatch.sources.stored_table import KeyedTable

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = "batch string, n_docs bigint, n_pages bigint, n_entries bigint, n_written bigint, checksum bigint, revision int"
_RECORDS_SCHEMA = (
    f"doc_id bigint, line_no bigint, state string, {RECORD_SCHEMA}, batch string"
)


def _assign_batches(pages: DataFrame, deliveries: DataFrame, style: Style) -> DataFrame:
    """Return each document's page count, state, ``batch`` (UTC month received) and ``style`` hash (null if default)."""
    month = F.substring_index(to_utc_date("received_at").cast("string"), "-", 2)
    page_counts = pages.groupBy("doc_id").agg(
        F.count_distinct("page_no").alias("n_pages")
    )
    delivery_batches = deliveries.select("doc_id", "state", month.alias("batch"))
    style_hash, default_hash = (
        F.xxhash64(*(s.apply(field, F.lit) for field in ListStyle._fields))
        for s in (style, DEFAULT_STYLE)
    )
    documents = page_counts.join(delivery_batches, "doc_id", "left").fillna(
        UNKNOWN, ["state", "batch"]
    )
    return documents.withColumn("style", F.nullif(style_hash, default_hash))


def _summarize_batches(documents: DataFrame) -> DataFrame:
    """Compute each batch's size and a ``checksum`` of its document IDs, page counts, states and styles."""
    checksum = F.bit_xor(F.xxhash64("doc_id", "n_pages", "state", "style")).alias(
        "checksum"
    )
    return documents.groupBy("batch").agg(
        F.count("*").alias("n_docs"), F.sum("n_pages").alias("n_pages"), checksum
    )


def _batch_names(documents: DataFrame) -> list[str]:
    """Return the sorted batch names. Collects only one row per month, regardless of the document count."""
    return sorted(row.batch for row in documents.select("batch").distinct().collect())


def _should_prefilter_pages(documents: DataFrame, batches: Sequence[str]) -> bool:
    """Return whether the batches hold under a third of all pages, which makes a prefilter join worthwhile.

    A join writes and reads each page once. The cleaner's own shuffle writes it once and reads it twice.
    """
    is_selective = 3 * sum_if(F.col("batch").isin(batches), "n_pages") < F.sum(
        "n_pages"
    )
    return bool(documents.agg(is_selective).first()[0])


class Backlog:
    """Cleaned records partitioned as ``records/batch=<month>``, with a ``ledger`` of completed batches.

    A batch is committed to the ledger only after its records are published, so the next run reprocesses
    an interrupted batch and overwrites its partial output. A batch is also reprocessed if it has new
    documents or pages, or if a document's ``style`` has changed. A batch with no pages remaining in
    the input is left unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, style: Style = DEFAULT_STYLE):
        self._spark, self._style = spark, style
        self._records = HadoopFolder(spark, f"{path}/records")
        keep_latest = partial(newest_row, keys=["batch"], version=["revision"])
        self._ledger = KeyedTable(
            spark, f"{path}/ledger", _LEDGER_SCHEMA, ["batch"], keep_latest
        )

    def _documents(self, pages: DataFrame, deliveries: DataFrame) -> DataFrame:
        return materialize(_assign_batches(pages, deliveries, self._style))

    def _unfinished(self, documents: DataFrame) -> DataFrame:
        summaries = _summarize_batches(documents)
        return lookup_join(
            documents,
            summaries.join(self._ledger.read(), summaries.columns, "left_anti"),
            ["batch"],
            "semi",
        )

    def pending(self, pages: DataFrame, deliveries: DataFrame) -> list[str]:
        """Return the non-empty batches that still need processing, oldest first."""
        return _batch_names(self._unfinished(self._documents(pages, deliveries)))

    def run(
        self,
        pages: DataFrame,
        deliveries: DataFrame,
        keywords: Keywords = DEFAULT_KEYWORDS,
        batches_per_step: int = 1,
        max_steps: int | None = None,
    ) -> list[str]:
        """Clean the pending batches, oldest first, and return their names.

        An interruption loses at most one step of work; increase ``batches_per_step`` when months are small.
        ``max_steps`` ends the run early, for example to fit a nightly batch window.
        """
        keywords = prepare_keywords(self._spark, keywords)
        all_documents = self._documents(pages, deliveries)
        pending_documents = materialize(self._unfinished(all_documents))
        pending_batches = _batch_names(pending_documents)
        steps = [
            pending_batches[i : i + batches_per_step]
            for i in range(0, len(pending_batches), batches_per_step)
        ][:max_steps]
        scheduled_batches = [batch for batches in steps for batch in batches]
        batch_lookup = pending_documents.where(
            F.col("batch").isin(scheduled_batches)
        ).select("doc_id", "batch")
        pages = prefilter_by_key_hash(pages, batch_lookup, ["doc_id"])
        is_selective = len(steps) == 1 and _should_prefilter_pages(
            all_documents, scheduled_batches
        )
        if is_selective or len(steps) > 1:
            pages = lookup_join(pages, batch_lookup, ["doc_id"], "inner")
        with self._records.staging() as staging_dir:
            if len(steps) > 1:
                # Partition the pages by month once to avoid a full scan of the backlog in every step.
                rebalanced_pages = pages.hint("rebalance", "batch")
                pages = publish_table(
                    rebalanced_pages,
                    f"{self._records.path}/{staging_dir}",
                    "pages",
                    ["batch"],
                )
            for batches in steps:
                batch_filter = F.col("batch").isin(batches)
                step_pages = pages.where(batch_filter) if len(steps) > 1 else pages
                self._clean(
                    batches,
                    step_pages,
                    pending_documents.where(batch_filter),
                    keywords,
                    is_selective,
                )
                log.info("Finished batches %s", ", ".join(batches))
        return scheduled_batches

    def _clean(
        self,
        batches: Sequence[str],
        pages: DataFrame,
        documents: DataFrame,
        keywords: Keywords,
        is_selective: bool,
    ) -> None:
        """Write the records for ``documents`` and commit their batches to the ledger. Other pages are ignored."""
        doc_metadata = documents.select("doc_id", "state", "batch")
        entries = materialize(
            outline_candidates(
                pages, keywords, doc_metadata, style=self._style, listed_only=True
            )
        )
        with self._records.publishing() as staging_dir:
            records = entries.where("written").drop("written")
            if is_selective:
                # Rebalance to avoid small files, since the task count is based on all pages scanned.
                records = records.hint("rebalance", "batch")
            records.write.mode("append").partitionBy("batch").parquet(
                f"{self._records.path}/{staging_dir}"
            )
            # A batch that is now empty must still overwrite its previous partition.
            for batch in batches:
                self._records.create(f"{staging_dir}/batch={batch}")

        entry_counts = entries.groupBy("batch").agg(
            F.count("*").alias("n_entries"), F.count_if("written").alias("n_written")
        )
        ledger_rows = (
            _summarize_batches(documents).join(entry_counts, "batch", "left").fillna(0)
        )
        self._ledger.add(
            ledger_rows.withColumn("revision", F.lit(self._ledger.version()))
        )

    def ledger(self) -> DataFrame:
        """Return one row per completed batch, with its counts."""
        return self._ledger.read().drop("checksum", "revision")

    def records(self) -> DataFrame:
        """Return the records of all completed batches."""
        self._records.create()
        stored_records = self._spark.read.schema(_RECORDS_SCHEMA).parquet(
            self._records.path
        )
        return stored_records.join(self.ledger(), "batch", "left_semi")
