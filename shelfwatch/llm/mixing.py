"""Weighted mixing of data sources, in blocks with a fixed word count.

Each source's documents are concatenated and split into blocks. Every output shard samples its per-source
block counts from a multinomial distribution. A source's draws are numbered consecutively across shards and
mapped to blocks by a pseudorandom permutation that changes each epoch, so blocks are sampled without
replacement within an epoch. Output slots are then joined to blocks with the block number in the join key,
which avoids skew even for the largest source.

Unconstrained sampling would randomly miss the targets and exceed the epoch limit. Draws are therefore capped
at each source's target, and one final shard covers any remaining shortfall.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import let, index_range, slice_range
from shelfwatch.llm.expressions import SPACE, WORD, int_div, words
from shelfwatch.llm.permutation import permute
from shelfwatch.llm.tables import deduplicate_by_key
from shelfwatch.operators.skew import SUM, lookup_join, compute_running_totals
from shelfwatch.scratch import materialize, store


class MixtureConfig(NamedTuple):
    """Source weights and size settings for a mixture.

    ``weights`` is either a mapping from source to weight (0 for omitted sources) or a sequence cycled over the
    sources in code point order, nulls last. The total budget is ``scale`` times the corpus word count. Each source
    is capped at ``max_epochs`` times its own word count, and any shortfall is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    scale: float = 1.0
    max_epochs: int = 1
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("source_key")


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("source", "text").alias("content_hash")).alias(
        "document"
    )


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    source = F.col("source_key.source")
    if isinstance(weights, Mapping):
        return F.coalesce(
            *(F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()),
            F.lit(0.0),
        )
    source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def _plan_source_quotas(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return one row per source with its ``target`` in words, ``quota`` in blocks and ``quota_start`` offset."""
    size = F.col("source_size")
    weight = F.col("weight")
    block_words = config.block_words
    sources = doc_sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", _source_weight(config.weights))

    # Water-filling: each row's rate is the words per unit of weight, assuming all preceding sources are exhausted.
    # Assuming too few or too many exhausted sources underestimates the rate, so the maximum is the correct value.
    exhaustion_order = Window.orderBy(
        F.try_divide(size, weight).asc_nulls_last(), "source_key"
    )
    all_rows = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_rows = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
    remaining_words = config.scale * F.sum(size).over(
        all_rows
    ) - config.max_epochs * F.zeroifnull(F.sum(size).over(preceding_rows))
    remaining_weight = F.sum(weight).over(all_rows) - F.zeroifnull(
        F.sum(weight).over(preceding_rows)
    )
    sources = sources.withColumn(
        "rate", F.when(weight > 0, F.try_divide(remaining_words, remaining_weight))
    )
    target = F.least(
        (config.max_epochs * size).cast("double"),
        weight * F.zeroifnull(F.max("rate").over(all_rows)),
    )
    sources = sources.withColumn("target", target).withColumn(
        "wanted", F.round("target").cast("bigint")
    )

    n_blocks = int_div(size + block_words - 1, block_words)
    words_per_epoch = F.greatest(size, F.lit(1))
    quota = int_div("wanted", words_per_epoch) * n_blocks + int_div(
        F.col("wanted") % words_per_epoch + block_words - 1, block_words
    )
    sources = sources.withColumns({"n_blocks": n_blocks, "quota": quota})
    return sources.withColumn(
        "quota_start", F.zeroifnull(F.sum("quota").over(preceding_rows))
    ).drop("rate")


def _shard_block_counts(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return the block ``count`` and ``first_draw`` index for each source and ``shard``."""
    n_slots, n_sources = sources.agg(F.zeroifnull(F.sum("quota")), F.count("*")).first()
    # Each slot samples a point in the cumulative quota ranges. Binning turns the range join into an equi-join.
    bin_width = n_slots // max(n_sources, 1) + 1
    sample_point = F.pmod(F.xxhash64(F.lit(config.seed), "id"), F.lit(max(n_slots, 1)))
    slots = sources.sparkSession.range(n_slots)
    samples = slots.select(
        int_div("id", config.shard_blocks).alias("shard"), sample_point.alias("dart")
    )
    first = F.col("quota_start")
    last = F.col("quota_start") + F.col("quota") - 1
    active_sources = sources.where("quota > 0")
    source_bins = active_sources.withColumn(
        "cell",
        F.explode(F.sequence(int_div(first, bin_width), int_div(last, bin_width))),
    )
    candidates = lookup_join(
        samples.withColumn("cell", int_div("dart", bin_width)),
        source_bins,
        ["cell"],
        "inner",
    )
    draw_counts = (
        candidates.where(F.col("dart").between(first, last))
        .groupBy("source_key", "quota", "shard")
        .count()
    )

    final_shard = F.lit(-(-n_slots // config.shard_blocks)).alias("shard")
    draw_counts = draw_counts.unionByName(
        active_sources.select(
            "source_key", "quota", final_shard, F.col("quota").alias("count")
        )
    )
    running_totals = compute_running_totals(
        draw_counts.withColumn("so_far", F.col("count")),
        ["source_key"],
        ["shard"],
        {"so_far": SUM},
    )
    first_draw = F.col("so_far") - F.col("count")
    capped_count = (F.least("so_far", "quota") - first_draw).alias("count")
    return running_totals.select(
        "source_key", "shard", first_draw.alias("first_draw"), capped_count
    ).where("count > 0")


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Assign a ``block_no``, ``epoch`` and word limit (``block_size``) to each ``slot`` of each shard."""
    shard_window = Window.partitionBy("shard")
    # Each row explodes into many slots, so pin the partition count to stop AQE from coalescing small partitions.
    n_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot_ranges = counts.repartition(n_partitions, "shard").withColumns(
        {
            "shard_size": F.sum("count").over(shard_window),
            "first_slot": F.sum("count").over(shard_window.orderBy("source_key"))
            - F.col("count"),
        }
    )
    draws = lookup_join(slot_ranges, sources, ["source_key"]).withColumn(
        "nth", F.explode(index_range(F.col("count")))
    )
    draw_index = F.col("first_draw") + F.col("nth")
    seed = F.lit(config.seed)
    block_words = config.block_words
    epoch = int_div(draw_index, F.col("n_blocks"))
    index_in_epoch = draw_index % F.col("n_blocks")
    n_full_blocks = int_div("source_size", block_words)
    # Keep a source's partial block last in each epoch, so the word count before any draw can be computed directly.
    block_no = F.when(
        index_in_epoch < n_full_blocks,
        permute(index_in_epoch, n_full_blocks, F.xxhash64(seed, "source_key", epoch)),
    ).otherwise(index_in_epoch)
    remaining_words = (
        F.col("wanted") - epoch * F.col("source_size") - index_in_epoch * block_words
    )
    return draws.select(
        "shard",
        permute(
            F.col("first_slot") + F.col("nth"),
            F.col("shard_size"),
            F.xxhash64(seed, "shard"),
        ).alias("slot"),
        "source_key",
        epoch.alias("epoch"),
        block_no.alias("block_no"),
        F.least(remaining_words, F.lit(block_words)).alias("block_size"),
    )


def _words_with_whitespace(text: Column) -> Column:
    """Split text into words, keeping surrounding whitespace so that concatenating them restores the text."""
    return F.regexp_extract_all(text, F.lit(rf"\G{SPACE}*{WORD}{SPACE}*"), 0)


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge adjacent spans in one document's sorted list. A merged span keeps its first span's shard and slot."""

    def span_end(i: Column) -> Column:
        return spans[i]["first_word"] + spans[i]["n_words"]

    def merge_groups(group_starts: Column) -> Column:
        def merge_group(first: Column, group_index: Column) -> Column:
            last = F.coalesce(F.get(group_starts, group_index + 1), F.size(spans)) - 1
            return spans[first].withField(
                "n_words", span_end(last) - spans[first]["first_word"]
            )

        return F.transform(group_starts, merge_group)

    group_starts = F.filter(
        index_range(F.size(spans)),
        lambda i: (i == 0) | (span_end(i - 1) < spans[i]["first_word"]),
    )
    return let(group_starts, merge_groups)


@dataclass(frozen=True)
class Mixture:
    """A mixture plan: per-source document offsets and block-to-slot assignments. Text is joined on demand."""

    docs: DataFrame
    recipe: MixtureConfig
    sources: DataFrame
    packed: DataFrame
    slots: DataFrame

    def pieces(self) -> DataFrame:
        """Return the span (``first_word``, ``n_words``) that each document contributes to each slot."""
        block_words = self.recipe.block_words
        offset = F.col("offset")
        end = F.col("offset") + F.col("size")
        blocks = F.explode(
            F.sequence(int_div(offset, block_words), int_div(end - 1, block_words))
        )
        joined = (
            self.packed.where("size > 0")
            .withColumn("block_no", blocks)
            .join(self.slots, ["source_key", "block_no"])
        )
        block_start = F.col("block_no") * block_words
        start = F.greatest(offset, block_start)
        stop = F.least(end, block_start + F.col("block_size"))
        return joined.withColumns(
            {"first_word": start - offset, "n_words": stop - start}
        ).where("n_words > 0")

    def usage(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target``, words sampled (``taken``) and ``source`` per input row."""
        join_keys = ["source_key", "offset", "size"]
        sampled_counts = (
            self.pieces().groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
        )
        rows = lookup_join(
            self.packed.join(sampled_counts, join_keys, "left"),
            self.sources,
            ["source_key"],
        )
        n_sampled = F.zeroifnull("taken").alias("taken")
        return rows.select(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            n_sampled,
            "source_key.source",
        )

    def _with_rows(self) -> DataFrame:
        """Join each distinct input ``row`` to its ``pieces``, one list per copy and epoch. Shuffles text once."""
        span = F.struct("first_word", "n_words", "shard", "slot")
        grouped = self.pieces().groupBy("document", "offset", "size", "epoch")
        doc_spans = grouped.agg(F.sort_array(F.collect_list(span)).alias("pieces"))
        return doc_spans.join(
            deduplicate_by_key(self.docs, _document_key()), "document"
        )

    @staticmethod
    def _piece_texts() -> Column:
        def extract_spans(tokens: Column) -> Column:
            def extract_span(span: Column) -> Column:
                return F.concat_ws(
                    "",
                    slice_range(
                        tokens, span["first_word"], span["first_word"] + span["n_words"]
                    ),
                )

            return F.transform("pieces", extract_span)

        is_full_document = F.col("pieces")[0]["n_words"] == F.col("size")
        return F.when(is_full_document, F.array("row.text")).otherwise(
            let(_words_with_whitespace(F.col("row.text")), extract_spans)
        )

    def _with_texts(self, rows: DataFrame) -> DataFrame:
        """Explode to one row per ``piece``, replacing ``row.text`` with that span's text."""
        exploded = F.inline(
            F.arrays_zip(
                F.col("pieces").alias("piece"), self._piece_texts().alias("text")
            )
        )
        spans = rows.select(
            F.col("row").withField("text", F.lit("")).alias("rest"), "offset", exploded
        )
        return spans.select(
            F.col("rest").withField("text", F.col("text")).alias("row"),
            "offset",
            "piece",
        )

    def documents(self, in_drawn_order: bool = True) -> DataFrame:
        """Return the mixture in the input schema: one row per contiguous span per epoch, with the span as ``text``.

        ``in_drawn_order`` puts each shard in its own partition and sorts rows by the slot of their first block,
        at the cost of a second shuffle of the text. Rows with null or blank text are never sampled. Empty input
        yields empty output. All other columns are preserved regardless of name.
        """
        spans = self._with_texts(
            self._with_rows().withColumn(
                "pieces", _merge_adjacent_spans(F.col("pieces"))
            )
        )
        if in_drawn_order:
            n_shards = (self.slots.agg(F.max("shard")).first()[0] or 0) + 1
            by_shard = spans.repartitionById(n_shards, F.col("piece.shard").cast("int"))
            spans = by_shard.sortWithinPartitions("piece.slot", "offset")
        return spans.select("row.*")

    def blocks(self) -> DataFrame:
        """Return one row per block with ``shard, slot, source`` and ordered ``parts`` of ``(doc_id, text)``."""
        spans = self._with_texts(self._with_rows()).select(
            "row.doc_id", "row.source", "row.text", "offset", "piece"
        )
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "text"))
        )
        parts = F.transform(sorted_parts, lambda part: part.dropFields("offset")).alias(
            "parts"
        )
        return spans.groupBy("piece.shard", "piece.slot", "source").agg(parts)


def mix_sources(docs: DataFrame, config: MixtureConfig) -> Mixture:
    """Mix ``(doc_id, text, source)`` rows so that each source meets its target, rounded to the nearest word.

    Null is treated as its own source. Null or blank text has no words and is never sampled. Long documents
    span multiple blocks. Duplicate rows and rows with a null ID are each counted. If the epoch limit prevents
    reaching the requested size, the mixture is smaller. Empty input yields an empty mixture. The result is
    deterministic for the same rows and config, regardless of row order or partitioning. Other columns do not
    affect sampling, regardless of name.
    """
    doc_sizes = materialize(
        docs.select(
            _document_key(),
            _source_key(),
            F.size(words("text")).cast("bigint").alias("size"),
        )
    )
    sources = store(_plan_source_quotas(doc_sizes, config), "mix-sources")
    sort_keys = [F.xxhash64(F.lit(config.seed), "document"), "document"]
    running_totals = compute_running_totals(
        doc_sizes.withColumn("offset", F.col("size")),
        ["source_key"],
        sort_keys,
        {"offset": SUM},
    )
    packed = materialize(
        running_totals.withColumn("offset", F.col("offset") - F.col("size"))
    )
    slots = materialize(
        _assign_blocks_to_slots(_shard_block_counts(sources, config), sources, config)
    )
    return Mixture(docs, config, sources, packed, slots)
