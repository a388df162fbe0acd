"""Exact nearest-neighbour search over binary codes using multi-index hashing.

Follows Norouzi, Punjani and Fleet, "Fast exact search in Hamming space with multi-index hashing"
(TPAMI 2014). A code is split into m segments, each the key of a hash table. Two codes that differ in
fewer than m(r + 1) bits differ in at most r bits of some segment. So once all tables are probed to
radius r, every code below that distance has been seen, and a query whose k-th nearest neighbour is
among them is complete. The remaining queries continue with a larger radius.

The tables are written once, partitioned into *cells* of buckets that share some key bits, and oversized
cells are split into shards. Each query is routed only to the cells within its radius, so the corpus is
never shuffled again, regardless of the number of queries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import index_range
from shelfwatch.functions.text import ColumnOrName
from shelfwatch.llm.tasks import segment_tables
from shelfwatch.operators.skew import lookup_join, top_n_per_group
from shelfwatch.scratch import materialize, materialize_and_count, scratch_folder, store

SHARD_ROWS = 1 << 20
# Queries stream through a task, so a block can be large enough to amortize the cost of loading its shard.
BLOCK_ROWS = 1 << 22

_CELL_KEY = ["table", "cell"]


def sign_code(vector: ColumnOrName, n_bits: int) -> Column:
    """Encode a vector as a binary code of 64-bit words, with bit i set if element i is positive.

    Missing, null and NaN elements give 0. A null vector has a null code.
    """

    def pack_word(offset: int) -> Column:
        def append_bit(bits: Column, value: Column) -> Column:
            return F.shiftleft(bits, 1).bitwiseOR(
                F.when((value > 0) & ~F.isnan(value), 1).otherwise(0)
            )

        values = F.reverse(F.slice(vector, offset + 1, min(64, n_bits - offset)))
        return F.aggregate(values, F.lit(0).cast("bigint"), append_bit)

    return F.when(F.isnotnull(vector), F.array(*map(pack_word, range(0, n_bits, 64))))


class _SegmentLayout(NamedTuple):
    """How codes are split into segments, and how many bits of a segment identify its cell."""

    n_bits: int
    n_segments: int
    cell_bits: int

    @classmethod
    def fitting(cls, n_bits: int, n_rows: int, shard_rows: int) -> _SegmentLayout:
        """Choose a layout with at most four buckets per code and half-full cells, assuming uniform codes."""
        n_segments = math.ceil(n_bits / math.floor(math.log2(n_rows + 4) + 2))
        return cls(
            n_bits,
            n_segments,
            min((2 * n_rows // shard_rows).bit_length(), n_bits // n_segments),
        )

    @property
    def bucket_bits(self) -> int:
        """The number of segment bits that identify a bucket within a cell."""
        return math.ceil(self.n_bits / self.n_segments) - self.cell_bits

    def covered(self, radius: int) -> int:
        """Return the distance up to which probing every table to ``radius`` finds all codes."""
        return self.n_segments * (radius + 1) - 1

    def in_tables(self, codes: DataFrame) -> DataFrame:
        """Explode each row into one row per hash ``table``, with its ``cell`` and ``bucket`` in that table.

        Bits are assigned to segments round-robin to separate adjacent bits, which tend to be correlated.
        """

        def append_bit(segment: Column, bit: Column) -> Column:
            return 2 * segment + F.getbit(F.col("code")[F.shiftright(bit, 6)], bit % 64)

        bit_positions = F.sequence(
            "table", F.lit(self.n_bits - 1), F.lit(self.n_segments)
        )
        segment = F.aggregate(bit_positions, F.lit(0).cast("bigint"), append_bit)
        keyed = codes.withColumn(
            "table", F.explode(index_range(F.lit(self.n_segments)))
        ).withColumn("bucket", segment)
        cell = F.col("bucket") % (1 << self.cell_bits)
        return keyed.withColumns(
            {"cell": cell, "bucket": F.shiftright("bucket", self.cell_bits)}
        )


def _valid_codes(df: DataFrame, n_bits: int) -> DataFrame:
    rows = df.select(
        F.col("id").cast("bigint"),
        F.array_compact("code").cast("array<bigint>").alias("code"),
    )
    return rows.where(
        F.isnotnull("id") & (F.size("code") == math.ceil(n_bits / 64))
    ).distinct()


def _shard_name(shard_index: Column) -> Column:
    return F.concat_ws("_", *_CELL_KEY, shard_index).alias("shard")


@dataclass(frozen=True)
class CodeIndex:
    """Segment tables stored in the shared folder, reusable across ``k``-nearest-neighbour searches."""

    folder: str
    cells: DataFrame
    layout: _SegmentLayout
    n_rows: int
    k: int

    @classmethod
    def build(
        cls, corpus: DataFrame, n_bits: int, k: int = 10, shard_rows: int = SHARD_ROWS
    ) -> CodeIndex:
        """Index ``(id, code)`` rows into shards of up to roughly ``shard_rows`` rows."""
        # Ties are broken by id, so only the k smallest ids per code can appear in a result.
        rows, n_rows = materialize_and_count(
            top_n_per_group(_valid_codes(corpus, n_bits), ["code"], ["id"], k).drop(
                "place"
            )
        )
        layout = _SegmentLayout.fitting(n_bits, n_rows, shard_rows)
        folder = scratch_folder(corpus.sparkSession, "code-index")
        entries = layout.in_tables(rows)
        cells = store(
            entries.groupBy(*_CELL_KEY).agg(
                F.ceil(F.count("*") / shard_rows).alias("n_shards")
            ),
            "code-cells",
        )
        shard = _shard_name(F.pmod(F.xxhash64("id", "code"), "n_shards"))
        sharded = lookup_join(entries, cells, _CELL_KEY, "inner").select(
            shard, "bucket", "id", "code"
        )
        sharded.repartition("shard").write.partitionBy("shard").parquet(folder)
        return cls(folder, cells, layout, n_rows, k)

    def _likely_radius(self) -> int:
        """Estimate the radius needed to complete a typical query, assuming uniformly distributed codes."""
        n_bits, volume = self.layout.n_bits, 0
        for distance in range(n_bits + 1):
            volume += math.comb(n_bits, distance)
            if volume * self.n_rows >= self.k << n_bits:
                break
        return distance // self.layout.n_segments

    def probe(self, codes: DataFrame, radii: range, n_blocks: int = 1) -> DataFrame:
        """Probe buckets at ``radii`` for each shard's nearest ``(code, id, distance)`` within each code's ``bound``.

        The queries for one shard are distributed across ``n_blocks`` tasks.
        """
        layout = self.layout
        parallelism = codes.sparkSession.sparkContext.defaultParallelism
        all_masks = F.sequence(F.lit(0), F.lit((1 << layout.cell_bits) - 1))
        flip_masks = F.explode(
            F.filter(all_masks, lambda mask: F.bit_count(mask) < radii.stop)
        )
        by_cell = (
            layout.in_tables(codes)
            .withColumn("flip", flip_masks)
            .withColumn("cell", F.expr("cell ^ flip"))
        )
        shard_index = F.explode(index_range(F.col("n_shards")))
        routed = lookup_join(by_cell, self.cells, _CELL_KEY, "inner").withColumn(
            "nth", shard_index
        )
        probes = routed.select(
            _shard_name(F.col("nth")),
            F.bit_count("flip").alias("spent"),
            "bucket",
            "code",
            "bound",
        )

        n_cells = layout.n_segments << layout.cell_bits
        n_blocks = max(n_blocks, math.ceil(parallelism / n_cells))
        block = F.pmod(F.xxhash64("code"), F.lit(n_blocks))
        search_shards = partial(
            segment_tables.search, self.folder, layout.bucket_bits, radii, self.k
        )
        sorted_probes = probes.repartition(
            n_cells * n_blocks, "shard", block
        ).sortWithinPartitions("shard", "spent")
        return sorted_probes.mapInArrow(
            search_shards, "code array<bigint>, id bigint, distance int"
        )

    def search(self, queries: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Return ``query_id, rank, neighbor_id, distance`` for ``(id, code)`` queries. See ``nearest_codes``."""
        layout = self.layout
        queries = materialize(_valid_codes(queries, layout.n_bits))
        codes = queries.select("code").distinct()
        pending, n_pending = materialize_and_count(
            codes.withColumn("bound", F.lit(layout.n_bits))
        )
        # A cheap first pass gives each query a distance bound, which prunes most candidates in the expensive passes.
        radii = range(self._likely_radius() // 2 + 1)
        step = 1
        top_k = None
        while True:
            candidates = self.probe(pending, radii, math.ceil(n_pending / block_rows))
            candidates = (
                candidates
                if top_k is None
                else candidates.unionByName(top_k.drop("place"))
            )
            top_k = materialize(
                top_n_per_group(
                    candidates.distinct(), ["code"], ["distance", "id"], self.k
                )
            )

            bounds = codes.join(top_k.where(F.col("place") == self.k), "code", "left")
            bounds = bounds.select(
                "code", F.coalesce("distance", F.lit(layout.n_bits)).alias("bound")
            )
            pending, n_pending = materialize_and_count(
                bounds.where(F.col("bound") > layout.covered(radii[-1]))
            )
            if not n_pending:
                break
            radii = range(radii.stop, max(radii.stop + step, self._likely_radius() + 1))
            step = 2 * step

        results = lookup_join(
            queries.withColumnRenamed("id", "query_id"), top_k, ["code"], "inner"
        )
        return results.select(
            "query_id",
            F.col("place").alias("rank"),
            F.col("id").alias("neighbor_id"),
            "distance",
        )


def nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    n_bits: int,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` nearest ``corpus`` rows as ``query_id, rank, neighbor_id, distance``.

    Both inputs have an integer ``id`` and a ``code`` of ``n_bits`` bits in 64-bit words; other columns are
    ignored regardless of name. Ties go to the smaller id, and a query that is in the corpus also matches itself.
    Both inputs are deduplicated, and rows with a null id or a null or incomplete code are dropped.
    A corpus of fewer than ``k`` rows is returned in full for each query; if either input is empty, so is the result.
    """
    return CodeIndex.build(corpus, n_bits, k, shard_rows).search(queries, block_rows)
