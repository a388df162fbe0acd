"""Hamming-distance nearest-neighbour search over stored segment table shards, for streams of query batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwatch.sources.tasks import storage

_NEIGHBOURS_SCHEMA = pa.schema(
    {"code": pa.list_(pa.int64()), "id": pa.int64(), "distance": pa.int32()}
)
# Soft limit on buckets probed or candidates verified per step. A step may exceed it by one query's worth.
_STEP_SIZE = 1 << 19


def _to_uint64_matrix(codes: pa.Array) -> np.ndarray:
    return codes.flatten().to_numpy().view(np.uint64).reshape(len(codes), -1)


def _find_equal_ranges(values: np.ndarray) -> Iterator[tuple[int, int]]:
    return pairwise(
        [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    )


class _ShardIndex:
    """In-memory index of one shard's codes, sorted by bucket."""

    def __init__(self, folder: str, name: str, bucket_bits: int):
        fs, base_path = storage.resolve_filesystem(folder)
        rows = pq.read_table(
            f"{base_path}/shard={name}",
            filesystem=fs,
            partitioning=None,
            use_threads=False,
        )
        rows = rows.sort_by("bucket")
        self.name = name
        self.ids = rows["id"].to_numpy()
        self.codes = _to_uint64_matrix(rows["code"].combine_chunks())
        self.sizes = np.bincount(rows["bucket"].to_numpy(), minlength=1 << bucket_bits)
        self.ends = self.sizes.cumsum()

    def _verify(
        self, queries: pa.RecordBatch, buckets: np.ndarray, k: int
    ) -> pa.RecordBatch:
        counts = self.sizes[buckets]
        query_idx = np.repeat(np.arange(len(queries)), counts.sum(axis=1))
        code_idx = np.repeat(
            self.ends[buckets].ravel() - counts.cumsum(), counts.ravel()
        ) + np.arange(len(query_idx))
        distances = np.bitwise_count(
            self.codes[code_idx] ^ _to_uint64_matrix(queries["code"])[query_idx]
        ).sum(axis=1, dtype=np.int32)
        matches = np.flatnonzero(distances <= queries["bound"].to_numpy()[query_idx])
        matches = matches[
            np.lexsort(
                (self.ids[code_idx[matches]], distances[matches], query_idx[matches])
            )
        ]
        top_k = matches[
            np.arange(len(matches))
            - query_idx[matches].searchsorted(query_idx[matches])
            < k
        ]
        columns = [
            queries["code"].take(query_idx[top_k]),
            self.ids[code_idx[top_k]],
            distances[top_k],
        ]
        return pa.record_batch(columns, schema=_NEIGHBOURS_SCHEMA)

    def nearest(
        self, queries: pa.RecordBatch, probe_masks: np.ndarray, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's top k neighbours within its ``bound``, probing its bucket XORed with each mask."""
        for start, end in _find_equal_ranges(
            np.arange(len(queries)) * len(probe_masks) // _STEP_SIZE
        ):
            query_chunk = queries[start:end]
            buckets = query_chunk["bucket"].to_numpy()[:, None] ^ probe_masks
            for sub_start, sub_end in _find_equal_ranges(
                self.sizes[buckets].sum(axis=1).cumsum() // _STEP_SIZE
            ):
                yield self._verify(
                    query_chunk[sub_start:sub_end], buckets[sub_start:sub_end], k
                )


def search(
    folder: str,
    bucket_bits: int,
    radii: range,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield neighbours for queries sorted by ``shard`` and ``spent`` (the radius used to reach that shard)."""
    popcounts = np.bitwise_count(np.arange(1 << bucket_bits, dtype=np.uint32))
    shard = None
    for batch in batches:
        group_keys = (
            batch["shard"].dictionary_encode().indices.to_numpy() * 64
            + batch["spent"].to_numpy()
        )
        for start, end in _find_equal_ranges(group_keys):
            name = batch["shard"][start].as_py()
            radius = popcounts + batch["spent"][start].as_py()
            shard = (
                shard
                if shard and shard.name == name
                else _ShardIndex(folder, name, bucket_bits)
            )
            yield from shard.nearest(
                batch[start:end],
                np.flatnonzero((radius >= radii[0]) & (radius <= radii[-1])),
                k,
            )
