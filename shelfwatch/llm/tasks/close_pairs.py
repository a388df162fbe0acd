"""Compare fingerprints within each tile and reduce the near-duplicate pairs to a spanning forest."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def _union_trees(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the trees of each ``(a, b)`` pair. On entry and exit, every node points to its tree's smallest node."""
    while (is_disjoint := root[a] != root[b]).any():
        a, b = root[a[is_disjoint]], root[b[is_disjoint]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root[:] = grandparent


def _build_spanning_forest(
    tiles: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest by comparing rows at increasing offsets within a tile, vectorised across tiles."""
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    n_following = tiles.searchsorted(tiles, side="right") - np.arange(len(tiles)) - 1
    rows, offset = np.arange(len(tiles)), 1
    while len(rows := rows[n_following[rows] >= offset]):
        matched_rows = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        _union_trees(
            root, row_to_node[matched_rows], row_to_node[matched_rows + offset]
        )
        offset += 1
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[root[non_roots]], "b": nodes[non_roots]})


def find_edges_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting all near-duplicates in each tile, given ``(tile, fingerprint)`` rows sorted by tile."""
    tiles = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        tiles = np.concatenate([tiles, batch["tile"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        # Buffer the last tile, since it may continue in the next batch.
        last_tile_start = tiles.searchsorted(tiles[-1])
        yield _build_spanning_forest(
            tiles[:last_tile_start], fingerprints[:last_tile_start], max_distance
        )
        tiles = tiles[last_tile_start:]
        fingerprints = fingerprints[last_tile_start:]
    yield _build_spanning_forest(tiles, fingerprints, max_distance)
