"""Split a batch of texts into size-bounded chunks (slabs), so task memory does not grow with batch size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_ranges_by_bytes(
    texts: pa.Array, target_bytes: int
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row ranges that each hold at most ``target_bytes`` plus one additional text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    total_bytes = end_offsets.max(initial=0)
    split_points = end_offsets.searchsorted(
        np.linspace(0, total_bytes, total_bytes // target_bytes + 2)[1:-1]
    )
    return pairwise(sorted({0, *split_points.tolist(), len(texts)}))
