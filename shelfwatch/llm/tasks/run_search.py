"""Detect periodic runs (tandem repeats) in texts by matching each block of words against the windows after it.

A run with period q and at least three repeats has 2q words that equal the word q positions later. If q lies
between a power of two and its double, those words cover at least one aligned block of that power-of-two size.
The block then recurs q words later, and extending the match in both directions gives the run's boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shelfwatch.llm.tasks.number_transform import LONGEST_BLOCK, BlockMatcher
from shelfwatch.llm.tasks.slabs import split_ranges_by_bytes

_SLAB_BYTES = 4 << 20
# Words processed per step, sized so that the transforms fit in the CPU cache.
_CACHED_WORDS = 1 << 13
_FEWEST_COLUMNS = 8


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix. Runtime scales with the result, not the array sizes."""
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        end = min(4 * start + 256, limit)
        mismatches = left[start:end] != right[start:end]
        if mismatches[first_mismatch := int(mismatches.argmax())]:
            return start + first_mismatch
        start = end
    return limit


class _RunFinder:
    """Finds runs in a sequence of word ids and stores them in ``periods``, keyed by ``(start, end)``."""

    def __init__(
        self, words: np.ndarray, min_words: int, min_repeats: int, matcher: BlockMatcher
    ):
        self.words = words
        self.min_words = min_words
        self.min_repeats = min_repeats
        self.matcher = matcher
        self.periods: dict[tuple[int, int], int] = {}
        self._latest: dict[int, tuple[int, int]] = {}

    def _extend(self, position: int, distance: int) -> tuple[int, int]:
        """Return the range around ``position`` whose words recur at ``distance``, recording any qualifying run."""
        start, end = self._latest.get(distance, (0, 0))
        if not start <= position < end:
            start = position - _agreement(
                self.words[:position][::-1], self.words[: position + distance][::-1]
            )
            end = position + _agreement(
                self.words[position:], self.words[position + distance :]
            )
            self._latest[distance] = start, end
            if end + distance - start >= max(
                self.min_words, self.min_repeats * distance
            ):
                # A run also matches at multiples of its period, so keep the smallest.
                run = start, end + distance
                self.periods[run] = min(distance, self.periods.get(run, distance))
        return start, end

    def _follow(self, position: int, nearest: int, farthest: int) -> None:
        """Extend a block's matches in one window, given the distances to the first and last match.

        Any matches in between are evenly spaced, so the block and its copies lie in regions with that short period.
        A longer period must align either the starts or the ends of those regions, leaving two distances to check.
        """
        near_start, near_end = self._extend(position, nearest)
        far_start, far_end = self._extend(position, farthest)
        for distance in (
            nearest + near_start - far_start,
            farthest + far_end - near_end,
        ):
            if nearest < distance < farthest:
                self._extend(position, distance)

    def seek(self, n_words: int, stride: int, size: int, offset: int) -> None:
        """Match a block of ``size`` words every ``stride`` words, at distances in ``(offset, offset + size]``."""
        step = stride * max(_CACHED_WORDS // size, _FEWEST_COLUMNS)
        blocks = sliding_window_view(self.words, size)
        windows = sliding_window_view(self.words[offset + 1 :], 2 * size)
        n_starts = n_words - offset - size
        for batch_start in range(0, n_starts, step):
            batch_slice = slice(batch_start, min(batch_start + step, n_starts), stride)
            columns, matches = self.matcher.occurrences(
                blocks[batch_slice].T, windows[batch_slice].T
            )
            nearest = offset + 1 + matches.argmax(axis=0)
            farthest = offset + size - matches[::-1].argmax(axis=0)
            for seed in zip(
                (batch_start + stride * columns).tolist(),
                nearest.tolist(),
                farthest.tolist(),
            ):
                self._follow(*seed)


def find_runs(
    numbers: np.ndarray,
    sizes: np.ndarray,
    min_words: int,
    min_repeats: int,
    matcher: BlockMatcher,
) -> np.ndarray:
    """Return sorted ``(text, start, period, length)`` rows, given concatenated word ids and per-text word counts."""
    # Order texts longest first so each block size scans only a prefix. Unique sentinel ids separate the texts.
    order = np.argsort(-sizes, stable=True)
    ends = np.cumsum(sizes[order] + 1)
    starts = np.empty_like(ends)
    starts[order] = ends - sizes[order] - 1
    words = (
        numbers.max(initial=0) + 1 + np.arange(ends.max(initial=0) + 2 * LONGEST_BLOCK)
    )
    words[
        np.arange(len(numbers)) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)
    ] = numbers

    finder = _RunFinder(words, min_words, min_repeats, matcher)
    # At least two thirds of a run's words recur, for any period. Start with the largest block size they must cover.
    stride = 1 << max((min_words // 3).bit_length() - 1, 0)
    min_offset = 0
    while n_texts := np.count_nonzero(
        sizes >= max(min_words, min_repeats * (min_offset + 1))
    ):
        size = min(stride, LONGEST_BLOCK)
        for offset in range(min_offset, min_offset + stride, size):
            finder.seek(ends[n_texts - 1], stride, size, offset)
        stride = min_offset = min_offset + stride

    start, end, period = (
        np.array([(*run, period) for run, period in finder.periods.items()], np.int64)
        .reshape(-1, 3)
        .T
    )
    text_idx = order[ends.searchsorted(start, "right")]
    return np.unique(
        np.column_stack([text_idx, start - starts[text_idx], period, end - start]),
        axis=0,
    )


def _analyze_slab_repeats(
    texts: pa.Array, min_words: int, min_repeats: int, matcher: BlockMatcher
) -> pa.Array:
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    sizes = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    flat_words = words.flatten()
    word_ids = flat_words.dictionary_encode().indices.to_numpy()
    text_idx, start, period, length = find_runs(
        word_ids, sizes, min_words, min_repeats, matcher
    ).T

    offsets = np.append(0, sizes.cumsum())
    keep_mask = np.ones(len(flat_words), bool)
    for drop_start, drop_end in zip(
        offsets[text_idx] + start + period, offsets[text_idx] + start + length
    ):
        keep_mask[drop_start:drop_end] = False
    collapsed_words = pa.ListArray.from_arrays(
        np.append(0, keep_mask.cumsum())[offsets], flat_words.filter(keep_mask)
    )
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    fields = {
        "n_words": sizes,
        "runs": pa.ListArray.from_arrays(
            text_idx.searchsorted(np.arange(len(texts) + 1)), runs
        ),
        "collapsed": pc.binary_join(collapsed_words, pa.scalar(" ", texts.type)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def analyze_repeats(
    batches: Iterator[pa.Array], min_words: int, min_repeats: int
) -> Iterator[pa.Array]:
    """Yield ``n_words``, ``runs`` and the ``collapsed`` text for every text in each batch. Texts must be non-null."""
    matcher = BlockMatcher()
    for texts in batches:
        slabs = (
            texts[start:end] for start, end in split_ranges_by_bytes(texts, _SLAB_BYTES)
        )
        yield pa.concat_arrays(
            [
                _analyze_slab_repeats(slab, min_words, min_repeats, matcher)
                for slab in slabs
            ]
        )
