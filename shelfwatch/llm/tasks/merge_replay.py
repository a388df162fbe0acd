"""Apply byte-pair encoding (BPE) merges to all distinct words in a slab, a size-limited batch of texts."""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwatch.llm.tasks.slabs import split_ranges_by_bytes

# Pre-tokenization regex for the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_MERGE = np.iinfo(np.int32).max
_GOLDEN_RATIO = 0x9E3779B97F4A7C15
# Sentinel for word boundaries and for tokens that were merged into their left neighbour.
_GAP = -1
# Positions to process at a time, so that the working arrays fit in the CPU cache.
_CACHED_POSITIONS = 1 << 16
# Materializing and decoding ids takes ten times the text size in memory, so a slab is emitted in smaller batches.
_OUTPUT_BYTES = 1 << 20
# Bytes of older chunks that a task caches in addition to the chunks of its latest slab.
_REMEMBERED_BYTES = 4 << 20


class CharacterClasses(NamedTuple):
    """The character classes in ``SPLIT_PATTERN``, as ranges for use inside regex brackets."""

    letters: str
    numbers: str
    spaces: str


class Vocabulary:
    """A BPE vocabulary: tokens by rank, the rank of each mergeable token pair, and the pre-tokenization patterns."""

    def __init__(self, ranks: Mapping[bytes, int], classes: CharacterClasses):
        letters, numbers, spaces = classes
        self.word_pattern = rf"\A ?[{letters}]+\z"
        self.split_pattern = SPLIT_PATTERN.replace(
            r"\s\p{L}\p{N}", spaces + letters + numbers
        )
        for name, members in {
            r"\p{L}": letters,
            r"\p{N}": numbers,
            r"\s": spaces,
            r"\S": f"^{spaces}",
        }.items():
            self.split_pattern = self.split_pattern.replace(name, f"[{members}]")
        self.size = max(ranks.values()) + 1
        by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(self.size)], pa.large_binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = [
            (ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]], rank)
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        ]
        # Linear-probing hash table for vectorised lookups, with a load factor of at most 0.25.
        self._slot_bits = (4 * len(merges) + 1).bit_length()
        pairs, merged = np.array(merges, np.int64).reshape(-1, 2).T
        order = self._home(pairs).argsort()
        slots = np.maximum.accumulate(
            self._home(pairs)[order] - np.arange(len(order))
        ) + np.arange(len(order))
        self._pairs = np.zeros((1 << self._slot_bits) + len(merges), np.int64)
        self._merged = np.full(len(self._pairs), _NO_MERGE, np.int32)
        self._pairs[slots], self._merged[slots] = pairs[order], merged[order]

    def _home(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.view(np.uint64) * _GOLDEN_RATIO >> 64 - self._slot_bits).view(
            np.int64
        )

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of the token that each pair merges into, or ``_NO_MERGE`` if there is none."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self._home(pairs)
        ranks = self._merged.take(slots)
        collisions = np.flatnonzero(
            (ranks != _NO_MERGE) & (self._pairs.take(slots) != pairs)
        )
        while len(collisions):
            probe_slots = slots[collisions] = slots[collisions] + 1
            ranks[collisions] = self._merged[probe_slots]
            collisions = collisions[
                (ranks[collisions] != _NO_MERGE)
                & (self._pairs[probe_slots] != pairs[collisions])
            ]
        return ranks


class _BpeMerger:
    """Merges words stored as one linked list of tokens, using an inverted index from pair rank to positions."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        offsets, data = _get_binary_buffers(words)
        self.vocabulary = vocabulary
        self.tokens = np.insert(vocabulary.byte_ids[data], offsets, _GAP)
        self.borders = offsets + np.arange(len(offsets))
        self.word = np.cumsum(self.tokens == _GAP, dtype=np.int32)
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # The rank of the pair that starts at each position. Index entries that do not match it are stale.
        self.due = np.full(len(self.tokens), _NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.ranks: list[int] = []
        for block in np.array_split(
            positions[:-1], len(positions) // _CACHED_POSITIONS + 1
        ):
            self._post(block.astype(np.intp))

    def _post(self, positions: np.ndarray) -> None:
        """Add the pairs that currently start at ``positions`` to the inverted index."""
        ranks = self.due[positions] = self.vocabulary.merge_ranks(
            self.tokens.take(positions), self.tokens.take(self.after.take(positions))
        )
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | positions).compress(ranks != _NO_MERGE)
        )
        if not len(entries):
            return
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(positions)]
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.ranks, rank)
            self.index[rank].append(positions[start:end])

    def _in_turn(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions that a left-to-right pass would merge when a pair repeats within a word.

        Skips overlapping pairs in a run such as ``aaaa``, and defers the rest of a word after a merge that
        creates a lower-ranked pair.
        """
        word_ids = self.word[positions]
        if (word_ids[:-1] != word_ids[1:]).all():
            return positions
        indices = np.arange(len(positions))
        overlaps = np.append(False, self.after[positions[:-1]] == positions[1:])
        non_overlapping = (
            indices - np.maximum.accumulate(np.where(overlaps, 0, indices))
        ) % 2 == 0
        positions = positions[non_overlapping]
        word_ids = word_ids[non_overlapping]

        # The last occurrence in a word has no later merges to defer.
        not_last = np.flatnonzero(word_ids[:-1] == word_ids[1:])
        leading = positions[not_last]
        merged = np.full(len(leading), rank)
        successors = self.after[self.after[leading]]
        left = self.tokens[self.before[leading]]
        left[1:][successors[:-1] == leading[1:]] = rank
        merge_ranks = self.vocabulary.merge_ranks
        defer_after = not_last[
            np.minimum(
                merge_ranks(left, merged), merge_ranks(merged, self.tokens[successors])
            )
            < rank
        ]
        if not len(defer_after):
            return positions
        deferred_word_ids = np.full(len(positions), -1)
        deferred_word_ids[defer_after + 1] = word_ids[defer_after]
        return positions[np.maximum.accumulate(deferred_word_ids) != word_ids]

    def run(self) -> pa.Array:
        """Apply all merges, lowest rank first, and return the token ids of each word."""
        while self.ranks:
            rank = heapq.heappop(self.ranks)
            candidates = np.concatenate(self.index.pop(rank))
            candidates = np.sort(
                candidates.compress(self.due.take(candidates) == rank)
            ).astype(np.intp)
            if not len(candidates):
                continue
            candidates = candidates[np.append(True, candidates[1:] != candidates[:-1])]
            positions = self._in_turn(candidates, rank)
            right_positions = self.after.take(positions).astype(np.intp)
            successors = self.after.take(right_positions).astype(np.intp)
            (
                self.tokens[positions],
                self.tokens[right_positions],
                self.due[right_positions],
            ) = (rank, _GAP, _NO_MERGE)
            self.after[positions], self.before[successors] = successors, positions
            self._post(
                np.concatenate(
                    [
                        self.before[positions],
                        candidates[self.tokens[candidates] != _GAP],
                    ]
                )
            )
        token_positions = np.flatnonzero(self.tokens != _GAP)
        return pa.LargeListArray.from_arrays(
            token_positions.searchsorted(self.borders), self.tokens[token_positions]
        )


def _get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets (rebased to 0) and the data bytes of a large-binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the bytes between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _gather_and_concat(
    lists: pa.Array, indices: pa.Array, bounds: np.ndarray
) -> pa.Array:
    """Gather the lists at ``indices`` and concatenate those between consecutive ``bounds``."""
    gathered = lists.take(indices)
    return pa.LargeListArray.from_arrays(gathered.offsets.take(bounds), gathered.values)


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each word. A word in the vocabulary maps directly to its token, even if merges would not produce it."""
    whole_word_ids = pc.index_in(words, value_set=vocabulary.tokens)
    singleton_lists = pa.LargeListArray.from_arrays(
        np.arange(len(words) + 1), whole_word_ids
    )
    return pc.if_else(
        whole_word_ids.is_valid(), singleton_lists, _BpeMerger(words, vocabulary).run()
    )


def _encode_chunks(chunks: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each chunk. Most are a single plain word, so the split regex only runs on the rest."""
    is_word = np.asarray(
        pc.match_substring_regex(
            chunks.view(pa.large_string()), vocabulary.word_pattern
        )
    )
    split = re.compile(vocabulary.split_pattern).findall
    split_chunks = (
        split(chunk.decode("utf-8", "replace"))
        for chunk in chunks.filter(~is_word).to_pylist()
    )
    word_lists = pa.array(
        split_chunks, pa.list_(pa.large_binary()), size=np.count_nonzero(~is_word)
    )
    words = pa.concat_arrays(
        [chunks.filter(is_word), word_lists.values]
    ).dictionary_encode()

    n_words = np.ones(len(chunks), np.int64)
    n_words[~is_word] = word_lists.value_lengths()
    indices = np.empty(len(words), np.int32)
    indices[np.repeat(~is_word, n_words).argsort(stable=True)] = words.indices
    return _gather_and_concat(
        _encode_words(words.dictionary, vocabulary),
        indices,
        np.append(0, n_words.cumsum()),
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded chunks of all texts and the index of each text's first chunk.

    The split regex always starts a new match at a space next to a visible character, and at a symbol or
    digit after a letter. Texts are pre-split there so that each distinct chunk is processed only once.
    """
    offsets, data = _get_binary_buffers(texts.cast(pa.large_binary()))
    is_visible = np.append((data > ord(" ")) & (data <= ord("~")), False)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[1:-1] |= (data[1:] == ord(" ")) & (
        is_visible[:-2] | is_visible[2:] & ~is_boundary[2:]
    )
    is_boundary[1:-1] |= (
        (data[1:] < ord("A")) & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    )
    boundaries = np.flatnonzero(is_boundary)
    return _split_at_offsets(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(offsets)


class _ChunkCache:
    """Per-task cache of token ids for recently seen chunks, so that merges only run on cache misses."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.chunks = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk and update the cache. The chunks must be distinct."""
        input_positions = (
            pc.index_in(self.chunks, value_set=chunks).fill_null(-1).to_numpy()
        )
        indices = np.full(len(chunks), -1)
        indices[input_positions[input_positions >= 0]] = np.flatnonzero(
            input_positions >= 0
        )
        misses = np.flatnonzero(indices < 0)
        indices[misses] = len(self.ids) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self.ids, _encode_chunks(chunks.take(misses), self.vocabulary)]
        )

        retained = np.flatnonzero(input_positions < 0)
        retained = retained[
            pc.binary_length(self.chunks).to_numpy()[retained].cumsum()
            <= _REMEMBERED_BYTES
        ]
        self.chunks, self.ids = pa.concat_arrays(
            [chunks, self.chunks.take(retained)]
        ), ids.take(np.append(indices, retained))
        return self.ids[: len(chunks)]


def _build_range_encoder(
    texts: pa.Array, cache: _ChunkCache
) -> Callable[[int, int], pa.Array]:
    """Apply the merges to all texts and return a function that materializes the token ids for a range of them."""
    chunks, text_starts = _split_into_chunks(texts)
    # Arrow's memory pool retains freed memory, which NumPy cannot reuse until it is released.
    pa.default_memory_pool().release_unused()
    chunk_ids = cache.encode(chunks.dictionary)
    indices = chunks.indices

    def encode_range(start: int, end: int) -> pa.Array:
        return _gather_and_concat(
            chunk_ids,
            indices[text_starts[start] : text_starts[end]],
            text_starts[start : end + 1] - text_starts[start],
        )

    return encode_range


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each text."""
    return _build_range_encoder(texts, _ChunkCache(vocabulary))(0, len(texts))


def decode_ids(ids: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of token ids to bytes, or to null if the list is null or contains an unknown id."""
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    bounds = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
    tokens = vocabulary.tokens.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= vocabulary.size))
    )
    offsets, data = _get_binary_buffers(tokens)
    n_unknown = np.diff(
        np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False)).searchsorted(
            bounds
        )
    )
    is_decodable = pc.and_(ids.is_valid(), pa.array(n_unknown == 0))
    return pc.if_else(
        is_decodable, _split_at_offsets(data, offsets[bounds]), None
    ).cast(pa.binary())


def _encode_slab(slab: pa.RecordBatch, cache: _ChunkCache) -> Iterator[pa.RecordBatch]:
    encode_range = _build_range_encoder(slab["text"], cache)
    for start, end in split_ranges_by_bytes(slab["text"], _OUTPUT_BYTES):
        yield slab[start:end].append_column(
            "ids", encode_range(start, end).cast(pa.list_(pa.int32()))
        ).drop_columns("text")


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, slab_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Replace the ``text`` column with token ``ids``, encoding one slab at a time."""
    cache = _ChunkCache(vocabulary)
    for batch in batches:
        for start, end in split_ranges_by_bytes(batch["text"], slab_bytes):
            yield from _encode_slab(batch[start:end], cache)


def decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Append a ``decoded`` column with the bytes decoded from ``ids``."""
    for batch in batches:
        yield batch.append_column("decoded", decode_ids(batch["ids"], vocabulary))
