"""Lookup tables for the minimum-cost edits that make a role sequence match ``(system? (user assistant)+)?``.

A *cost vector* holds the minimum cost of the remaining rows for each state of that pattern's automaton. After
subtracting its minimum, only a few dozen distinct vectors remain, so each gets an id and transitions are
precomputed for whole blocks of rows. This is the Four Russians method (Arlazarov, Dinic, Kronrod and
Faradzev 1970; Masek and Paterson 1980).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

STATES = START, BRIEFED, ASKED, ANSWERED = range(4)
TRANSITIONS = {
    (START, "s"): BRIEFED,
    (START, "u"): ASKED,
    (BRIEFED, "u"): ASKED,
    (ASKED, "a"): ANSWERED,
    (ANSWERED, "u"): ASKED,
}
# The role assigned to an inserted or relabelled row, indexed by state.
EXPECTED_ROLES = ("user", "user", "assistant", "user")

# A row's symbol is the index of its role's initial in this string (0 if unknown), plus TRUNCATED if truncated.
ROLE_INITIALS = "?sua"
TRUNCATED = 4
DISCARDED = 8
# Follows the last row to allow trailing insertions, and pads the last block.
PAD_SYMBOL = 9
N_SYMBOLS = 10
BLOCK_ROWS = 4

# Id of the cost vector at the end of a conversation, where only accepting states have zero cost.
END_VECTOR = 0
_INFINITE_COST = 1 << 40
# A third consecutive insertion would only return to the state reached by the first.
_MAX_INSERTS = 2


class EditCosts(NamedTuple):
    """Small integer cost of each edit type. Keeping a row is free, but retaining a truncated row adds a penalty."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class _EditPath(NamedTuple):
    """An edit sequence for one row: its edit codes, the state before each edit, total cost and resulting state."""

    edits: str
    states: tuple[int, ...]
    cost: int
    after: int


def _enumerate_edit_paths(
    state: int, symbol: int, costs: EditCosts
) -> Iterator[_EditPath]:
    visited = ()
    for n_inserts in range(_MAX_INSERTS + 1):
        inserts = "I" * n_inserts
        cost = costs.insert * n_inserts
        next_state = TRANSITIONS[state, EXPECTED_ROLES[state][0]]
        if symbol == PAD_SYMBOL:
            yield _EditPath(inserts, visited, cost, state)
        visited += (state,)
        if symbol <= DISCARDED:
            yield _EditPath(inserts + "D", visited, cost + costs.delete, state)
        if symbol < DISCARDED:
            cost += costs.truncated * (symbol >= TRUNCATED)
            yield _EditPath(inserts + "R", visited, cost + costs.rerole, next_state)
            if (
                state_if_kept := TRANSITIONS.get(
                    (state, ROLE_INITIALS[symbol % TRUNCATED])
                )
            ) is not None:
                yield _EditPath(inserts + "K", visited, cost, state_if_kept)
        state = next_state


class _SymbolBlocks:
    """Symbols of conversation parts split into fixed-size blocks, with at least one ``PAD_SYMBOL`` after each part."""

    def __init__(self, parts: pa.Array):
        n_rows = parts.value_lengths().to_numpy()
        self.counts = n_rows // BLOCK_ROWS + 1
        self.firsts = self.counts.cumsum() - self.counts
        pad_offsets = np.repeat(
            self.firsts * BLOCK_ROWS - (n_rows.cumsum() - n_rows), n_rows
        )
        padded = np.full(self.counts.sum() * BLOCK_ROWS, PAD_SYMBOL)
        padded[np.arange(len(pad_offsets)) + pad_offsets] = parts.flatten().to_numpy()
        self.symbols = padded.reshape(-1, BLOCK_ROWS)
        self.codes = self.symbols @ N_SYMBOLS ** np.arange(BLOCK_ROWS)

    def abreast(
        self, backward: bool = False
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block position, yield the indices of the parts with a block there and of those blocks."""
        positions = range(self.counts.max(initial=0))
        for position in reversed(positions) if backward else positions:
            part_idx = np.flatnonzero(self.counts > position)
            yield part_idx, self.firsts[part_idx] + position


class RepairTables:
    """Precomputed cost vector transitions for every symbol and block, and the optimal edit path for each row."""

    def __init__(self, costs: EditCosts):
        vectors = [
            tuple(
                0 if state in (START, ANSWERED) else _INFINITE_COST for state in STATES
            )
        ]
        vector_ids, transitions, best_paths = {vectors[0]: END_VECTOR}, [], []
        paths = [
            [list(_enumerate_edit_paths(state, symbol, costs)) for state in STATES]
            for symbol in range(N_SYMBOLS)
        ]
        # Breadth-first search: the list grows during iteration until no symbol produces a new vector.
        for vector in vectors:
            for by_state in paths:
                best = [
                    min((path.cost + vector[path.after], path) for path in candidates)
                    for candidates in by_state
                ]
                min_cost = min(total for total, _ in best)
                prev_vector = tuple(total - min_cost for total, _ in best)
                if vector_ids.setdefault(prev_vector, len(vectors)) == len(vectors):
                    vectors.append(prev_vector)
                transitions.append((vector_ids[prev_vector], min_cost))
                best_paths += [path for _, path in best]

        self.vectors = np.array(vectors)
        self.before_row, row_cost = np.array(transitions).T.reshape(
            2, len(vectors), N_SYMBOLS
        )
        shape = (len(vectors), N_SYMBOLS, len(STATES))
        width = _MAX_INSERTS + 1
        self.after = np.reshape([path.after for path in best_paths], shape)
        self.edits = np.reshape(
            [[*path.edits.ljust(width)] for path in best_paths], (*shape, width)
        )
        self.edit_states = np.reshape(
            [(*path.states, *STATES)[:width] for path in best_paths], (*shape, width)
        )

        # Blocks are built by prepending rows, so the first row is the least significant digit of a block's code.
        self.before_block = self.before_row
        self.block_cost = row_cost
        for _ in range(BLOCK_ROWS - 1):
            self.block_cost = (
                self.block_cost[..., None] + row_cost[self.before_block]
            ).reshape(len(vectors), -1)
            self.before_block = self.before_row[self.before_block].reshape(
                len(vectors), -1
            )

    def first_vectors(self, parts: pa.Array) -> pa.Array:
        """For each part, map every possible cost vector id at its end to the cost vector id at its start."""
        blocks = _SymbolBlocks(parts)
        n_vectors = len(self.vectors)
        vectors = np.tile(np.arange(n_vectors, dtype=np.int32), (len(parts), 1))
        for part_idx, block_idx in blocks.abreast(backward=True):
            vectors[part_idx] = self.before_block[
                vectors[part_idx], blocks.codes[block_idx, None]
            ]
        return pa.ListArray.from_arrays(
            np.arange(len(parts) + 1) * n_vectors, vectors.ravel()
        )

    def trace(
        self, parts: pa.Array, exit_vectors: pa.Array, entry_states: pa.Array
    ) -> pa.Array:
        """Return each part's ``cost``, ``exit_state`` and ``edits``, given its exit cost vector and entry state.

        A backward pass looks up the cost vector after each block, then expands it to the vector after each row.
        The forward pass therefore knows the remaining cost of every choice, and breaking ties alphabetically
        gives the lexicographically smallest minimum-cost edit string.
        """
        blocks = _SymbolBlocks(parts)
        exit_vectors = exit_vectors.to_numpy()
        entry_states = entry_states.to_numpy()
        vectors = exit_vectors.copy()
        costs = np.zeros(len(parts), np.int64)
        next_vectors = np.empty_like(blocks.symbols)
        for part_idx, block_idx in blocks.abreast(backward=True):
            next_vectors[block_idx, -1] = vectors[part_idx]
            costs[part_idx] += self.block_cost[
                vectors[part_idx], blocks.codes[block_idx]
            ]
            vectors[part_idx] = self.before_block[
                vectors[part_idx], blocks.codes[block_idx]
            ]
        for row in range(BLOCK_ROWS - 1, 0, -1):
            next_vectors[:, row - 1] = self.before_row[
                next_vectors[:, row], blocks.symbols[:, row]
            ]

        states = entry_states.copy()
        row_states = np.empty_like(blocks.symbols)
        for part_idx, block_idx in blocks.abreast():
            for row in range(BLOCK_ROWS):
                row_states[block_idx, row] = states[part_idx]
                states[part_idx] = self.after[
                    next_vectors[block_idx, row],
                    blocks.symbols[block_idx, row],
                    states[part_idx],
                ]
        costs += (
            self.vectors[vectors, entry_states] - self.vectors[exit_vectors, states]
        )
        edits = self._spell(
            (next_vectors.ravel(), blocks.symbols.ravel(), row_states.ravel()),
            blocks.firsts * BLOCK_ROWS,
        )
        return pa.StructArray.from_arrays(
            [costs, states, edits], ["cost", "exit_state", "edits"]
        )

    def _spell(
        self, path_idx: tuple[np.ndarray, ...], first_rows: np.ndarray
    ) -> pa.Array:
        """Build each part's edit list: ``edit`` code, ``row`` it applies to or precedes, and expected role (``due``)."""
        edit_codes = self.edits[path_idx]
        rows, edit_idx = np.nonzero(edit_codes != " ")
        offsets = np.append(rows.searchsorted(first_rows), len(rows))
        fields = {
            "edit": pa.array(edit_codes[rows, edit_idx], pa.string()),
            "row": pa.array(rows - np.repeat(first_rows, np.diff(offsets)), pa.int32()),
            "due": pa.array(EXPECTED_ROLES).take(
                self.edit_states[path_idx][rows, edit_idx]
            ),
        }
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
        )
