"""Split conversations into size-bounded parts and run finite-state machines across them.

The data may be skewed, with one conversation holding a large share of all turns. Each row therefore holds
at most one *part*: consecutive turns of one conversation, up to a byte limit. For a state machine, a part
reduces to a transition table from entry state to exit state. These tables compose, so each part's entry
state can be computed from a few small rows, and all parts can then be processed in parallel.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.text import null_to_empty
from shelfwatch.llm.expressions import int_div
from shelfwatch.operators.skew import SUM, lookup_join, compute_running_totals
from shelfwatch.scratch import materialize, store

PART_BYTES = 1 << 20
# Fixed overhead added to each turn's size, which also bounds the number of turns in a part.
TURN_BYTES = 1024
PART_KEY = ["conversation", "part"]

_TURN_COLUMNS = ("turn", "role", "text")
_TABLES_PER_ROW = 1024


class ConversationParts(NamedTuple):
    """Single-part conversations (``whole``) and the parts of multi-part conversations (``split``).

    Both have ``conversation`` (``conv_id`` wrapped in a struct to make joins null-safe), an ascending
    ``part`` number, ``is_whole``, ``is_last``, the ``turns_before`` count and the ordered ``turns``.
    """

    whole: DataFrame
    split: DataFrame


def split_conversations(
    df: DataFrame, part_bytes: int = PART_BYTES
) -> ConversationParts:
    """Group ``(conv_id, turn, role, text)`` rows into parts of at most ``part_bytes`` plus one turn.

    Turns are ordered by ``turn`` (nulls first), then role and text in code point order. Duplicate rows are kept.
    A null role or text is treated as empty, and rows with a null id form one conversation.
    """
    turns = df.select(
        F.struct("conv_id").alias("conversation"),
        F.col("turn").cast("bigint"),
        *(null_to_empty(name).alias(name) for name in ("role", "text")),
    )
    turn_size = (
        F.octet_length("text").cast("bigint") + F.octet_length("role") + TURN_BYTES
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_COLUMNS))).alias("turns")
    sizes = turns.groupBy("conversation").agg(F.sum(turn_size).alias("size"))
    oversized = store(sizes.where(F.col("size") > part_bytes), "long-conversations")

    whole = (
        lookup_join(turns, oversized, ["conversation"], "left_anti")
        .groupBy("conversation")
        .agg(sorted_turns)
    )
    # A unique id lets duplicate rows span several ranges. Materialize it so that task retries see the same ids.
    split_turns = lookup_join(turns, oversized, ["conversation"], "inner")
    split_turns = materialize(
        split_turns.withColumns(
            {"copy": F.monotonically_increasing_id(), "end": turn_size}
        )
    )
    counted = split_turns.withColumn("position", F.lit(1))
    totals = compute_running_totals(
        counted,
        ["conversation"],
        [*_TURN_COLUMNS, "copy"],
        {"end": SUM, "position": SUM},
    )
    split = totals.groupBy(
        "conversation", int_div(F.col("end") - turn_size, part_bytes).alias("part")
    ).agg(
        F.lit(False).alias("is_whole"),
        F.bool_or(F.col("end") == F.col("size")).alias("is_last"),
        (F.min("position") - 1).alias("turns_before"),
        sorted_turns,
    )
    defaults = (
        "0L AS part",
        "true AS is_whole",
        "true AS is_last",
        "0L AS turns_before",
    )
    return ConversationParts(
        whole.selectExpr("conversation", *defaults, "turns"),
        store(split, "conversation-parts"),
    )


def scan_states(
    inputs: Column, start: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return a state machine's state before each input, followed by its final state."""
    return F.aggregate(
        inputs,
        F.array(start),
        lambda states, x: F.array_append(states, step(F.element_at(states, -1), x)),
    )


def entry_states(
    tables: DataFrame, start: int, tables_per_row: int = _TABLES_PER_ROW
) -> DataFrame:
    """Compute the entry ``state`` for each ``PART_KEY``, given each part's ``exits`` indexed by entry state.

    Adjacent transition tables are composed in groups, recursively, until each conversation has one group.
    Entry states are then propagated from each group down to its members.
    """

    def compose(exits: Column, next_exits: Column) -> Column:
        return F.transform(exits, lambda state: next_exits[state])

    members = F.sort_array(F.collect_list(F.struct("part", "exits"))).alias("members")
    groups = materialize(
        tables.groupBy(
            "conversation", int_div("part", tables_per_row).alias("part")
        ).agg(members)
    )
    exits = F.col("members.exits")
    if groups.where("part != 0").isEmpty():
        with_state = groups.withColumn("state", F.lit(start))
    else:
        composed = F.aggregate(
            F.slice(exits, 2, tables_per_row), exits[0], compose
        ).alias("exits")
        with_state = groups.join(
            entry_states(groups.select(*PART_KEY, composed), start, tables_per_row),
            PART_KEY,
        )
    states = F.slice(
        scan_states(exits, F.col("state"), lambda state, table: table[state]),
        1,
        F.size(exits),
    )
    member_states = F.arrays_zip(
        F.col("members.part").alias("part"), states.alias("state")
    )
    return with_state.select("conversation", F.inline(member_states))
