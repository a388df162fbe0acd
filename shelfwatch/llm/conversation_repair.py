"""Minimum-cost repair of conversation structure.

Built-in expressions detect each row's fault and encode the row as one of ten symbols. Only the symbols are
passed to the block lookup tables, which return the edits; built-in expressions then apply those to the texts.
For multi-part conversations, cost vectors are propagated backward across parts, then states forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import let
from shelfwatch.functions.text import ColumnOrName, fingerprint
from shelfwatch.llm.conversations import (
    PART_KEY,
    PART_BYTES,
    split_conversations,
    entry_states,
)
from shelfwatch.llm.expressions import SPACE, WORD
from shelfwatch.llm.tasks import repair_tables
from shelfwatch.llm.tasks.repair_tables import EditCosts, RepairTables
from shelfwatch.operators.barrier import with_computed_columns
from shelfwatch.operators.skew import lookup_join
from shelfwatch.scratch import store

FAULTS = BLANK, DUPLICATE, TRUNCATED = ("blank", "duplicate", "truncated")
# Allowed role transitions, as pairs of role initials.
VALID_ROLE_PAIRS = ("su", "ua", "au")


def _turn_fingerprints() -> Column:
    return F.transform("turns", lambda turn: fingerprint(turn["role"], turn["text"]))


def _role_initial(turn: Column) -> Column:
    return F.substring(turn["role"], 1, 1)


def _diagnose(
    parts: DataFrame, seen_fingerprints: Column, previous_turn: Column
) -> DataFrame:
    """Add ``symbols`` and ``tally`` to each part, given fingerprints from earlier parts and the preceding turn."""

    def detect_faults(hashes: Column) -> Column:
        def classify_turn(turn: Column, i: Column) -> Column:
            is_duplicate = (
                F.array_position(hashes, hashes[i]) <= i
            ) | F.array_contains(seen_fingerprints, hashes[i])
            is_truncated = ~turn["text"].rlike(rf"[.!?]{SPACE}*+\z")
            return (
                F.when(~turn["text"].rlike(WORD), BLANK)
                .when(is_duplicate, DUPLICATE)
                .when(is_truncated, TRUNCATED)
            )

        return F.transform("turns", classify_turn)

    def to_symbol(turn: Column, fault: Column) -> Column:
        role = F.greatest(
            F.array_position(
                F.lit(list(repair_tables.ROLE_INITIALS)), _role_initial(turn)
            )
            - 1,
            F.lit(0),
        )
        symbol = role + F.when(fault == TRUNCATED, repair_tables.TRUNCATED).otherwise(0)
        return (
            F.when(fault.isin(BLANK, DUPLICATE), repair_tables.DISCARDED)
            .otherwise(symbol)
            .cast("tinyint")
        )

    def previous_value(i: Column, field: str) -> Column:
        return F.when(i > 0, F.get("turns", i - 1)[field]).otherwise(
            previous_turn[field]
        )

    def is_illegal_transition(turn: Column, i: Column) -> Column:
        return ~F.concat(
            F.substring(previous_value(i, "role"), 1, 1), _role_initial(turn)
        ).isin(*VALID_ROLE_PAIRS)

    def has_new_turn_number(turn: Column, i: Column) -> Column:
        return F.isnotnull(turn["turn"]) & ~turn["turn"].eqNullSafe(
            previous_value(i, "turn")
        )

    tally = F.struct(
        *(
            (F.size("faults") - F.size(F.array_remove("faults", name))).alias(name)
            for name in FAULTS
        ),
        F.size(F.filter("turns", is_illegal_transition)).alias("illegal"),
        F.size(F.filter("turns", has_new_turn_number)).alias("n_numbers"),
        F.array_min("turns.turn").alias("first_number"),
        F.array_max("turns.turn").alias("last_number"),
    )
    with_faults = with_computed_columns(
        parts, {"faults": let(_turn_fingerprints(), detect_faults)}
    )
    return with_faults.withColumns(
        {"symbols": F.zip_with("turns", "faults", to_symbol), "tally": tally}
    ).drop("faults")


def _diagnose_split_conversations(split: DataFrame) -> DataFrame:
    """Return ``symbols`` and ``tally`` for each part of the multi-part conversations, without the texts."""
    fingerprints = split.select(
        *PART_KEY, F.explode(F.array_distinct(_turn_fingerprints())).alias("said")
    )
    first_seen = fingerprints.groupBy("conversation", "said").agg(
        F.min("part").alias("first_part")
    )
    duplicates = lookup_join(fingerprints, first_seen, ["conversation", "said"]).where(
        "part > first_part"
    )
    seen_fingerprints = duplicates.groupBy(*PART_KEY).agg(
        F.collect_list("said").alias("said_before")
    )
    last_turn = F.element_at("turns", -1).dropFields("text")
    previous_turn = (
        F.lag(last_turn)
        .over(Window.partitionBy("conversation").orderBy("part"))
        .alias("previous")
    )
    context = split.select(*PART_KEY, previous_turn).join(
        seen_fingerprints, PART_KEY, "left"
    )
    diagnosed = _diagnose(
        split.join(context, PART_KEY), F.col("said_before"), F.col("previous")
    )
    return store(
        diagnosed.select(*PART_KEY, "symbols", "tally"), "conversation-symbols"
    )


def _trace(
    costs: EditCosts, exit_vector: ColumnOrName, entry_state: ColumnOrName
) -> Column:
    @F.arrow_udf(
        "cost bigint, exit_state int, edits array<struct<edit: string, row: int, due: string>>"
    )
    def trace_edits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        tables = RepairTables(costs)
        return (tables.trace(*batch) for batch in batches)

    return trace_edits("symbols", exit_vector, entry_state)


def _with_boundary_states(diagnosed: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the cost ``vector`` after each part and the part's entry ``state`` in the minimum-cost repair."""

    @F.arrow_udf("array<int>")
    def first_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(RepairTables(costs).first_vectors, batches)

    negated_part = (-F.col("part")).alias("part")
    tables = diagnosed.select(
        "conversation", negated_part, first_vectors("symbols").alias("exits")
    )
    vectors = entry_states(tables, repair_tables.END_VECTOR).select(
        "conversation", negated_part, "state"
    )
    parts = diagnosed.join(vectors.withColumnRenamed("state", "vector"), PART_KEY)
    exits = F.array(
        *(
            _trace(costs, "vector", F.lit(state))["exit_state"]
            for state in repair_tables.STATES
        )
    )
    return parts.join(
        entry_states(
            parts.select(*PART_KEY, exits.alias("exits")), repair_tables.START
        ),
        PART_KEY,
    )


def repair_conversations(
    df: DataFrame, costs: EditCosts = EditCosts(), part_bytes: int = PART_BYTES
) -> DataFrame:
    """Repair ``(conv_id, turn, role, text)`` rows, returning one row per conversation, or per part of a long one.

    A repaired conversation is either empty, or an optional system turn followed by user/assistant pairs. Roles
    are matched by their initial. Each row gets the first fault that applies: ``blank``, ``duplicate`` of an
    earlier role and text, or ``truncated`` if it does not end in one of ``.!?``. Blank and duplicate rows are
    always deleted.

    The output has ``conv_id``, ``part``, ``is_whole``, the repair ``cost``, the ``audit`` edit sequence (Keep,
    Rerole, Delete, Insert; ties on cost are broken alphabetically), the repaired ``turns`` as
    ``(role, text, edit, turn)``, and a ``tally`` for ``fault_report``. Inserted turns have no text or number.

    Rows are ordered by ``turn`` (nulls first), then role and text. A null role or text is treated as empty, and
    null ids form one conversation. Other columns are ignored regardless of name. Empty input gives empty output.
    """
    if min(costs) < 0 or costs.insert == 0:
        raise ValueError(
            f"No cost may be negative, and an insertion must cost something; got {costs}."
        )
    whole, split = split_conversations(df, part_bytes)
    unsplit = _diagnose(
        whole, F.array(), F.lit(None).cast("struct<turn: bigint, role: string>")
    ).withColumns(
        {"vector": F.lit(repair_tables.END_VECTOR), "state": F.lit(repair_tables.START)}
    )
    parts = unsplit.unionByName(
        split.join(
            _with_boundary_states(_diagnose_split_conversations(split), costs), PART_KEY
        )
    )

    def apply_edit(edit: Column) -> Column:
        source = F.when(edit["edit"] != "I", F.get("turns", edit["row"]))
        return F.struct(
            F.when(edit["edit"] == "K", source["role"])
            .otherwise(edit["due"])
            .alias("role"),
            F.coalesce(source["text"], F.lit("")).alias("text"),
            edit["edit"].alias("edit"),
            source["turn"].alias("turn"),
        )

    return with_computed_columns(
        parts, {"traced": _trace(costs, "vector", "state")}
    ).select(
        *("conversation.conv_id", "part", "is_whole", "traced.cost"),
        F.concat_ws("", "traced.edits.edit").alias("audit"),
        F.transform(
            F.filter("traced.edits", lambda edit: edit["edit"] != "D"), apply_edit
        ).alias("turns"),
        "tally",
    )


def repaired_rows(repairs: DataFrame) -> DataFrame:
    """Explode ``repair_conversations`` output into ``conv_id, turn, role, text, edit``, numbering turns from 0."""
    repairs = store(
        repairs.select(
            F.struct("conv_id").alias("conversation"), "part", "is_whole", "turns"
        ),
        "repairs",
    )
    preceding = (
        Window.partitionBy("conversation")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    whole = repairs.where("is_whole")
    split = repairs.where("NOT is_whole")
    offsets = split.select(
        *PART_KEY, F.sum(F.size("turns")).over(preceding).alias("start")
    )
    parts = whole.unionByName(split.join(offsets, PART_KEY), allowMissingColumns=True)
    turns = parts.select(
        "conversation.conv_id", "start", F.posexplode("turns").alias("at", "one")
    )
    turn_number = (F.zeroifnull("start") + F.col("at")).alias("turn")
    return turns.select("conv_id", turn_number, "one.role", "one.text", "one.edit")


def fault_aggregates() -> list[Column]:
    """Return the ``fault_report`` aggregates, for callers that add their own when grouping by ``conv_id``."""
    span = (
        F.max("tally.last_number").cast("decimal(20)") - F.min("tally.first_number") + 1
    )
    return [
        F.zeroifnull(span - F.sum("tally.n_numbers")).try_cast("bigint").alias("gaps"),
        *(
            F.zeroifnull(F.sum(f"tally.{name}")).alias(name)
            for name in (*FAULTS, "illegal")
        ),
        F.zeroifnull(F.sum("cost")).alias("cost"),
    ]


def fault_report(repairs: DataFrame) -> DataFrame:
    """Report turn number ``gaps``, row counts by fault, ``illegal`` role transitions and ``cost`` per ``conv_id``.

    Null turn numbers do not create gaps. ``gaps`` is null if the count overflows 64 bits.
    """
    return repairs.groupBy("conv_id").agg(*fault_aggregates())
