"""Test block-based repair tables against exhaustive search. The malformed conversations are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pytest

from shelfwatch.llm.conversation_repair import (
    fault_report,
    repair_conversations,
    repaired_rows,
)
from shelfwatch.llm.conversations import PART_BYTES, TURN_BYTES
from shelfwatch.llm.tasks.repair_tables import (
    DISCARDED,
    END_VECTOR,
    START,
    TRUNCATED,
    EditCosts,
    RepairTables,
)
from shelfwatch.scratch import materialize
from tests.llm.plain_versions import (
    count_faults,
    group_sorted_turns,
    repair_brute_force,
    repair_dynamic_programming,
)
from tests.llm.support import make_conversations_df, edge_case_conversations
from tests.support import collect_rows


def symbols_to_turns(symbols):
    def make_text(turn_no, symbol):
        return (
            "" if symbol == DISCARDED else f"Row {turn_no}" + "." * (symbol < TRUNCATED)
        )

    roles = ("tool", "system", "user", "assistant")
    return [
        (turn_no, roles[symbol % TRUNCATED], make_text(turn_no, symbol))
        for turn_no, symbol in enumerate(symbols)
    ]


def trace_repairs(sequences, costs):
    boundary_states = [
        pa.array([value] * len(sequences), pa.int32()) for value in (END_VECTOR, START)
    ]
    traces = (
        RepairTables(costs)
        .trace(pa.array(sequences, pa.list_(pa.int8())), *boundary_states)
        .to_pylist()
    )
    return [
        (trace["cost"], "".join(edit["edit"] for edit in trace["edits"]))
        for trace in traces
    ]


def malformed_conversations():
    rng = random.Random(12)
    roles = ["user", "assistant"] * 5 + ["system", "supervisor", "tool", "User", None]

    def make_text():
        return rng.choice(
            [f"Line {rng.randrange(60)}{rng.choice('...!?,')}{rng.choice(['', ' \n'])}"]
            * 8
            + ["", None]
        )

    return [
        (
            conv_id,
            rng.choice([turn] * 8 + [turn + 1, None]),
            rng.choice(roles),
            make_text(),
        )
        for conv_id in range(100, 400)
        for turn in range(300 if conv_id == 100 else rng.randint(1, 12))
    ]


def test_short_conversation_repairs_match_brute_force_including_tie_breaks():
    sequences = [
        symbols
        for n_rows in range(3)
        for symbols in product(range(DISCARDED + 1), repeat=n_rows)
    ]
    sequences += random.Random(0).sample(
        list(product(range(DISCARDED + 1), repeat=3)), 15
    )
    expected = [repair_brute_force(symbols_to_turns(symbols)) for symbols in sequences]
    assert trace_repairs(sequences, EditCosts()) == [repair[:2] for repair in expected]
    assert [
        repair_dynamic_programming(symbols_to_turns(symbols)) for symbols in sequences
    ] == expected


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(7, 9, 2, 1)]
)
def test_block_tables_match_row_by_row_dynamic_programming(costs):
    rng = random.Random(3)
    sequences = [
        rng.choices(range(DISCARDED + 1), [1, 2, 6, 6, 1, 1, 1, 1, 1], k=n % 23)
        for n in range(600)
    ]
    assert trace_repairs(sequences, costs) == [
        repair_dynamic_programming(symbols_to_turns(symbols), costs)[:2]
        for symbols in sequences
    ]


@pytest.mark.parametrize(
    ("costs", "part_bytes"),
    [
        (EditCosts(), PART_BYTES),
        (EditCosts(), 5 * TURN_BYTES),
        (EditCosts(3, 4, 1, 1), 2 * TURN_BYTES),
    ],
)
def test_repairs_and_reports_are_independent_of_part_boundaries(
    spark, costs, part_bytes
):
    rows = [*edge_case_conversations(), *malformed_conversations()]
    repairs_df = materialize(
        repair_conversations(make_conversations_df(spark, rows), costs, part_bytes)
    )
    parts = sorted(
        collect_rows(repairs_df, "part", "conv_id", "audit"), key=lambda row: row[0]
    )
    report = {
        conv_id: tuple(counts)
        for conv_id, *counts in collect_rows(fault_report(repairs_df))
    }
    repaired = group_sorted_turns(collect_rows(repaired_rows(repairs_df).drop("edit")))
    assert report.keys() == group_sorted_turns(rows).keys()
    for conv_id, turns in group_sorted_turns(rows).items():
        cost, audit, expected_turns = repair_dynamic_programming(turns, costs)
        assert report[conv_id] == (*count_faults(turns), cost)
        assert (
            "".join(
                edits for _, part_conv_id, edits in parts if part_conv_id == conv_id
            )
            == audit
        )
        assert repaired.get(conv_id, []) == [
            (turn_no, *turn) for turn_no, turn in enumerate(expected_turns)
        ]


def test_empty_input_and_gap_count_overflow(spark):
    assert not collect_rows(
        fault_report(repair_conversations(make_conversations_df(spark, [])))
    )
    overflow_df = make_conversations_df(
        spark, [(1, -(2**63), "user", "Far."), (1, 2**63 - 1, "assistant", "Away.")]
    )
    assert collect_rows(fault_report(repair_conversations(overflow_df))) == [
        (1, None, 0, 0, 0, 0, 0)
    ]


def test_rejects_zero_insertion_cost(spark):
    with pytest.raises(ValueError, match="insertion"):
        repair_conversations(make_conversations_df(spark, []), EditCosts(insert=0))
