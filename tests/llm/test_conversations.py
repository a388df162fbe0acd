"""Test splitting conversations into parts and propagating state across them. All turns are synthetic."""

import random

from pyspark.sql import functions as F

from shelfwatch.llm.conversations import TURN_BYTES, split_conversations, entry_states
from tests.llm.plain_versions import group_sorted_turns
from tests.llm.support import make_conversations_df, edge_case_conversations
from tests.support import collect_rows


def test_skewed_conversation_splits_into_bounded_parts_despite_duplicate_rows(spark):
    rows = [
        *edge_case_conversations(),
        *[(7, None, "user", "Again")] * 300,
        *((7, n // 3, "a", f"{n}") for n in range(300)),
    ]
    unsplit_df, split_df = split_conversations(
        make_conversations_df(spark, rows).repartition(3), 10 * TURN_BYTES
    )
    all_parts = sorted(
        unsplit_df.unionByName(split_df).collect(), key=lambda row: row.part
    )
    assert max(len(row.turns) for row in all_parts) == 10
    for conv_id, turns in group_sorted_turns(rows).items():
        parts = [row for row in all_parts if row.conversation.conv_id == conv_id]
        assert [tuple(turn) for row in parts for turn in row.turns] == turns
        assert [row.turns_before for row in parts] == [
            sum(len(row.turns) for row in parts[:n]) for n in range(len(parts))
        ]
        assert [row.is_last for row in parts] == [False] * (len(parts) - 1) + [True]


def test_states_propagate_through_multiple_group_levels_in_both_directions(spark):
    rng = random.Random(1)
    parts_by_conv = {1: sorted(rng.sample(range(60), 40)), 2: range(-30, 1), None: [0]}
    transitions, expected = [], []
    for conv_id, parts in parts_by_conv.items():
        state = 2
        for part in parts:
            transitions.append(((conv_id,), part, rng.sample(range(5), 5)))
            expected.append((conv_id, part, state))
            state = transitions[-1][2][state]
    df = spark.createDataFrame(
        transitions,
        "conversation struct<conv_id: bigint>, part bigint, exits array<int>",
    )
    actual = collect_rows(
        entry_states(df, 2, tables_per_row=4),
        F.col("conversation.conv_id"),
        "part",
        "state",
    )
    assert len(actual) == len(expected) and set(actual) == set(expected)
