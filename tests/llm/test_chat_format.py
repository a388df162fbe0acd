"""Test chat formatting and lossless round-trip parsing. All turns are synthetic."""

import random
from dataclasses import replace

import pytest

from shelfwatch.llm.chat_format import (
    ALTERNATING,
    CHATML,
    HEADINGS,
    TurnOrder,
    format_chats,
    order_report,
)
from shelfwatch.llm.conversations import PART_BYTES, TURN_BYTES
from tests.llm.plain_versions import group_sorted_turns
from tests.llm.support import (
    make_conversations_df,
    edge_case_conversations,
    uses_python_udf,
)
from tests.support import collect_rows

# The assistant may call a tool up to twice before answering, so the last role alone does not determine the state.
TOOL_TURN_ORDER = TurnOrder(
    moves={
        "start": {"user": "asked"},
        "asked": {"tool": "one call", "assistant": "start"},
        "one call": {"tool": "two calls", "assistant": "start"},
        "two calls": {"assistant": "start"},
    },
    accepting=("start",),
)


def adversarial_conversations(template):
    """Generate turns containing full and partial control tokens and backslashes, including one long conversation."""
    rng = random.Random(11)
    fragments = [
        *template.controls,
        *template.labels.values(),
        "\\",
        "\\\\",
        "\n",
        "é😀",
        "$1",
        "\\E",
    ]
    fragments += [
        fragment
        for control in template.controls
        for fragment in (control[0], control[1:], control[:-1])
    ]
    roles = ["user", "assistant"] * 4 + [
        "system",
        "tool",
        "tool",
        template.closing,
        "User",
        "",
    ]
    return [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for conv_id in range(100, 300)
        for turn in range(200 if conv_id == 100 else rng.randint(1, 4))
    ]


def expected_turn_validation(order, turns):
    """Run the turn-order state machine and return ``(n_misplaced, first_misplaced, is_valid)``."""
    state, misplaced = next(iter(order.moves)), []
    for turn_no, (_, role, _) in enumerate(turns):
        misplaced += [] if role in order.moves[state] else [turn_no]
        state = order.moves[state].get(role, state)
    return (
        len(misplaced),
        min(misplaced, default=None),
        not misplaced and state in order.accepting,
    )


def test_formats_escaped_text_and_segments(spark):
    rows = [(1, 1, "assistant", "Use </turn>"), (1, 0, "user", r"#### a\b")]
    formatted_df = format_chats(make_conversations_df(spark, rows))
    (chat,) = formatted_df.collect()
    assert (
        chat.text
        == "### User: #\\#\\## a\\\\b</turn>\n### Assistant: Use <\\/turn></turn>\n"
    )
    assert [tuple(segment) for segment in chat.segments if segment.turn_no == 1] == [
        (1, "### Assistant: ", False),
        (1, "Use <\\/turn>", True),
        (1, "</turn>", False),
        (1, "\n", False),
    ]
    assert not uses_python_udf(formatted_df)


@pytest.mark.parametrize(
    ("template", "part_bytes"),
    [(HEADINGS, PART_BYTES), (replace(CHATML, order=TOOL_TURN_ORDER), 3 * TURN_BYTES)],
)
def test_conversations_round_trip_and_order_report_matches_reference(
    spark, template, part_bytes
):
    rows = [*edge_case_conversations(), *adversarial_conversations(template)]
    formatted_df = format_chats(
        make_conversations_df(spark, rows), template, part_bytes
    )
    parsed_df = formatted_df.withColumns(
        {"turns": template.read_turns("text"), "loss": template.loss_text("segments")}
    )
    parts = sorted(parsed_df.collect(), key=lambda row: row.part)
    expected = group_sorted_turns(rows)
    suffix = template.closing if template.train_on_closing else ""
    for conv_id, turns in expected.items():
        conv_parts = [row for row in parts if row.conv_id == conv_id]
        assert [tuple(turn) for row in conv_parts for turn in row.turns] == [
            turn[1:] for turn in turns
        ]
        answers = [text + suffix for _, role, text in turns if role == "assistant"]
        assert "".join(row.loss for row in conv_parts) == "".join(answers)
        text = "".join(row.text for row in conv_parts)
        assert list(map(text.count, template.controls)) == [len(turns)] * 2 + [0] * len(
            template.reserved
        )
        assert sorted(
            {segment.turn_no for row in conv_parts for segment in row.segments}
        ) == list(range(len(turns)))

    report = {
        conv_id: tuple(result)
        for conv_id, *result in collect_rows(order_report(formatted_df))
    }
    assert report == {
        conv_id: expected_turn_validation(template.order, turns)
        for conv_id, turns in expected.items()
    }
    assert {result[2] for result in report.values()} == {True, False}


def test_empty_input(spark):
    assert not collect_rows(
        order_report(format_chats(make_conversations_df(spark, [])))
    )


@pytest.mark.parametrize(
    "change",
    [
        {"closing": "$"},
        {"closing": "$$"},
        {"reserved": ("a\\b",)},
        {"other_label": " Other: "},
        {"other_label": " Other {}"},
        {"labels": {"user": " User", "users": " Users"}},
        {"labels": {"user": " User </"}},
    ],
)
def test_rejects_template_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(HEADINGS, **change)


def test_turn_order_rejects_undefined_states():
    with pytest.raises(ValueError, match="done"):
        replace(ALTERNATING, accepting=("done",))
