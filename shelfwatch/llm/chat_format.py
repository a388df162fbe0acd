"""Chat formatting: conversations as training text, with a flag on the segments that count towards the loss.

A template declares the markers, the roles that are trained on, and a finite-state machine for the order of
turns. The machine reads a conversation's roles. At each turn it emits that role's segments, and notes the
turn as misplaced if it has no such move. Everything here is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions.arrays import nested_literal, let, index_range
from shelfwatch.functions.text import ColumnOrName, contains_any
from shelfwatch.llm.conversations import (
    PART_KEY,
    PART_BYTES,
    split_conversations,
    entry_states,
    scan_states,
)
from shelfwatch.operators.barrier import with_computed_columns

ESCAPE = "\\"


@dataclass(frozen=True)
class TurnOrder:
    """For each state, the roles that may speak and the state that follows. The first state is the start."""

    moves: Mapping[str, Mapping[str, str]]
    accepting: Sequence[str]

    def __post_init__(self) -> None:
        named = {
            *self.accepting,
            *(state for moves in self.moves.values() for state in moves.values()),
        }
        if not self.moves or not named <= set(self.moves):
            raise ValueError(
                f"These states have no entry in moves: {sorted(named - set(self.moves))}."
            )

    def move(self, state: Column, role: Column) -> Column:
        """The number of the next state; null if the role may not speak."""
        states = list(self.moves)
        table = [
            {role: states.index(after) for role, after in moves.items()}
            for moves in self.moves.values()
        ]
        return nested_literal(table, "array<map<string, int>>")[state][role]

    def step(self, state: Column, role: Column) -> Column:
        """``move``, except that a misplaced turn leaves the state as it is, so later faults are found too."""
        return F.coalesce(self.move(state, role), state)

    def accepts(self, state: Column) -> Column:
        """Whether a conversation may end in this state."""
        return F.lit([name in self.accepting for name in self.moves])[state]


# An optional system turn, and then one or more questions, each with its answer.
ALTERNATING = TurnOrder(
    moves={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=("answered",),
)


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as ``opening``, its role's label, its escaped text, ``closing`` and ``separator``.

    A role without a label gets ``other_label``, with its percent-encoded name for the braces. The loss covers
    the texts of ``trained_roles``, and with ``train_on_closing`` their closing markers. The two markers and the
    ``reserved`` strings are the controls, which no text may spell. A template whose output could not be
    read back raises ``ValueError``.
    """

    opening: str
    labels: Mapping[str, str]
    other_label: str
    closing: str
    separator: str = "\n"
    reserved: Sequence[str] = ()
    trained_roles: Sequence[str] = ("assistant",)
    train_on_closing: bool = False
    order: TurnOrder = ALTERNATING

    def __post_init__(self) -> None:
        before_name, slot, after_name = self.other_label.partition("{}")
        labels = [*self.labels.values(), self.other_label]
        begun_closings = tuple(self.closing[:n] for n in range(1, len(self.closing)))
        faults = {
            "A control needs two or more characters": min(map(len, self.controls)) < 2,
            "No marker or label may hold a backslash": ESCAPE
            in "".join([*self.controls, *labels, self.separator]),
            "other_label needs {} before white space or one of :>|]": not slot
            or after_name[:1] not in set(" \n:>|]"),
            "No label may begin with another": any(
                one.startswith(other)
                for one, other in permutations([*self.labels.values(), before_name], 2)
            ),
            "The closing marker may overlap neither itself nor a label": any(
                self.closing in text or text.endswith(begun_closings)
                for text in (
                    self.closing[1:],
                    *(self.opening + label for label in labels),
                )
            ),
        }
        if any(faults.values()):
            raise ValueError(
                " ".join(f"{rule}." for rule, is_broken in faults.items() if is_broken)
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The strings that only the template may write."""
        return (self.opening, self.closing, *self.reserved)

    def escape(self, text: Column) -> Column:
        r"""Double each backslash, and put one after the first character of each control: ``<\/turn>``."""
        starts = "|".join(
            f"{_escape_regex(control[0])}(?={_escape_regex(control[1:])})"
            for control in self.controls
        )
        escaped = F.regexp_replace(text, rf"\\|{starts}", r"$0\\")
        return F.when(contains_any(text, ESCAPE, *self.controls), escaped).otherwise(
            text
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        """The inverse of ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turn_no: Column, role: Column, text: Column) -> Column:
        """What the machine emits for one turn, as ``(turn_no, text, loss)`` structs."""
        other_label = F.replace(
            F.lit(self.other_label), F.lit("{}"), F.url_encode(role)
        )
        label = F.coalesce(
            nested_literal(self.labels, "map<string, string>")[role], other_label
        )
        is_trained = role.isin(*self.trained_roles)
        emitted = (
            (F.concat(F.lit(self.opening), label), F.lit(False)),
            (self.escape(text), is_trained),
            (F.lit(self.closing), is_trained & F.lit(self.train_on_closing)),
            (F.lit(self.separator), F.lit(False)),
        )
        numbered = turn_no.alias("turn_no")
        return F.array(
            *(
                F.struct(numbered, piece.alias("text"), loss.alias("loss"))
                for piece, loss in emitted
            )
        )

    def read_turns(self, formatted: ColumnOrName) -> Column:
        """The ``(role, text)`` of each turn, from formatted text alone."""
        before_name, _, after_name = self.other_label.partition("{}")
        other_label = (
            rf"{_escape_regex(before_name)}([\w.*+%-]*+){_escape_regex(after_name)}"
        )
        head = rf"\A{_escape_regex(self.opening)}({'|'.join([*map(_escape_regex, self.labels.values()), other_label])})"
        roles = nested_literal(
            {label: role for role, label in self.labels.items()}, "map<string, string>"
        )

        def read(turn: Column) -> Column:
            role = F.coalesce(
                roles[F.regexp_extract(turn, head, 1)],
                F.url_decode(F.regexp_extract(turn, head, 2)),
            )
            return F.struct(
                role.alias("role"),
                self.unescape(F.regexp_replace(turn, head, "")).alias("text"),
            )

        pieces = F.split(formatted, _escape_regex(self.closing + self.separator))
        return let(
            pieces,
            lambda closed: F.transform(F.slice(closed, 1, F.size(closed) - 1), read),
        )

    def loss_text(self, segments: ColumnOrName) -> Column:
        """All that lies under the loss mask, unescaped and joined."""
        return self.unescape(
            F.concat_ws("", F.filter(segments, lambda segment: segment["loss"])["text"])
        )


HEADINGS = ChatTemplate(
    opening="###",
    labels={"system": " System: ", "user": " User: ", "assistant": " Assistant: "},
    other_label=" Other {}: ",
    closing="</turn>",
)
# The markers of the public ChatML format, in which a model also learns to end its turn.
CHATML = ChatTemplate(
    opening="<|im_start|>",
    labels={"system": "system\n", "user": "user\n", "assistant": "assistant\n"},
    other_label="other {}\n",
    closing="<|im_end|>",
    reserved=("<|endoftext|>",),
    train_on_closing=True,
)


def _parts_with_entry_state(
    rows: DataFrame, order: TurnOrder, part_bytes: int
) -> DataFrame:
    """Every part, with the ``state`` in which the machine reaches it."""
    whole, split = split_conversations(rows, part_bytes)
    exits = F.transform(
        index_range(F.lit(len(order.moves))),
        lambda state: F.aggregate("turns.role", state, order.step),
    )
    states = entry_states(split.select(*PART_KEY, exits.alias("exits")), start=0)
    return whole.withColumn("state", F.lit(0)).unionByName(split.join(states, PART_KEY))


def format_chats(
    rows: DataFrame, template: ChatTemplate = HEADINGS, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows: one row per conversation, or per part of a long one.

    Beside ``conv_id``, ``part`` and ``is_whole``, a row has the formatted ``text`` and the same as ``segments``
    of ``(turn_no, text, loss)``, with turns numbered from 0. ``misplaced`` lists the turns that the order does
    not allow, and ``unfinished`` marks a conversation's last row if it may not end there. Such conversations
    are formatted all the same; ``order_report`` tells which to keep.

    Turns go by ``turn``, nulls first, and ties by role and text. Repeated rows are turns of their own. A null role
    or text is empty, and null ids are one conversation. Texts of any length stay whole. Other columns
    are ignored, whatever their names, and no rows give no rows.
    """
    order = template.order
    first = F.col("turns_before")
    states = scan_states(F.col("turns.role"), F.col("state"), order.step)
    walked = with_computed_columns(
        _parts_with_entry_state(rows, order, part_bytes), {"states": states}
    )

    def if_misplaced(turn: Column, at: Column) -> Column:
        return F.when(
            F.isnull(order.move(F.col("states")[at], turn["role"])), first + at
        )

    segments = F.transform(
        "turns",
        lambda turn, at: template.segments(first + at, turn["role"], turn["text"]),
    )
    return with_computed_columns(walked, {"segments": F.flatten(segments)}).select(
        *("conversation.conv_id", "part", "is_whole"),
        F.concat_ws("", "segments.text").alias("text"),
        "segments",
        F.array_compact(F.transform("turns", if_misplaced)).alias("misplaced"),
        (F.col("is_last") & ~order.accepts(F.element_at("states", -1))).alias(
            "unfinished"
        ),
    )


def order_aggregates() -> list[Column]:
    """The aggregates of ``order_report``, for a caller who groups by ``conv_id`` for more."""
    n_misplaced = F.sum(F.size("misplaced"))
    return [
        n_misplaced.alias("n_misplaced"),
        F.min(F.array_min("misplaced")).alias("first_misplaced"),
        ((n_misplaced == 0) & ~F.bool_or("unfinished")).alias("is_valid"),
    ]


def order_report(formatted: DataFrame) -> DataFrame:
    """``conv_id, n_misplaced, first_misplaced, is_valid`` for each conversation that ``format_chats`` gave."""
    return formatted.groupBy("conv_id").agg(*order_aggregates())
