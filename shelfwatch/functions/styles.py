"""Per-state configuration of the markers and headings in bulleted lists."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwatch.functions import patterns
from shelfwatch.functions.text import ColumnOrName, to_column, remove
from shelfwatch.schemas import STYLE_SCHEMA, UNKNOWN

# Styles are compiled into the query plan. This limit is far above the number of prison systems.
MAX_STYLED_STATES = 10_000


def _escape_regex(text: str) -> str:
    return "".join(
        char if char.isascii() and char.isalnum() else rf"\x{{{ord(char):X}}}"
        for char in text
    )


def _regex_alternation(literals: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(_escape_regex, literals))})" if literals else "(?!)"


def _numeric_range_regex(start: str, end: str) -> str:
    """Build a regex for the digit strings from ``start`` to ``end`` inclusive. Both must have the same length."""
    if not start.strip("0") and not end.strip("9"):
        return "[0-9]" * len(start)
    min_suffix = "0" * len(start[1:])
    max_suffix = "9" * len(start[1:])
    branches = (
        digit
        + _numeric_range_regex(
            start[1:] if digit == start[0] else min_suffix,
            end[1:] if digit == end[0] else max_suffix,
        )
        for digit in map(str, range(int(start[0]), int(end[0]) + 1))
    )
    return f"(?:{'|'.join(branches)})"


class ListStyle(NamedTuple):
    """Java regular expressions for the markers and headings in a state's lists.

    ``bullet`` and ``sub_bullet`` are matched against the untrimmed line, and ``marker`` is then stripped
    from the trimmed line. The remainder is a year heading if it matches ``year_header``, and a
    candidate series heading if it matches ``series_word``.
    """

    bullet: str = patterns.BULLET
    sub_bullet: str = patterns.SUB_BULLET
    marker: str = patterns.MARKER
    year_header: str = patterns.YEAR_HEADER
    series_word: str = patterns.SERIES_WORD

    @classmethod
    def from_signs(
        cls,
        bullets: Sequence[str] = ("•",),
        max_indent: int = 4,
        sub_bullets: Sequence[str] = ("o",),
        first_year: int = 2000,
        last_year: int = 2099,
        year_prefixes: Sequence[str] = (),
        series_words: Sequence[str] = ("series",),
    ) -> ListStyle:
        """Build a style from literal markers and words. The defaults are equivalent to the default style.

        A bullet follows at most ``max_indent`` whitespace characters; a sub-bullet needs whitespace on both sides.
        A year may follow one of the prefixes. Series words are matched as whole words, ignoring case.
        """
        if max_indent < 0 or not 0 <= first_year <= last_year <= 9999:
            raise ValueError(
                f"No line has an indentation of {max_indent}, or a year in {first_year}-{last_year}."
            )
        year_regex = _numeric_range_regex(f"{first_year:04}", f"{last_year:04}")
        series_regex = _regex_alternation(series_words)
        return cls(
            bullet=patterns.EXACT_CASE
            + rf"\A\s{{0,{max_indent}}}{_regex_alternation(bullets)}",
            sub_bullet=patterns.EXACT_CASE
            + rf"\A\s+{_regex_alternation(sub_bullets)}\s",
            marker=patterns.EXACT_CASE
            + rf"\A{_regex_alternation(sorted([*bullets, *sub_bullets], key=len, reverse=True))}\s*",
            year_header=rf"\A{_regex_alternation(year_prefixes)}?{year_regex}\z",
            series_word=(
                patterns.ANY_CASE if "".join(series_words).isascii() else "(?isU)"
            )
            + f"(?={series_regex}){patterns.WORD_START}{series_regex}{patterns.WORD_END}",
        )

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns required to resolve a row's style."""
        return ()

    def apply(self, field: str, build_expr: Callable[[str], Column]) -> Column:
        """Call ``build_expr`` with the pattern named by ``field`` and return the expression."""
        return build_expr(getattr(self, field))


DEFAULT_STYLE = ListStyle()


@dataclass(frozen=True, eq=False)
class StateStyles:
    """List styles keyed by ``state``, for cleaning all states in one pass. A null state is treated as ``unknown``."""

    by_state: Mapping[str, ListStyle]
    default: ListStyle = DEFAULT_STYLE

    @classmethod
    def from_table(
        cls, df: DataFrame, default: ListStyle = DEFAULT_STYLE
    ) -> StateStyles:
        """Load styles from ``STYLE_SCHEMA`` rows, each holding a state and the arguments of ``ListStyle.from_signs``.

        Multiple markers or words are delimited by ``|``, and a null or missing column uses the argument's default.
        Rows are deduplicated. Conflicting rows for a state, or an unexpected column, raise ``ValueError``.
        """
        schema = StructType.fromDDL(STYLE_SCHEMA)
        if "state" not in df.columns or not set(df.columns) <= set(schema.names):
            raise ValueError(
                f"Styles need a state and may have the columns {schema.names}; got {df.columns}."
            )
        typed_columns = [
            F.col(field.name).cast(field.dataType)
            for field in schema
            if field.name in df.columns
        ]
        rows = df.select(typed_columns).distinct().take(MAX_STYLED_STATES + 1)
        by_state = {}
        if len(rows) > MAX_STYLED_STATES:
            raise ValueError(
                f"A table of styles may have {MAX_STYLED_STATES} different rows at most."
            )
        for row in rows:
            options = {
                name: value for name, value in row.asDict().items() if value is not None
            }
            if (state := options.pop("state", UNKNOWN)) in by_state:
                raise ValueError(f"The state {state!r} has more than one style.")
            list_options = {
                name: [*filter(None, text.split("|"))]
                for name, text in options.items()
                if isinstance(text, str)
            }
            by_state[state] = ListStyle.from_signs(**options | list_options)
        return cls(by_state, default)

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns required to resolve a row's style."""
        return ("state",)

    def apply(self, field: str, build_expr: Callable[[str], Column]) -> Column:
        """Build one CASE WHEN branch per distinct pattern. A pattern in a column would be recompiled for every row."""
        states_by_pattern = defaultdict(list)
        for state, style in sorted(self.by_state.items()):
            states_by_pattern[getattr(style, field)].append(state)
        states_by_pattern.pop(getattr(self.default, field), None)
        case_expr = F.when(F.lit(False), None)
        for pattern, states in states_by_pattern.items():
            case_expr = case_expr.when(
                F.coalesce("state", F.lit(UNKNOWN)).isin(states), build_expr(pattern)
            )
        return case_expr.otherwise(self.default.apply(field, build_expr))


Style = ListStyle | StateStyles


def matches_style(text: ColumnOrName, style: Style, field: str) -> Column:
    """Return whether the text matches the style pattern named by ``field``."""
    return style.apply(field, to_column(text).rlike)


def strip_marker(text: ColumnOrName, style: Style) -> Column:
    """Remove one leading list marker and the whitespace after it."""
    return style.apply("marker", lambda pattern: remove(text, pattern))
