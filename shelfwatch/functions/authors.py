"""Extract and clean author names from free-text entries."""

from __future__ import annotations

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions import patterns
from shelfwatch.functions.text import (
    ColumnOrName,
    normalize_text,
    contains_any,
    null_to_empty,
    remove,
    trim,
)


class AuthorRule(NamedTuple):
    """A regex rule for extracting an author from a list entry.

    ``find`` captures a candidate at its leftmost match, and only runs on entries whose lowercased
    text contains one of the ``clues``. The optional ``keep`` pattern narrows the candidate, or
    rejects it if there is no match. ``via_by`` marks an explicit credit, in which case the title's
    last comma-separated segment is a subtitle rather than a name.
    """

    name: str
    clues: tuple[str, ...]
    find: str
    keep: str | None = None
    via_by: bool = False


# In order of precedence.
AUTHOR_RULES = (
    AuthorRule("possessive", ("'s", "’s", "ʼs"), patterns.POSSESSIVE_NAME),
    AuthorRule("comma_by", ("by",), patterns.COMMA_BY_NAME, via_by=True),
    AuthorRule(
        "by_before_date",
        ("by",),
        patterns.BY_NAME_BEFORE_DATE,
        patterns.SEVERAL_WORDS,
        via_by=True,
    ),
    AuthorRule(
        "by_coauthors",
        ("by",),
        patterns.BY_NAMES_BEFORE_DATE,
        patterns.CAPITALISED_NAME_LIST,
        via_by=True,
    ),
    AuthorRule("author_label", ("author",), patterns.AUTHOR_LABEL_NAME, via_by=True),
    AuthorRule(
        "colon_published",
        ("published",),
        patterns.COLON_NAME,
        patterns.AFTER_ANY_BY,
        via_by=True,
    ),
    AuthorRule("before_split_date", (",",), patterns.SEGMENT_BEFORE_SPLIT_DATE),
    AuthorRule("before_date", (",",), patterns.SEGMENT_BEFORE_DATE),
    AuthorRule("final_surname", (",",), patterns.FINAL_SURNAME),
    AuthorRule("final_by", ("by",), patterns.FINAL_BY_NAME),
)


@cache
def first_fitting_rule(text_col: str, lowered_col: str) -> Column:
    """Return the name of the first matching author rule, or null. ``lowered_col`` holds the lowercased text."""
    text = F.col(text_col)
    lowered = F.col(lowered_col)

    def matches_rule(rule: AuthorRule) -> Column:
        matches = (
            F.regexp_extract(text, rule.find, 1).rlike(rule.keep)
            if rule.keep
            else text.rlike(rule.find)
        )
        return contains_any(lowered, *rule.clues) & matches

    return F.coalesce(*(F.when(matches_rule(rule), rule.name) for rule in AUTHOR_RULES))


@cache
def author_by_rule(text_col: str, rule_col: str) -> Column:
    """Extract and clean the author using the rule named in ``rule_col``. The cleaned name may be empty."""
    text, rule_name = F.col(text_col), F.col(rule_col)

    def extract_name(rule: AuthorRule) -> Column:
        candidate = F.regexp_extract(text, rule.find, 1)
        return F.regexp_extract(candidate, rule.keep, 1) if rule.keep else candidate

    return clean_author(
        F.coalesce(
            *(
                F.when(rule_name == rule.name, extract_name(rule))
                for rule in AUTHOR_RULES
            )
        )
    )


def is_explicit_credit(rule_name: ColumnOrName) -> Column:
    """Return the ``via_by`` flag of the named rule, or false if the name is null."""
    return null_to_empty(rule_name).isin(
        *(rule.name for rule in AUTHOR_RULES if rule.via_by)
    )


def clean_author(name: ColumnOrName) -> Column:
    """Strip publication notes and dates from a name, then one stray quote and trailing punctuation."""
    stripped = remove(
        remove(trim(name), patterns.PUBLICATION_NOTE), patterns.MONTH_ONWARDS
    )
    return trim(
        F.rtrim(F.regexp_replace(stripped, patterns.ONE_OUTER_QUOTE, "$1"), F.lit(",."))
    )


def author_keys(author: ColumnOrName) -> Column:
    """Split co-authors into distinct normalized names. Commas are not delimiters, to preserve "Last, First"."""
    names = F.transform(
        F.split(normalize_text(author), ";|&| and "), lambda name: F.trim(name)
    )
    return F.array_distinct(F.array_remove(names, ""))
