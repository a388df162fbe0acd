"""Classify the decision values in review logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwatch.functions.text import ColumnOrName, null_to_empty, trim

# An empty decision counts as a ban, because logs that only list bans leave it blank.
BAN_DECISIONS = ("", "denied", "rejected", "banned")
RELEASE_DECISIONS = ("approved", "allowed", "overturned")


def _normalize_decision(decision: ColumnOrName) -> Column:
    return F.lower(trim(null_to_empty(decision)))


def is_ban(decision: ColumnOrName) -> Column:
    """Return true if the decision bans the publication."""
    return _normalize_decision(decision).isin(*BAN_DECISIONS)


def is_release(decision: ColumnOrName) -> Column:
    """Return true if the decision allows the publication."""
    return _normalize_decision(decision).isin(*RELEASE_DECISIONS)


def is_ruling(decision: ColumnOrName) -> Column:
    """Return true for a ban or a release, and false for other values such as ``pending``."""
    return _normalize_decision(decision).isin(*BAN_DECISIONS, *RELEASE_DECISIONS)
