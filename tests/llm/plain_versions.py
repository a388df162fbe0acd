"""Naive pure-Python reference implementations used to verify the operators."""

import re
from collections import defaultdict
from itertools import groupby, product

WHITESPACE = " \t\n\v\f\r"
# State transitions for (s?(ua)+)?, keyed by the initial of the previous role.
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def group_sorted_turns(rows):
    """Return sorted ``(turn, role, text)`` rows per conversation, with null roles and texts as empty strings."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
        for conv_id, turns in conversations.items()
    }


def find_row_faults(turns):
    faults, seen = [], set()
    for _, role, text in turns:
        stripped = text.strip(WHITESPACE)
        if not stripped or (role, text) in seen:
            faults.append("duplicate" if stripped else "blank")
        else:
            faults.append(None if stripped[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def count_faults(turns):
    """Return fault counts as ``(gaps, blank, duplicate, truncated, illegal)``."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults = find_row_faults(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal = sum(
        prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
        for prev, curr in zip(turns, turns[1:])
    )
    return gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal


def _candidate_row_edits(row, fault, costs):
    """Yield ``(cost, edit code, output turns)`` for each edit allowed on a row."""
    rerole_cost, delete_cost, _, truncated_cost = costs
    _, role, text = row
    yield delete_cost, "D", ()
    if fault in (None, "truncated"):
        penalty = truncated_cost if fault else 0
        yield penalty, "K", ((role, text),)
        yield from (
            (penalty + rerole_cost, "R", ((new_role, text),))
            for new_role in ROLES.values()
        )


def _candidate_insertions(costs):
    sequences = ("", "u", "a", "ua", "au")
    return [
        (
            costs[2] * len(seq),
            "I" * len(seq),
            tuple((ROLES[initial], "") for initial in seq),
        )
        for seq in sequences
    ]


def _build_edit_steps(turns, costs):
    steps = [_candidate_insertions(costs)]
    for row, fault in zip(turns, find_row_faults(turns)):
        steps += [
            list(_candidate_row_edits(row, fault, costs)),
            _candidate_insertions(costs),
        ]
    return steps


def repair_brute_force(turns, costs=(1, 2, 5, 5)):
    """Return ``(cost, audit, turns)`` for the minimum-cost valid edit script, found by exhaustive search."""
    scripts = (zip(*script) for script in product(*_build_edit_steps(turns, costs)))
    repairs = (
        (sum(step_costs), "".join(edits), sum(step_turns, ()))
        for step_costs, edits, step_turns in scripts
    )
    return min(
        r
        for r in repairs
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "?" for role, _ in r[2]))
    )


def repair_dynamic_programming(turns, costs=(1, 2, 5, 5)):
    """Compute the brute-force result for long conversations by scanning backward, keeping the best script per state."""
    best = {"": (0, "", ()), "a": (0, "", ())}
    for choices in reversed(_build_edit_steps(turns, costs)):
        candidates = defaultdict(list)
        for state, (step_cost, edits, step_turns) in product(ROLE_TRANSITIONS, choices):
            path = [state, *(role[:1] or "?" for role, _ in step_turns)]
            if path[-1] in best and all(
                curr in ROLE_TRANSITIONS.get(prev, "")
                for prev, curr in zip(path, path[1:])
            ):
                cost, audit, suffix_turns = best[path[-1]]
                candidates[state].append(
                    (step_cost + cost, edits + audit, step_turns + suffix_turns)
                )
        best = {state: min(repairs) for state, repairs in candidates.items()}
    return best[""]


def periodic_runs(words, min_words=24, min_repeats=3):
    """Return ``(start, length, period)`` for every run by comparing words at each candidate period."""
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for is_match, group in groupby(map(str.__eq__, words, words[period:])):
            count = len(list(group))
            if is_match and count + period >= max(min_words, min_repeats * period):
                periods.setdefault((start, count + period), period)
            start += count
    return sorted(
        ((*run, period) for run, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_repeats(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)
