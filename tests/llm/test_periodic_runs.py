"""Test block convolution against a brute-force comparison of all words at all periods, using synthetic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm.periodic_runs import (
    collapse_runs,
    find_periodic_runs,
    most_repeated,
)
from shelfwatch.llm.tasks import run_search
from shelfwatch.llm.tasks.number_transform import (
    LONGEST_BLOCK,
    PRIMES,
    BlockMatcher,
    NumberTheoreticTransform,
)
from tests.llm.plain_versions import collapse_repeats, periodic_runs
from tests.llm.support import documents, edge_case_documents, generate_text, words
from tests.support import collect_multiset, get_executed_plan, collect_rows


def detect_and_collapse_runs(texts, min_words=24, min_repeats=3):
    (results,) = run_search.analyze_repeats(
        [pa.array(texts, pa.string())], min_words, min_repeats
    )
    return [
        ([tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in results.to_pylist()
    ]


def generate_nested_repeats(rng, depth):
    """Generate nested repeats over a small vocabulary, so that blocks are themselves periodic and occur many times."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, rng.randrange(depth))
    ]
    repeated = (unit * 40)[: rng.randint(1, len(unit) * (40 if len(unit) < 7 else 5))]
    return repeated[rng.randrange(2) * rng.randrange(len(unit)) :] + rng.choices(
        "abx", k=rng.randint(1, 2)
    )


@pytest.mark.parametrize("length", [2, 16, 64, 2048, 2 * LONGEST_BLOCK])
def test_ntt_convolution_is_exact(length):
    prime = PRIMES[0]
    rng = np.random.default_rng(length)
    left, right = rng.choice([-(prime // 2), prime // 2, 12345], (2, length, 2))
    actual = NumberTheoreticTransform(length, prime).convolve(
        left.astype(float), right.astype(float)
    )
    linear_convolution = np.append(np.convolve(left[:, 1], right[:, 1]), 0)
    assert np.array_equal(
        actual[:, 1] % prime,
        (linear_convolution[:length] + linear_convolution[length:]) % prime,
    )


def test_collision_modulo_prime_is_not_a_match():
    blocks = np.array([[5, 5], [7, 7]])
    windows = np.array([[5 + PRIMES[0], 0], [7, 5], [0, 7], [0, 0]])
    columns, matches = BlockMatcher().occurrences(blocks, windows)
    assert columns.tolist() == [1] and matches.T.tolist() == [[False, True]]


@pytest.mark.parametrize(
    ("min_words", "min_repeats", "longest_block"),
    [(24, 3, LONGEST_BLOCK), (24, 3, 8), (1, 3, 4), (50, 4, 32)],
)
def test_nested_repeats_match_brute_force(
    monkeypatch, min_words, min_repeats, longest_block
):
    monkeypatch.setattr(run_search, "LONGEST_BLOCK", longest_block)
    rng = random.Random(longest_block)
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *map(list, fibonacci),
        *(generate_nested_repeats(rng, 3)[:500] for _ in range(400)),
    ]
    texts += [(["a"] * n + ["b"]) * 3 + ["a"] * (n // 2) for n in range(5, 70)]
    expected = [periodic_runs(text, min_words, min_repeats) for text in texts]
    actual = detect_and_collapse_runs(
        [" ".join(text) for text in texts], min_words, min_repeats
    )
    assert actual == [
        (runs, collapse_repeats(text, runs)) for text, runs in zip(texts, expected)
    ]


def test_minimum_run_length_boundary_across_periods_and_offsets():
    cases = [
        (start, max(24, 3 * period), period)
        for period in range(1, 70)
        for start in range(0, 66, 5)
    ]

    def make_text(start, length, period):
        return " ".join(
            [
                *(f"x{n}" for n in range(start)),
                *(f"w{n % period}" for n in range(length)),
            ]
        )

    assert [
        runs
        for runs, _ in detect_and_collapse_runs([make_text(*case) for case in cases])
    ] == [[case] for case in cases]
    assert not any(
        runs
        for runs, _ in detect_and_collapse_runs(
            [make_text(start, n - 1, period) for start, n, period in cases]
        )
    )


def test_long_repetitive_text_needs_few_match_extensions(monkeypatch):
    calls = []
    original_agreement = run_search._agreement
    monkeypatch.setattr(
        run_search,
        "_agreement",
        lambda *args: calls.append(1) or original_agreement(*args),
    )
    ((runs, collapsed),) = detect_and_collapse_runs([("la " * 70_000 + "end ") * 3])
    assert runs == [
        (0, 70_000, 1),
        (0, 210_003, 70_001),
        (70_001, 70_000, 1),
        (140_002, 70_000, 1),
    ]
    assert collapsed == "la end" and len(calls) < 1000


def test_handles_edge_cases_without_shuffle(spark):
    periodic_text = f" {generate_text(1, 5)}\n" + "round\tand\xa0round we go\r\n" * 9
    input_rows = [*edge_case_documents(), *[(20, periodic_text, None, None)] * 2]
    runs_df = find_periodic_runs(documents(spark, input_rows))
    runs = periodic_runs(words(periodic_text))
    assert runs == [(5, 36, 4)] and "Exchange" not in get_executed_plan(runs_df)
    assert sorted(
        collect_rows(runs_df, "doc_id", "n_words", "collapsed"), key=repr
    ) == sorted(
        (
            (
                n,
                len(words(text)),
                collapse_repeats(words(text), runs if n == 20 else []),
            )
            for n, text, _, _ in input_rows
        ),
        key=repr,
    )
    assert not collect_rows(find_periodic_runs(documents(spark, [])))

    expected_rows = [
        (n, collapse_repeats(words(text), runs) if n == 20 else text, *rest)
        for n, text, *rest in input_rows
    ]
    assert collect_multiset(
        collapse_runs(documents(spark, input_rows))
    ) == collect_multiset(documents(spark, expected_rows))


def test_most_repeated_breaks_ties_by_earliest_start(spark):
    texts = ["a b c " * 9 + "d e " * 12 + "f g h " * 12, "no run"]
    runs_df = find_periodic_runs(documents(spark, list(enumerate(texts))))
    most_repeated_df = runs_df.select(
        "doc_id", most_repeated("runs").alias("best")
    ).select("doc_id", "best.*")
    assert sorted(collect_rows(most_repeated_df)) == [
        (0, 27, 24, 2),
        (1, None, None, None),
    ]
    with pytest.raises(ValueError, match="three"):
        find_periodic_runs(documents(spark, []), min_repeats=2)
