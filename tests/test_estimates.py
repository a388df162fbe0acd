"""Tests that sketches stay within their error bounds, using inputs large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

from shelfwatch.plans.titles import approx_distinct_titles
from shelfwatch.plans.trends import (
    approx_ban_age_quantiles,
    approx_frequent_publications,
)
from tests.support import fold, collect_rows, write_tables


def test_approx_distinct_titles_within_error_bounds(spark, tmp_path):
    rng = random.Random(1)
    year_by_date = {
        "2019": "2019",
        "2019-03-07": "2019",
        "2020": "2020",
        "2021-02-30": "unknown",
    }
    records = [
        {"state": "all", "title": "Rare", "date": "2020"},
        {"state": "west", "title": " ", "date": "2020"},
    ]
    for _ in range(60_000):
        title = rng.choice(["T", "t"]) + str(rng.randrange(40_000))
        records.append(
            {
                "state": rng.choice(["north", "south"]),
                "title": title,
                "date": rng.choice(list(year_by_date)),
            }
        )
    titles_by_group = defaultdict(list)
    for record in filter(lambda record: fold(record["title"]), records):
        state = record["state"]
        year = year_by_date[record["date"]]
        rollup_groups = (
            ("state", state, "all"),
            ("year", "all", year),
            ("total", "all", "all"),
        )
        for group in (("state_year", state, year), *rollup_groups):
            titles_by_group[group].append(fold(record["title"]))

    actual = collect_rows(
        approx_distinct_titles(
            spark, write_tables(tmp_path, {"submitted_records": records})
        )
    )
    assert sorted(row[:4] for row in actual) == sorted(
        (*group, len(keys)) for group, keys in titles_by_group.items()
    )
    for *group, _, estimate in actual:
        exact = len(set(titles_by_group[tuple(group)]))
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_frequent_publications_within_error_bounds(spark, tmp_path):
    names = [f"once {n}" for n in range(50_000)] + [
        f"Often  {n}" for n in range(50, 200, 5) for _ in range(n)
    ]
    random.Random(2).shuffle(names)
    reviews = [
        (1, row_no, "north", name) for row_no, name in enumerate([*names, None, " "])
    ]
    data_dir = write_tables(tmp_path, {"review_rows": reviews + reviews[:1] * 500})
    actual = collect_rows(approx_frequent_publications(spark, data_dir))
    counts = Counter(map(fold, names))

    assert {key for key, n in counts.items() if n >= 0.002 * len(names)} <= {
        key for key, *_ in actual
    }
    for key, estimate, n_total in actual:
        assert n_total == len(names)
        assert counts[key] >= 0.001 * n_total >= abs(estimate - counts[key])


def test_approx_ban_age_quantiles_within_error_bounds(spark, tmp_path):
    rng = random.Random(3)
    received_date = date(2024, 6, 1)
    ages = {
        "north": sorted(rng.randrange(9000) for _ in range(60_000)),
        "south": [0],
        "east": [1, 2, 500],
    }
    records = [
        {"doc_id": 1, "state": state, "date": str(received_date - timedelta(age))}
        for state in ages
        for age in ages[state]
    ]
    excluded = [(1, "2024-06-02"), (1, "2020"), (1, " 2020-01-01"), (2, "2020-01-01")]
    records += [
        {"doc_id": doc_id, "state": "west", "date": raw_date}
        for doc_id, raw_date in excluded
    ]
    deliveries = [(1, None, "other", "", datetime(2024, 6, 1, 23, 59, tzinfo=UTC))]
    data_dir = write_tables(
        tmp_path, {"submitted_records": records, "deliveries": deliveries}
    )

    actual = collect_rows(approx_ban_age_quantiles(spark, data_dir))
    assert {row[0] for row in actual} == set(ages)
    for state, n, *estimates, max_age in actual:
        assert (n, max_age) == (len(ages[state]), ages[state][-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in ages[state]
            assert bisect_left(ages[state], estimate) / n <= quantile + 0.01
            assert bisect_right(ages[state], estimate) / n >= quantile - 0.01
