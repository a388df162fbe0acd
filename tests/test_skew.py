"""Tests that skew-handling operators return correct results and distribute work across partitions."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from shelfwatch.operators.skew import (
    MINIMUM,
    SUM,
    lookup_join,
    with_global_row_number,
    compute_running_totals,
    top_n_per_group,
)
from shelfwatch.session import overriding
from tests.support import get_executed_plan, make_df, collect_rows


@pytest.fixture(autouse=True)
def many_partitions(spark):
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "7",
    }
    with overriding(spark, conf):
        yield


def test_join_with_aggregate_splits_skewed_partition(spark):
    facts_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 10 = 0, id, 1) as key", "id"
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with overriding(spark, low_threshold_conf):
        joined_df = lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(joined_df)
        assert sum(row["count"] == 18_000 for row in joined_df.collect()) == 18_000


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(
        spark.range(0, 100, 1, 4).selectExpr("id % 2 as key", "id"),
        ["key"],
        [F.desc("id")],
        2,
    )
    assert "Partial" in get_executed_plan(top_df)
    assert sorted(collect_rows(top_df)) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]


def test_rows_are_numbered_across_partitions(spark):
    values = random.Random(1).sample(range(10_000), 500)
    numbered_df = with_global_row_number(
        make_df(spark, [(value,) for value in values], "value int"),
        [F.desc("value")],
        "number",
    )
    assert sorted(collect_rows(numbered_df, "number", "value")) == list(
        enumerate(sorted(values, reverse=True), 1)
    )


def test_running_totals_accumulate_across_partitions_of_hot_key(spark):
    rng = random.Random(2)
    input_rows = []
    expected = []
    for key, size in (("a", 5), ("hot", 400), ("z", 30)):
        values = [900, *(rng.choice([None, rng.randrange(1000)]) for _ in range(size))]
        running_sums = accumulate(value or 0 for value in values)
        running_mins = accumulate(
            (1000 if value is None else value for value in values), min
        )
        input_rows += [(key, step, value, value) for step, value in enumerate(values)]
        expected += [
            (key, step, *totals)
            for step, totals in enumerate(zip(running_sums, running_mins))
        ]
    input_df = make_df(
        spark, input_rows, "key string, step int, total bigint, lowest bigint"
    )
    totals_df = compute_running_totals(
        input_df, ["key"], ["step"], {"total": SUM, "lowest": MINIMUM}
    )
    assert sorted(collect_rows(totals_df, *input_df.columns)) == expected
