"""Tests that skew-handling code paths return the same results as the standard paths."""

import math
import random
import statistics

import pytest
from pyspark.sql.functions import col, count, spark_partition_id, when

from barscreen.operators.bars import bars_as_of
from barscreen.operators.components import connected_components
from barscreen.operators.medians import aggregate_with_median
from barscreen.operators.skew import ROWS_PER_TASK_SETTING, find_hot_keys, salted_join
from barscreen.plans import quality, quality_sql
from tests.builders import at, bar, deliveries, create_feed_df, write_tables
from tests.compare import assert_matches_sql, assert_same_rows


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed 9,000-row DataFrame where key 0 and the null key each have 3,000 rows."""
    configure(ROWS_PER_TASK_SETTING, 150)
    key = when(col("id") < 3000, 0).when(col("id") < 6000, col("id"))
    return spark.range(9000).withColumn("key", key)


def test_find_hot_keys_returns_only_skewed_keys(lopsided):
    assert {row.hot_key.key for row in find_hot_keys(lopsided, ["key"]).collect()} == {
        0,
        None,
    }
    assert find_hot_keys(lopsided, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(
    spark, configure, lopsided, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    lookup_df = spark.range(5500).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_join(lopsided, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, lopsided.join(lookup_df, "key", how))
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2000


def test_bars_as_of_uses_more_partitions_for_many_timestamps(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 100)
    rows = [
        bar(day_num, symbol=f"s{symbol}")
        for symbol in range(1000)
        for day_num in (1, 2)
    ]
    bars = bars_as_of(
        create_feed_df(spark, rows), [at(day_num) for day_num in range(2, 12)]
    )
    partition_sizes = [
        row["count"] for row in bars.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1000


def test_medians_of_large_groups_are_exact(spark, tiny_tasks):
    rng = random.Random(1)
    groups = {
        "odd": [rng.gauss(0, 1) for _ in range(501)],
        "even": [rng.gauss(0, 1) for _ in range(500)],
        "two far halves": [
            rng.random() + side * 1e6 for side in (0, 1) for _ in range(50)
        ],
        "mostly equal": [0.0] * 200 + [rng.gauss(0, 1) for _ in range(100)],
        "dense among outliers": [1 + rng.random() * 1e-9 for _ in range(98)]
        + [-1e300, 1e300],
        "infinite ends": [
            -math.inf,
            math.inf,
            -1.7e308,
            1.7e308,
            *map(float, range(20)),
        ],
        "few": [3.0, 1.0, 2.0, 10.0],
        "single": [7.0],
        "none": [],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value double")
    medians = aggregate_with_median(df, ["name"], [count("value")], "value", "median")
    expected = [
        (n, len(v), statistics.median(v) if v else None) for n, v in groups.items()
    ]
    assert_same_rows(medians, expected, 0)


@pytest.mark.parametrize("chance_of_change", [0, 0.05, 0.7])
def test_revision_history_of_heavily_polled_bar_matches_sql(
    spark, tmp_path, tiny_tasks, chance_of_change
):
    rng, close, polls = random.Random(2), 10, []
    for i in range(300):
        if rng.random() < chance_of_change:
            close = rng.choice([9, 10, None])
        polls.append(
            bar(1, symbol="a", close=close, received_at=at(1, f"10:0{i // 100}"))
        )
    folder = write_tables(
        tmp_path, bar_feed=deliveries([*polls, bar(2, symbol="a")]) * 2
    )
    revisions = quality.bar_revision_history(spark, folder)
    assert_matches_sql(revisions, folder, quality_sql.BAR_REVISION_HISTORY)


def test_connected_components_handles_chains_cycles_and_stars(spark):
    chain = random.Random(3).sample(range(60), 60)
    cycle = [100, 103, 101, 102]
    leaves = range(200, 240)
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle),
        *[(299, leaf) for leaf in leaves],
    ]
    edges.append((400, 400))
    roots = connected_components(spark.createDataFrame(edges, "node int, parent int"))
    nodes = [*chain, *cycle, *leaves, 299]
    assert_same_rows(roots, [(node, node // 100 * 100) for node in nodes if node % 100])
