"""Tests that peak memory per task stays bounded regardless of market size."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from barscreen.operators import kdj_state
from barscreen.operators.indicators import kdj
from barscreen.operators.series import SYMBOL_KEYS, pack_series
from barscreen.plans.catalog import QUERIES
from barscreen.schemas import KDJ_INPUTS
from barscreen.settings import Periods
from tests.builders import (
    PRICES_WITH_NULLS,
    at,
    deliveries,
    create_df,
    listing_rows,
    series,
    with_j,
    write_tables,
)

SMOOTHING_QUERIES = [
    "watcher_digest",
    "refresh_from_stored_lines",
    "refresh_before_close",
    "watch_rule_activity",
    "refresh_backfill",
    "stream_history_upsert",
    "kdj_from_saved_state",
]
PACKING_QUERIES = [
    "watchlist_signals",
    "watcher_digest",
    "refresh_from_stored_lines",
    "refresh_before_close",
    "watch_rule_activity",
    "refresh_backfill",
    "stream_history_upsert",
    "kdj_from_saved_state",
]


def generate_kernel_batch(num_series: int, num_bars: int) -> list[pa.Array]:
    """Generate kernel arguments for series of random closes, with varied periods and states."""

    def to_list_array(values: np.ndarray, size: int) -> pa.Array:
        return pa.ListArray.from_arrays(
            np.arange(num_series + 1, dtype=np.int32) * size, values
        )

    rng = np.random.default_rng(0)
    size = num_series * (num_bars + 1)
    prices = [
        to_list_array(np.ones(size), num_bars + 1),
        to_list_array(np.zeros(size), num_bars + 1),
    ]
    prices.append(to_list_array(rng.random(num_series * num_bars), num_bars))
    n, m, gap = rng.integers(1, 10, (3, num_series))
    k, d = rng.random((2, num_series))
    return [*prices, *map(pa.array, (n, m, k, d, gap, np.full(num_series, 2)))]


def test_smoothing_large_batch_has_bounded_peak_memory():
    batch = generate_kernel_batch(5_000, 300)
    tracemalloc.start()
    try:
        resumed = kdj_state._resume_series(*batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40e6
    assert resumed.equals(kdj_state._resume_block(*batch))


@pytest.mark.parametrize("name", SMOOTHING_QUERIES)
def test_query_limits_bars_per_kernel_call(
    spark, tmp_path, configure, monkeypatch, name
):
    def resume_with_size_check(high, *args, **kwargs):
        if len(high) > 1600:
            raise ValueError(f"{len(high)} bars at once")
        return original_resume(high, *args, **kwargs)

    original_resume = kdj_state.resume
    codes = [str(600000 + i) for i in range(30)]
    monkeypatch.setattr(kdj_state, "resume", resume_with_size_check)
    monkeypatch.setattr(kdj_state, "_BLOCK_BARS", 1000, raising=False)
    configure("spark.sql.shuffle.partitions", 1)
    prices = [with_j(j) for j in (50, 90, 5, 10) * 135]
    bars = [bar for code in codes for bar in series(prices, symbol=f"sh{code}")]
    rule_defaults = {"watcher_id": 1, "n": 1, "m": 1, "created_at": at(1)}
    rules = [{"rule_id": int(code), "code": code, **rule_defaults} for code in codes]
    listings = listing_rows(codes, ["000001"])
    folder = write_tables(
        tmp_path, bar_feed=deliveries(bars), watch_rules=rules, **listings
    )
    assert QUERIES[name](spark, folder).collect()


@pytest.mark.parametrize("name", PACKING_QUERIES)
def test_query_limits_bars_per_arrow_batch(
    spark, tmp_path, configure, monkeypatch, name
):
    def resume_with_size_check(*columns: pa.Array) -> pa.Array:
        if (num_bars := len(columns[0].values)) > 1000:
            raise ValueError(f"{num_bars} bars in a batch of 30 rows")
        return original_resume_series(*columns)

    original_resume_series = kdj_state._resume_series
    codes = [str(600000 + i) for i in range(10)]
    monkeypatch.setattr(kdj_state, "_resume_series", resume_with_size_check)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 30)
    configure("spark.sql.shuffle.partitions", 1)
    prices = [with_j(j) for j in (50, 90, 5, 10) * 130]
    bars = [bar for code in codes for bar in series(prices, symbol=f"sh{code}")]
    rule_defaults = {"watcher_id": 1, "n": 1, "m": 1, "created_at": at(1)}
    rules = [{"rule_id": int(code), "code": code, **rule_defaults} for code in codes]
    listings = listing_rows(codes, ["000001"])
    folder = write_tables(
        tmp_path, bar_feed=deliveries(bars), watch_rules=rules, **listings
    )
    assert QUERIES[name](spark, folder).collect()


@pytest.mark.parametrize("batch_rows", [1, 3, 10_000])
def test_kd_values_are_independent_of_arrow_batch_size(spark, configure, batch_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    configure("spark.sql.shuffle.partitions", 1)
    sizes = (1, 14, 15, 16, 17, 31, 32, 104)
    prices = PRICES_WITH_NULLS * 13
    periods = Periods(3, 3)
    bars = create_df(
        spark,
        [bar for size in sizes for bar in series(prices[:size], symbol=str(size))],
    )
    expected = {str(size): [(None, None)] for size in sizes}
    for row in kdj(bars, periods).orderBy("date").collect():
        expected[row.symbol].append((row.k, row.d))
    packed = kdj_state.with_periods(pack_series(bars, SYMBOL_KEYS, KDJ_INPUTS), periods)
    actual = kdj_state.advance_state(packed, col("bars")).collect()
    assert len(actual) == len(sizes)
    assert {row.symbol: list(zip(row.k_line, row.d_line)) for row in actual} == expected


def test_series_with_open_bar_computes_kdj_and_state_in_single_pass(spark, monkeypatch):
    def resume_and_count(high, low, close, *args, **kwargs):
        bar_counter.add(len(close))
        return original_resume(high, low, close, *args, **kwargs)

    def run_extension(
        num_dropped: int, last_is_open: bool = False
    ) -> kdj_state.Extension:
        bars = [
            bar
            for size in sizes
            for bar in series(PRICES_WITH_NULLS[: size - num_dropped], symbol=str(size))
        ]
        packed = pack_series(create_df(spark, bars), SYMBOL_KEYS, KDJ_INPUTS)
        packed = kdj_state.with_periods(packed, Periods(3, 3))
        return kdj_state.extend_kdj(empty_states, packed, last_is_open=last_is_open)

    sizes = range(2, len(PRICES_WITH_NULLS) + 1)
    empty_states = create_df(spark, [], kdj_state.SAVED_STATES)
    original_resume = kdj_state.resume
    bar_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(kdj_state, "resume", resume_and_count)
    lines, states = run_extension(0, last_is_open=True)
    assert bar_counter.value == sum(sizes)
    assert sorted(lines.collect()) == sorted(run_extension(0).lines.collect())
    assert sorted(states.collect()) == sorted(run_extension(1).states.collect())
