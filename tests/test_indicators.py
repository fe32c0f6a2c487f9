"""Tests for KDJ, with expected values derived using exact fractions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, floor, lit, log2, size

from barscreen.jobs.extension import extend_from_state
from barscreen.operators.indicators import (
    attach_indicators,
    with_kdj,
    with_rsv,
    with_smoothed,
)
from barscreen.operators.kdj_state import SAVED_STATES
from barscreen.operators.signals import signal_history
from barscreen.settings import Band, Periods
from barscreen.sources.versions import KeyedTable
from tests.builders import (
    DIP_PRICES,
    FLAT_PRICES,
    PRICES_WITH_NULLS,
    day,
    create_df,
    series,
)
from tests.compare import assert_same_rows

WARMUP_NULLS = (None, None, None, None)

# Each example is (prices, n, expected RSV, K, D and J for each bar).
WORKED_EXAMPLES = {
    "the first RSV seeds both lines, and J may go below zero": (
        DIP_PRICES,
        9,
        [WARMUP_NULLS] * 8
        + [
            (16.666667, 16.666667, 16.666667, 16.666667),
            (0.0, 11.111111, 14.814815, 3.703704),
            (0.0, 7.407407, 12.345679, -2.469136),
            (12.5, 9.104938, 11.265432, 4.783951),
        ],
    ),
    "a flat range holds K, moves D and fades the past": (
        FLAT_PRICES,
        3,
        [WARMUP_NULLS] * 2
        + [
            (50.0, 50.0, 50.0, 50.0),
            (33.333333, 44.444444, 48.148148, 37.037037),
            (None, 44.444444, 46.913580, 39.506173),
            (None, 44.444444, 46.090535, 41.152263),
            (75.0, 60.620915, 50.933995, 79.994755),
            (100.0, 73.747277, 58.538422, 104.164986),
        ],
    ),
    "a missing low blanks n bars and a missing close one": (
        PRICES_WITH_NULLS,
        3,
        [WARMUP_NULLS] * 2
        + [(50.0, 50.0, 50.0, 50.0)]
        + [(None, 50.0, 50.0, 50.0)] * 4
        + [(80.0, 71.504425, 57.168142, 100.176991)],
    ),
}


@pytest.mark.parametrize("example", WORKED_EXAMPLES)
def test_kdj_matches_worked_example(spark, example):
    prices, n, expected = WORKED_EXAMPLES[example]
    rows = series(prices, symbol="a") + series(DIP_PRICES[::-1], symbol="b")
    rsv_df = with_rsv(create_df(spark, rows[::-1]), n).withColumnRenamed("rsv", "raw")
    actual = (
        with_kdj(rsv_df, Periods(n, 3))
        .filter("symbol = 'a'")
        .select("date", "raw", *"kdj")
    )
    assert_same_rows(
        actual, [(day(i), *row) for i, row in enumerate(expected, start=1)], 1e-6
    )


@pytest.mark.parametrize(
    "prices", [DIP_PRICES[:8], [(10, 10, 10)] * 30, [(10, 10, 11)] * 30]
)
def test_kdj_is_null_for_short_or_constant_series(spark, prices):
    kdj = with_kdj(create_df(spark, series(prices, symbol="a")))
    assert_same_rows(kdj.select("k", "d", "j"), [(None, None, None)] * len(prices))


def test_smoothing_continues_across_batch_boundaries(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    ramp_df = spark.range(200_000).select(
        floor(log2(col("id") + 1)).alias("symbol"),
        date_from_unix_date(col("id").cast("int")).alias("date"),
        col("id").cast("double").alias("value"),
    )
    # On a linear ramp, the exponential moving average with m = 3 lags by 2 * (1 - (2/3) ** steps).
    steps = col("value") - (F.pow(2, "symbol") - 1)
    error = F.abs(col("value") - 2 * (1 - F.pow(2 / 3, steps)) - col("smoothed"))
    count, max_error = (
        with_smoothed(ramp_df, "value").agg(F.count(error), F.max(error)).first()
    )
    assert count == 200_000 and max_error < 1e-8


def test_stale_kdj_columns_are_overwritten(spark):
    bars = create_df(spark, series(DIP_PRICES, symbol="a"))
    stale = bars.withColumns(dict.fromkeys("kdj", lit(99.0)))
    expected = with_kdj(bars).select(stale.columns)
    assert_same_rows(with_kdj(stale).select(stale.columns), expected, 0)
    assert_same_rows(attach_indicators(stale, expected), expected, 0)


@pytest.mark.parametrize("n, m", [(0, 3), (9, 0), (-9, 3)])
def test_periods_below_one_are_rejected(n, m):
    with pytest.raises(ValueError, match="at least 1"):
        Periods(n, m)


@pytest.mark.parametrize("levels", [(80, 20), (50, 50), (20, float("nan"))])
def test_band_requires_oversold_below_overbought(levels):
    with pytest.raises(ValueError, match="below overbought"):
        Band(*levels)


def test_saved_state_handles_warmup_nulls_and_absent_symbols(spark, tmp_path):
    periods = Periods(3, 3)
    rows = series(FLAT_PRICES, symbol="flat") + series(
        PRICES_WITH_NULLS, symbol="gappy"
    )
    rows += series(DIP_PRICES, symbol="new")[6:] + series(DIP_PRICES, symbol="gone")[:2]
    bars = create_df(spark, rows)
    # The date ranges overlap, so later runs also receive bars already covered by the saved state.
    first_run, second_run, third_run = (
        extend_from_state(
            bars.filter(bars.date.between(day(start), day(end))), tmp_path, periods
        )
        for start, end in [(1, 2), (2, 5), (5, 12)]
    )
    expected = signal_history(bars, periods).select(first_run.columns)
    assert_same_rows(first_run.union(second_run).union(third_run), expected, 0)

    states = KeyedTable(spark, tmp_path, SAVED_STATES, ["symbol", "n", "m"]).read()
    assert_same_rows(
        states.select("symbol", "last_date", size("state.highs")),
        [
            ("flat", day(8), 3),
            ("gappy", day(8), 3),
            ("new", day(12), 3),
            ("gone", day(2), 3),
        ],
    )
