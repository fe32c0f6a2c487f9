"""Tests for market breadth, backtests and model fits against hand-calculated results."""

from datetime import date

from barscreen.models.symbol_fits import fit_thresholds, fit_return_regression
from barscreen.operators import backtest, breadth
from barscreen.operators.signals import signal_history
from barscreen.settings import Band
from tests.builders import (
    UNSMOOTHED_PERIODS,
    bar,
    create_bars_with_j,
    day,
    create_df,
    with_j,
)
from tests.compare import assert_same_rows


def test_breadth_uses_exclusive_thresholds_and_interpolated_median(spark):
    null_j_series = {"e": [None, 50], "f": [None, None, None]}
    bars = create_bars_with_j(
        spark, a=[5, 10], b=[20, 20], c=[80, 90], d=[95, 85], **null_j_series
    )
    assert_same_rows(
        breadth.market_breadth(signal_history(bars, UNSMOOTHED_PERIODS)),
        [(day(1), 6, 4, 1, 1, 0, 0, 50.0), (day(2), 6, 5, 1, 2, 1, 1, 50.0)]
        + [(day(3), 1, 0, 0, 0, 0, 0, None)],
    )


def test_rollup_counts_distinct_symbols_at_each_level(spark):
    rows = [("sha", day(1), "BUY"), ("sha", day(31), "SELL"), ("sha", day(32), "BUY")]
    rows += [("szb", day(1), "HOLD"), ("unlisted", day(1), "BUY")]
    signals = spark.createDataFrame(rows, "symbol string, date date, signal string")
    universe_rows = [("sha", "sh", None), ("szb", "sz", "mining")]
    universe = spark.createDataFrame(
        universe_rows, "symbol string, exchange string, industry string"
    )
    assert_same_rows(
        breadth.signal_rollup(signals, universe),
        [
            (0, "ALL", "ALL", "ALL", 4, 2, 1, 1),
            (1, "2024-01", "ALL", "ALL", 3, 1, 1, 1),
            (1, "2024-02", "ALL", "ALL", 1, 1, 0, 1),
            (2, "2024-01", "sh", "ALL", 2, 1, 1, 1),
            (2, "2024-01", "sz", "ALL", 1, 0, 0, 0),
            (2, "2024-02", "sh", "ALL", 1, 1, 0, 1),
            (3, "2024-01", "sh", "unknown", 2, 1, 1, 1),
            (3, "2024-01", "sz", "mining", 1, 0, 0, 0),
            (3, "2024-02", "sh", "unknown", 1, 1, 0, 1),
        ],
    )


def test_forward_returns_use_bar_offsets_and_require_positive_closes(spark):
    closes = {1: 100, 2: 110, 9: 0, 10: 55}
    bars = create_df(
        spark, [bar(n, with_j(10, close), symbol="a") for n, close in closes.items()]
    )
    returns = backtest.forward_returns(bars, [1, 2], UNSMOOTHED_PERIODS)
    assert_same_rows(
        returns.filter("signal = 'BUY'").drop("symbol", "signal"),
        [
            (day(2), 1, day(9), None),
            (day(2), 2, day(10), -0.5),
            (day(9), 1, day(10), None),
            (day(9), 2, None, None),
            (day(10), 1, None, None),
            (day(10), 2, None, None),
        ],
    )


def test_hit_rates_count_zero_return_as_neither_up_nor_down(spark):
    rows = [
        (day(1), "BUY", 5, forward_return)
        for forward_return in (0.5, 0.1, 0.0, -0.2, None)
    ]
    rows += [(day(0), "BUY", 5, -0.1), (day(1), "HOLD", 5, None)]
    schema = "date date, signal string, horizon int, forward_return double"
    assert_same_rows(
        backtest.hit_rates(spark.createDataFrame(rows, schema)),
        [
            (2024, "BUY", 5, 4, 0.5, 0.25, 0.1, 0.05),
            (2023, "BUY", 5, 1, 0.0, 1.0, -0.1, -0.1),
        ],
    )


def test_round_trip_spans_first_buy_to_first_sell_or_stays_open(spark):
    bars = create_bars_with_j(
        spark, a=[90, 90, 5, (10, 80), 15, 95, (90, 120), 85, 5, (5, 60), 50]
    )
    assert_same_rows(
        backtest.round_trips(bars, UNSMOOTHED_PERIODS),
        [
            ("a", day(4), day(7), 80.0, 120.0, 3, 0.5),
            ("a", day(10), None, 60.0, None, None, None),
        ],
    )


def test_portfolio_holds_position_from_bar_after_buy_through_sell(spark):
    bars = create_bars_with_j(
        spark,
        closed=[(5, 50), (10, 100), (95, 50), (90, 150), (50, 300)],
        open=[(5, 100), (10, 100), (50, 0), (50, 200), (50, 160)],
    )
    assert_same_rows(
        backtest.backtest_portfolio(bars, UNSMOOTHED_PERIODS),
        [
            (day(1), 0, 1.0, 1.0, 1.0, 1.0, 1.0),
            (day(2), 0, 1.0, 1.0, 1.0, 1.0, 1.5),
            (day(3), 1, 0.5, 0.5, 1.0, 0.5, 0.75),
            (day(4), 2, 2.5, 1.25, 1.25, 0.5, 1.875),
            (day(5), 1, 0.8, 1.0, 1.25, 0.5, 2.625),
        ],
    )


def test_parameter_sweep_returns_one_row_per_band_and_signal(spark):
    bars = create_bars_with_j(spark, a=[5, (10, 100), (15, 110), (15, 110), (19, 99)])
    sweep = backtest.parameter_sweep(
        bars, [UNSMOOTHED_PERIODS], [Band(10, 90), Band(20, 80)], horizon=1
    )
    assert_same_rows(
        sweep.drop("n", "m", "overbought"),
        [(20, "BUY", 4, 3, 1, 0.0), (20, "SELL", 0, 0, 0, None)]
        + [(10, "BUY", 0, 0, 0, None), (10, "SELL", 0, 0, 0, None)],
    )


def test_walk_forward_requires_thirty_outcomes_before_quarter_start(spark):
    # Day 92 is April 1 and day 183 is July 1. Every bar after the first is a BUY, and the close
    # always rises, so every known outcome is a hit.
    days = [*range(61, 93), 183, 184]
    bars = create_df(
        spark, [bar(day_num, with_j(5, day_num), symbol="a") for day_num in days]
    )
    selected_params = backtest.walk_forward(
        bars, [UNSMOOTHED_PERIODS], [Band(20, 80), Band(10, 90)], horizon=1
    )
    assert_same_rows(selected_params, [(date(2024, 7, 1), 1, 1, 10, 90, 30, 30, 1, 1)])


def test_regression_requires_thirty_samples_and_nonzero_variance(spark):
    j_close_pairs = [(10, 100), (60, 200)] * 16
    bars = create_bars_with_j(
        spark,
        enough=j_close_pairs[:31],
        too_few=j_close_pairs[:30],
        flat_j=[(50, close) for _, close in j_close_pairs[:31]],
        flat_price=[j for j, _ in j_close_pairs[:31]],
    )
    assert_same_rows(
        fit_return_regression(bars, horizon=1, periods=UNSMOOTHED_PERIODS),
        [("enough", 30, -0.03, 1.3, 1.0), ("flat_j", 30, None, None, None)]
        + [("flat_price", 30, 0.0, 0.0, None)],
    )


def test_per_symbol_thresholds_require_sixty_prior_bars(spark):
    falling_j = list(range(99, 39, -1))
    bars = create_bars_with_j(
        spark, enough=[*falling_j, 45], too_few=[*falling_j[1:], 45]
    )
    assert_same_rows(
        fit_thresholds(bars, periods=UNSMOOTHED_PERIODS),
        [
            ("enough", 60, 45.9, 93.1, day(61), 45.0, "BUY"),
            ("too_few", 59, 20.0, 80.0, day(60), 45.0, "HOLD"),
        ],
    )
