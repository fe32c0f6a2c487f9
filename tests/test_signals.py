"""Tests for trading signals, alert messages, intraday previews and alert cooldowns."""

from math import nan

import pytest
from pyspark.sql.functions import lit

from barscreen.functions.signals import format_alert_message
from barscreen.operators.alerts import apply_alert_cooldown
from barscreen.operators.bars import daily_bars
from barscreen.operators.signals import (
    intraday_preview,
    latest_signals,
    screen_history,
    signal_history,
    with_signal,
)
from barscreen.schemas import HISTORY
from barscreen.settings import Band, Periods
from tests.builders import (
    DIP_PRICES,
    FLAT_PRICES,
    PRICES_WITH_NULLS,
    PEAK_PRICES,
    at,
    bar,
    day,
    create_feed_df,
    create_df,
    series,
)
from tests.compare import assert_same_rows

TRUTH_TABLE = [
    (5.0, 10.0, "BUY"),
    (10.0, 10.0, "BUY"),
    (15.0, 10.0, "HOLD"),
    (10.0, 20.0, "HOLD"),
    (95.0, 90.0, "SELL"),
    (90.0, 90.0, "SELL"),
    (85.0, 90.0, "HOLD"),
    (90.0, 80.0, "HOLD"),
    (None, 10.0, "HOLD"),
    (90.0, None, "HOLD"),
    (nan, 90.0, "HOLD"),
    (nan, 10.0, "HOLD"),
    (90.0, nan, "HOLD"),
    (nan, nan, "HOLD"),
]


def test_signals_match_truth_table(spark):
    cases = spark.createDataFrame(
        TRUTH_TABLE, "prev_j double, j double, expected string"
    )
    assert with_signal(cases).filter("signal IS DISTINCT FROM expected").collect() == []


def test_latest_signals_include_alert_messages_and_default_to_hold(spark):
    rows = (
        series(DIP_PRICES, symbol="dip")
        + series(PEAK_PRICES, symbol="peak")
        + series(DIP_PRICES[:1], symbol="one")
    )
    latest_df = latest_signals(
        create_df(spark, rows), listed=create_df(spark, [{"symbol": "unquoted"}])
    )
    assert_same_rows(
        latest_df.select("symbol", "date", "signal", "message"),
        [
            ("dip", day(12), "BUY", "2024-01-12 J值触底回升：4.78"),
            ("peak", day(12), "SELL", "2024-01-12 J值见顶回落：95.22"),
            ("one", day(1), "HOLD", None),
            ("unquoted", None, "HOLD", None),
        ],
    )


def test_custom_band_overrides_default_thresholds(spark):
    bars = create_df(spark, series(DIP_PRICES, symbol="dip"))
    assert latest_signals(bars, band=Band(4, 96)).first().signal == "HOLD"


@pytest.mark.parametrize(
    "j, shown", [(-0.001, "-0.00"), (-12345.678, "-12345.68"), (7.0, "7.00")]
)
def test_alert_message_formats_j_with_two_decimals(spark, j, shown):
    message = format_alert_message(lit("BUY"), lit(day(1)), lit(j))
    assert (
        spark.range(1).select(message).first()[0] == f"2024-01-01 J值触底回升：{shown}"
    )


def test_screen_evaluates_only_last_two_stored_bars(spark):
    j_by_code = {
        "000001": [50, 5, 10],
        "earlier": [5, 10, 50],
        "hole": [5, None, 10],
        "single": [10],
    }
    rows = [
        bar(i, code=code, j=j)
        for code, j_values in j_by_code.items()
        for i, j in enumerate(j_values, 1)
    ]
    expected_line = "股票代码：000001，信号类型：BUY，2024-01-03 J值触底回升：10.00"
    alerts = screen_history(create_df(spark, rows, HISTORY))
    assert_same_rows(alerts, [("000001", day(3), "BUY", 10.0, 5.0, expected_line)])


@pytest.mark.parametrize("periods", [Periods(1, 1), Periods(2, 2), Periods(3, 3)])
def test_intraday_preview_matches_daily_signal_for_unrevised_poll(spark, periods):
    prices = FLAT_PRICES + PRICES_WITH_NULLS + DIP_PRICES
    polls = [
        bar(i, bar_prices, symbol="a", received_at=at(i, "15:00"))
        for i, bar_prices in enumerate(prices)
    ]
    preview = intraday_preview(create_feed_df(spark, polls), periods).drop("feed_id")
    daily_signals = signal_history(daily_bars(create_feed_df(spark, polls)), periods)
    assert_same_rows(preview, daily_signals.select(preview.columns))


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    bars_closing_at_low = create_df(spark, series([(11, 9, 9)] * 9, symbol="a"))
    emitted_alerts = apply_alert_cooldown(
        bars_closing_at_low, wait=3, periods=Periods(1, 3)
    )
    assert_same_rows(
        emitted_alerts.select("date", "held_back"),
        [(day(2), 2), (day(5), 2), (day(8), 1)],
    )
