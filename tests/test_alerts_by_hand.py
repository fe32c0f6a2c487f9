"""Tests for indicators, alerts and patterns against hand-computed results on small inputs."""

from datetime import date

from barscreen.operators import alerts, patterns, signals
from barscreen.operators.bars import bars_as_of
from barscreen.operators.indicators import kdj_grid
from barscreen.plans import indicators
from barscreen.plans.signals import screen_as_known
from barscreen.settings import Periods
from tests.builders import (
    DIP_PRICES,
    UNSMOOTHED_PERIODS,
    at,
    bar,
    create_bars_with_j,
    day,
    deliveries,
    create_feed_df,
    create_df,
    series,
    with_j,
    write_tables,
)
from tests.compare import assert_same_rows


def test_kdj_grid_applies_lookback_and_smoothing_per_parameter_set(spark):
    bars = create_df(spark, series([(10, 0, 5), (10, 0, 10), (20, 10, 10)], symbol="a"))
    grid = kdj_grid(bars, [Periods(1, 2), Periods(2, 5)])
    assert_same_rows(
        grid.select("n", "m", "date", "k", "d", "j"),
        [
            (1, 2, day(1), 50.0, 50.0, 50.0),
            (1, 2, day(2), 75.0, 62.5, 100.0),
            (1, 2, day(3), 37.5, 50.0, 12.5),
            (2, 5, day(1), None, None, None),
            (2, 5, day(2), 100.0, 100.0, 100.0),
            (2, 5, day(3), 90.0, 98.0, 74.0),
        ],
    )


def test_weekly_and_monthly_kdj_skip_nulls_and_empty_periods(spark, tmp_path):
    rows = [
        bar(1, (9, 4, 6), open=None),
        bar(2, (None, 0, 7), open=5),
        bar(7, (10, 3, None)),
    ]
    rows += [bar(1 + 7 * week, (10, 0, 6)) for week in range(1, 9)] + [
        bar(99, (10, 0, 9))
    ]
    folder = write_tables(
        tmp_path, bar_feed=deliveries(row | {"symbol": "a"} for row in rows)
    )
    resampled = indicators.period_kdj(spark, folder).drop("symbol")
    assert_same_rows(
        resampled.filter("bars > 1 OR k IS NOT NULL"),
        [
            ("week", day(1), 3, 5.0, 10.0, 0.0, 7.0, 3.0, None, None, None),
            ("week", day(57), 1, 6.0, 10.0, 0.0, 6.0, 1.0, 60.0, 60.0, 60.0),
            ("week", day(99), 1, 9.0, 10.0, 0.0, 9.0, 1.0, 70.0, 190 / 3, 250 / 3),
            ("month", day(1), 7, 5.0, 10.0, 0.0, 6.0, 7.0, None, None, None),
            ("month", date(2024, 2, 1), 4, 6.0, 10.0, 0.0, 6.0, 4.0, None, None, None),
        ],
    )


def test_correction_also_repaints_next_bar(spark):
    rows = series([with_j(j) for j in (5, 10, 15, 50)], symbol="a")
    rows += [bar(2, with_j(30), symbol="a", received_at=at(9))]
    rows += [bar(4, with_j(60), symbol="a", received_at=at(9))]
    assert_same_rows(
        signals.signal_repaints(create_feed_df(spark, rows), UNSMOOTHED_PERIODS),
        [
            ("a", day(2), "BUY", "HOLD", 10.0, 30.0),
            ("a", day(3), "BUY", "HOLD", 15.0, 15.0),
        ],
    )


def test_point_in_time_screen_uses_bars_received_at_or_before_cutoff(spark, tmp_path):
    rows = [
        *series(DIP_PRICES, symbol="a"),
        bar(12, (9, 7, 1), symbol="a", received_at=at(14)),
    ]
    rows += [bar(20, symbol="a", received_at=at(1))]
    cutoffs = [at(12, "15:29"), at(12, "15:30"), at(14, "15:59"), at(14)]
    screens = screen_as_known(
        spark, write_tables(tmp_path, bar_feed=deliveries(rows)), cutoffs
    )
    expected = [(cutoff, "a", day(12), "BUY", 4.783951) for cutoff in cutoffs[1:3]]
    assert_same_rows(screens, expected, 1e-6)
    assert bars_as_of(create_feed_df(spark, rows), [at(20, "00:00")]).count() == 13


def test_ranks_candidates_by_most_extreme_j_and_breaks_near_ties_by_symbol(spark):
    rows = [
        ("c", "BUY", 1.0),
        ("b", "BUY", 5.0),
        ("a", "BUY", 5.0000001),
        ("d", "HOLD", 0.0),
    ]
    rows += [("e", "SELL", 90.0), ("f", "SELL", 95.0)]
    dated_rows = [(day(1), *row) for row in rows]
    signals_df = spark.createDataFrame(
        dated_rows, "date date, symbol string, signal string, j double"
    )
    assert_same_rows(
        alerts.top_candidates(signals_df, 2).select("signal", "rank", "symbol"),
        [("BUY", 1, "c"), ("BUY", 2, "a"), ("SELL", 1, "f"), ("SELL", 2, "e")],
    )


def test_volume_confirmation_requires_at_least_150_percent_of_20_bar_average(spark):
    volumes_by_symbol = {
        "exact": [1e9] + [100] * 20 + [150],
        "just short": [100] * 20 + [149.99],
        "too few": [100] * 19 + [900],
        "one missing": [None] + [100] * 19 + [900],
        "no base": [0] * 20 + [900],
    }
    rows = [
        bar(day_num, with_j(10), symbol=symbol, volume=volume)
        for symbol, volumes in volumes_by_symbol.items()
        for day_num, volume in enumerate(volumes, start=1)
    ]
    confirmed = alerts.volume_confirmed_alerts(
        create_feed_df(spark, rows), periods=UNSMOOTHED_PERIODS
    )
    assert_same_rows(confirmed, [("exact", day(22), "BUY", 10.0, 150.0, 100.0, 1.0)])


def test_weekly_confirmation_requires_previous_traded_week_j_strictly_past_threshold(
    spark,
):
    j_by_day = {1: None, 8: 5, 9: 5, 22: 20, 29: 10, 30: 10, 50: 10, 51: 10}
    rows = [bar(day_num, with_j(j), symbol="a") for day_num, j in j_by_day.items()]
    rows += series([with_j(5)] * 2, symbol="new")
    assert_same_rows(
        alerts.weekly_confirmed_alerts(create_df(spark, rows), UNSMOOTHED_PERIODS).drop(
            "symbol", "signal"
        ),
        [
            (day(2), None, None, False),
            (day(30), day(22), 20.0, False),
            (day(50), day(29), 10.0, True),
            (day(51), day(29), 10.0, True),
            (day(9), day(1), None, False),
        ],
    )


def test_kd_crossover_triggers_on_leaving_equality_but_not_on_reaching_it(spark):
    kd_spreads = [
        (-1, 1),
        (0, 1),
        (1e-10, 1),
        (1, 2),
        (-1, 0),
        (-1, 1e-10),
        (0, -1),
        (None, 1),
    ]
    rows = [
        (
            "a",
            day(day_num),
            None if prev is None else 50.0 + prev,
            50.0,
            50.0 + curr,
            50.0,
        )
        for day_num, (prev, curr) in enumerate(kd_spreads, start=1)
    ]
    schema = (
        "symbol string, date date, prev_k double, prev_d double, k double, d double"
    )
    assert_same_rows(
        patterns.kd_crosses(spark.createDataFrame(rows, schema)).select(
            "date", "direction"
        ),
        [(day(1), "up"), (day(2), "up"), (day(3), "up"), (day(7), "down")],
    )


def test_divergence_compares_alert_onsets_with_strict_inequality(spark):
    bars = create_bars_with_j(
        spark,
        bullish=[0, (5, 100), (6, 10), 0, (10, 99)],
        same_close=[0, (5, 100), 0, (10, 100)],
        same_j=[0, (5, 100), 0, (5, 99)],
        bearish=[100, (95, 100), 100, (90, 101)],
    )
    assert_same_rows(
        patterns.divergences(patterns.alert_onsets(bars, UNSMOOTHED_PERIODS)),
        [
            ("bullish", day(5), "BUY", 99.0, 10.0, day(2), 100.0, 5.0),
            ("bearish", day(4), "SELL", 101.0, 90.0, day(2), 100.0, 95.0),
        ],
    )


def test_zone_episode_ends_at_threshold_or_in_opposite_zone(spark):
    bars = create_bars_with_j(
        spark, a=[15, 5, 10, 20, 19, 50, 10, 85, 80, 90, 95, 81], flat=[None]
    )
    assert_same_rows(
        patterns.zone_episodes(bars, UNSMOOTHED_PERIODS).drop("symbol"),
        [
            (day(1), day(3), "oversold", 3, 5.0, day(3), False),
            (day(5), day(5), "oversold", 1, 19.0, None, False),
            (day(7), day(7), "oversold", 1, 10.0, None, False),
            (day(8), day(8), "overbought", 1, 85.0, None, False),
            (day(10), day(12), "overbought", 3, 95.0, day(12), True),
        ],
    )
