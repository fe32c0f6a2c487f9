"""Queries for signal generation, alert filtering and KDJ pattern detection."""

import calendar
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barscreen.operators import alerts, patterns, signals
from barscreen.operators.bars import bars_as_of
from barscreen.operators.indicators import kdj
from barscreen.plans.common import AS_OF, load_daily_bars, load_signals, load_universe
from barscreen.schemas import BAR_KEY, KDJ_INPUTS
from barscreen.sources.tables import Tables

MONTH_ENDS = tuple(
    AS_OF.replace(month=month, day=calendar.monthrange(AS_OF.year, month)[1])
    for month in range(1, AS_OF.month + 1)
)


def signal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Label each bar BUY, SELL or HOLD using the bars up to and including its date."""
    return load_signals(spark, folder).select(*BAR_KEY, "j", "prev_j", "signal")


def latest_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest signal (including HOLD) and alert message per quoted or listed symbol."""
    return signals.latest_signals(
        load_daily_bars(spark, folder), listed=load_universe(spark, folder)
    )


def intraday_signal_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Compute KDJ and the signal for each intraday poll as if it were the day's final bar."""
    return signals.intraday_preview(Tables(spark, folder).feed)


def signal_repaints(spark: SparkSession, folder: str) -> DataFrame:
    """Find days whose signal changed when partial, incorrect or restated bars were replaced."""
    return signals.signal_repaints(Tables(spark, folder).feed)


def screen_as_known(
    spark: SparkSession, folder: str, moments: Sequence[datetime] = MONTH_ENDS
) -> DataFrame:
    """Run a point-in-time screen at each of ``moments``, using only data received by then."""
    bars = bars_as_of(Tables(spark, folder).feed, moments)
    latest = signals.latest_signals(bars, keys=["symbol", "as_of"])
    return signals.filter_alerts(latest).select("as_of", *BAR_KEY, "signal", "j")


def alert_cooldown(spark: SparkSession, folder: str) -> DataFrame:
    """Throttle alerts to at most one per symbol and signal every five bars."""
    return alerts.apply_alert_cooldown(load_daily_bars(spark, folder))


def top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's ten most oversold BUY and ten most overbought SELL alerts."""
    return alerts.top_candidates(load_signals(spark, folder))


def volume_confirmed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alerts confirmed by unusually high trading volume."""
    bars = load_daily_bars(spark, folder, [*KDJ_INPUTS, "volume", "turnover"])
    return alerts.volume_confirmed_alerts(bars)


def weekly_confirmed_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each alert against the weekly J of the last completed week."""
    return alerts.weekly_confirmed_alerts(load_daily_bars(spark, folder))


def kd_crosses(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bars on which K crosses D."""
    return patterns.kd_crosses(kdj(load_daily_bars(spark, folder)))


def price_j_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeated alerts where the price reaches a new extreme but J does not."""
    return patterns.divergences(patterns.alert_onsets(load_daily_bars(spark, folder)))


def zone_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Group each symbol's consecutive oversold or overbought bars into episodes."""
    return patterns.zone_episodes(load_daily_bars(spark, folder))
