"""Alert throttling, ranking and confirmation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    count_if,
    element_at,
    get,
    inline,
    lag,
    row_number,
    size,
    trunc,
    when,
)

from barscreen.functions.oscillator import rolling
from barscreen.functions.signals import round_j
from barscreen.operators.bars import resample_bars
from barscreen.operators.indicators import kdj
from barscreen.operators.series import series_window, pack_series
from barscreen.operators.signals import numbered_alerts, filter_alerts, signal_history
from barscreen.schemas import BAR_KEY
from barscreen.settings import BUY, DEFAULT_BAND, DEFAULT_PERIODS, Band, Periods


def apply_alert_cooldown(
    bars: DataFrame,
    wait: int = 5,
    periods: Periods = DEFAULT_PERIODS,
    band: Band = DEFAULT_BAND,
) -> DataFrame:
    """Return the alerts to send, given a cooldown of ``wait`` bars per symbol and signal.

    ``held_back`` counts the alerts suppressed by each sent alert. Suppression depends on earlier
    alerts, but resets after a gap of at least ``wait`` bars, so each burst is reduced separately.
    """
    keys = ("symbol", "signal")
    alerts = numbered_alerts(bars, periods, band)
    is_burst_start = col("bar_no") - lag("bar_no").over(series_window(keys)) >= wait
    sessionized = alerts.withColumn(
        "burst", count_if(is_burst_start).over(series_window(keys))
    )
    bursts = pack_series(sessionized, [*keys, "burst"], ["j", "bar_no"])

    def append_if_due(acc: Column, alert: Column) -> Column:
        is_due = alert.bar_no >= element_at(acc, -1).bar_no + wait
        return when(is_due, array_append(acc, alert)).otherwise(acc)

    def is_suppressed(alert: Column) -> Column:
        return (alert.bar_no - col("bar_no")).between(1, wait - 1)

    sent_alerts = aggregate("bars", array(get("bars", 0)), append_if_due)
    num_suppressed = size(F.filter("bars", is_suppressed)).cast("long")
    return bursts.select("*", inline(sent_alerts)).select(
        *BAR_KEY, "signal", "j", num_suppressed.alias("held_back")
    )


def top_candidates(signals: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` most oversold BUY and most overbought SELL alerts, ranked from 1.

    Spark applies the limit in every task before the shuffle, so busy days do not cause skew.
    """
    rounded_j = round_j(col("j"))
    sort_key = when(col("signal") == BUY, rounded_j).otherwise(-rounded_j)
    rank = row_number().over(
        Window.partitionBy("date", "signal").orderBy(sort_key, "symbol")
    )
    ranked = filter_alerts(signals).select(
        "date", "signal", rank.alias("rank"), "symbol", "j"
    )
    return ranked.filter(col("rank") <= top_n)


def volume_confirmed_alerts(
    bars: DataFrame,
    lookback: int = 20,
    min_volume_ratio: float = 1.5,
    periods: Periods = DEFAULT_PERIODS,
    band: Band = DEFAULT_BAND,
) -> DataFrame:
    """Return the alerts whose volume is at least ``min_volume_ratio`` times the baseline.

    The baseline is the mean volume of the previous ``lookback`` bars.
    """
    volume = col("volume")
    baseline = col("base_volume")
    with_baseline = bars.withColumn(
        "base_volume", rolling(avg, volume, series_window(), lookback, ending=-1)
    )
    return (
        filter_alerts(signal_history(with_baseline, periods, band))
        .filter((baseline > 0) & (volume >= min_volume_ratio * baseline))
        .select(*BAR_KEY, "signal", "j", "volume", "base_volume", "turnover")
    )


def weekly_confirmed_alerts(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Return each alert with its symbol's last completed weekly J and whether that confirms it.

    An alert's own week always has a weekly bar, so the last completed week is that bar's
    predecessor and the lookup is an equi-join.
    """
    weekly = resample_bars(bars, ["week"]).withColumn(
        "week_start", lag("date").over(series_window())
    )
    weekly_kdj = kdj(weekly.drop("period", "bars"), periods).select(
        "symbol",
        col("date").alias("week"),
        "week_start",
        col("prev_j").alias("weekly_j"),
    )
    weekly_j = col("weekly_j")
    is_confirmed = when(col("signal") == BUY, weekly_j < band.oversold).otherwise(
        weekly_j > band.overbought
    )
    return (
        filter_alerts(signal_history(bars, periods, band))
        .withColumn("week", trunc("date", "week"))
        .join(weekly_kdj, ["symbol", "week"])
        .withColumn("confirmed", is_confirmed.eqNullSafe(True))
        .select(*BAR_KEY, "signal", "week_start", "weekly_j", "confirmed")
    )
