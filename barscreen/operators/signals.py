"""BUY, SELL and HOLD signals for historical, latest and partial intraday bars."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lag, lit, when

from barscreen.functions.clock import is_partial_bar
from barscreen.functions.oscillator import (
    j_line,
    raw_stochastic,
    rolling,
    smoothing_step,
)
from barscreen.functions.signals import (
    format_alert_message,
    classify_signal,
    is_alert,
    format_report_line,
)
from barscreen.operators.bars import first_and_current_bars, filter_valid_deliveries
from barscreen.operators.indicators import kdj, kdj_from_rsv, with_rsv
from barscreen.operators.series import (
    CODE_KEYS,
    SYMBOL_KEYS,
    bar_number,
    series_window,
    is_last_bar,
)
from barscreen.operators.skew import salted_join
from barscreen.schemas import BAR_KEY, KDJ_INPUTS, KDJ_LINES
from barscreen.session import checkpoint
from barscreen.settings import DEFAULT_BAND, DEFAULT_PERIODS, HOLD, Band, Periods


def with_signal(df: DataFrame, band: Band = DEFAULT_BAND) -> DataFrame:
    """Add a ``signal`` column derived from ``j`` and ``prev_j``."""
    signal = classify_signal(col("j"), col("prev_j"), band.oversold, band.overbought)
    return df.withColumn("signal", signal)


def signal_history(
    bars: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    band: Band = DEFAULT_BAND,
    keys: Sequence[str] = SYMBOL_KEYS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`kdj` for every bar, with the signal a run on that date would have produced."""
    return with_signal(kdj(bars, periods, keys, keep), band)


def filter_alerts(signals: DataFrame) -> DataFrame:
    """Keep only rows with a BUY or SELL signal."""
    return signals.filter(is_alert(col("signal")))


def numbered_alerts(bars: DataFrame, periods: Periods, band: Band) -> DataFrame:
    """Return alerts with ``close`` and ``bar_no``, numbered before filtering to preserve gaps."""
    numbered = bars.withColumn("bar_no", bar_number())
    return filter_alerts(signal_history(numbered, periods, band, keep=["close"]))


def latest_signals(
    bars: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    band: Band = DEFAULT_BAND,
    keys: Sequence[str] = SYMBOL_KEYS,
    listed: DataFrame | None = None,
) -> DataFrame:
    """Return the signal and ``message`` for the latest bar of each series, regardless of its age.

    Keys that are in ``listed`` but have no bars are added as HOLD.
    """
    flagged = bars.select(
        *keys, "date", *KDJ_INPUTS, is_last_bar(keys).alias("is_last")
    )
    latest = signal_history(flagged, periods, band, keys).filter("is_last")
    if listed is not None:
        latest = latest.join(listed.select(*keys), list(keys), "full").fillna(
            {"signal": HOLD}
        )
    message = format_alert_message(col("signal"), col("date"), col("j"))
    return latest.select(
        *keys, "date", "j", "prev_j", "signal", message.alias("message")
    )


def last_two_days(history: DataFrame) -> DataFrame:
    """Keep the rows for each code's two latest dates, which are all that screening needs.

    Each task applies this limit before the shuffle, so very little data is shuffled.
    """
    date_rank = dense_rank().over(Window.partitionBy("code").orderBy(desc("date")))
    return history.withColumn("age", date_rank).filter(col("age") <= 2).drop("age")


def screen_history(history: DataFrame, band: Band = DEFAULT_BAND) -> DataFrame:
    """Return codes whose latest stored bar is an alert based on the stored J, with report lines."""
    window_columns = {
        "prev_j": lag("j").over(series_window(CODE_KEYS)),
        "is_last": is_last_bar(CODE_KEYS),
    }
    latest = last_two_days(history).withColumns(window_columns).filter("is_last")
    signal = col("signal")
    report_line = format_report_line(
        col("code"), signal, format_alert_message(signal, col("date"), col("j"))
    )
    alerts = filter_alerts(with_signal(latest, band))
    return alerts.select(
        "code", "date", "signal", "j", "prev_j", report_line.alias("line")
    )


def signal_repaints(
    feed: DataFrame, periods: Periods = DEFAULT_PERIODS, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Return bars whose signal differs between the first-delivered and current prices."""
    versions = ("first", "current")
    bars = first_and_current_bars(feed)
    for version in versions:
        version_bars = bars.withColumns(
            {name: col(version)[name] for name in KDJ_INPUTS}
        )
        bars = with_rsv(version_bars, periods.n).withColumnRenamed(
            "rsv", f"rsv_{version}"
        )
    rsv_df = bars.select(*BAR_KEY, "rsv_first", "rsv_current")

    def classify_version(version: str) -> Column:
        j_columns = col(f"j_{version}"), col(f"prev_j_{version}")
        return classify_signal(*j_columns, band.oversold, band.overbought)

    comparison = kdj_from_rsv(
        rsv_df, periods.m, suffixes=["_first", "_current"]
    ).select(
        *BAR_KEY,
        classify_version("first").alias("first_signal"),
        classify_version("current").alias("signal"),
        col("j_first").alias("first_j"),
        col("j_current").alias("j"),
    )
    return comparison.filter(col("first_signal") != col("signal"))


def intraday_preview(
    feed: DataFrame, periods: Periods = DEFAULT_PERIODS, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Compute the KDJ and signal for each poll of a partial bar, as if the day had closed then.

    Each series is processed once to get its state at each day's open. A poll is a single smoothing
    step from that state, so the polls of a hot symbol need no sort and can span many tasks.
    """
    polls = checkpoint(
        filter_valid_deliveries(feed, KDJ_INPUTS)
        .filter(is_partial_bar(col("date"), col("received_at")))
        .drop("received_at")
        .distinct()
    )
    polls_with_state = salted_join(
        polls, _state_at_open(feed, periods), BAR_KEY, ["feed_id"]
    )

    lowest, highest = col("low"), col("high")
    if periods.n > 1:
        past_low = col("past_low")
        past_high = col("past_high")
        lowest = when(lowest < past_low, lowest).when(lowest >= past_low, past_low)
        highest = when(highest > past_high, highest).when(
            highest <= past_high, past_high
        )
    kdj_df = (
        polls_with_state.withColumn(
            "rsv", raw_stochastic(col("close"), lowest, highest)
        )
        .withColumn(
            "k", smoothing_step(col("prev_k"), col("rsv"), col("gap"), periods.m)
        )
        .withColumn("d", smoothing_step(col("prev_d"), col("k"), lit(0), periods.m))
        .withColumn("j", j_line(col("k"), col("d")))
    )
    return with_signal(kdj_df, band).select("feed_id", *BAR_KEY, *KDJ_LINES, "signal")


def _state_at_open(feed: DataFrame, periods: Periods) -> DataFrame:
    """Return the state from preceding bars that is needed to compute each polled bar's KDJ."""
    window = series_window()
    bars = first_and_current_bars(feed).select(
        *BAR_KEY,
        *[f"current.{name}" for name in KDJ_INPUTS],
        is_partial_bar(col("date"), col("first.received_at")).alias("polled"),
    )
    window_columns = {"bar_no": bar_number()}
    if periods.n > 1:
        window_columns["past_low"] = rolling(
            F.min, col("low"), window, periods.n - 1, ending=-1
        )
        window_columns["past_high"] = rolling(
            F.max, col("high"), window, periods.n - 1, ending=-1
        )
    last_rsv_bar_no = F.max(when(col("rsv").isNotNull(), col("bar_no")))
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    gap = col("bar_no") - 1 - last_rsv_bar_no.over(preceding_window)
    rsv_df = with_rsv(bars.withColumns(window_columns), periods.n).select(
        *BAR_KEY, "polled", *window_columns, "rsv", gap.alias("gap")
    )
    kdj_df = kdj_from_rsv(rsv_df, periods.m)
    return kdj_df.filter("polled").select(
        *BAR_KEY, *window_columns, "gap", "prev_k", "prev_d", "prev_j"
    )
