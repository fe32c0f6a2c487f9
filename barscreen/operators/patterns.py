"""Multi-bar KDJ patterns: crossovers, alert onsets, divergences and zone episodes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lag, when

from barscreen.functions.signals import OVERSOLD, is_alert, zone
from barscreen.operators.series import bar_number, series_window, is_last_bar
from barscreen.operators.signals import numbered_alerts, signal_history
from barscreen.schemas import BAR_KEY
from barscreen.settings import BUY, DEFAULT_BAND, DEFAULT_PERIODS, Band, Periods

_SIGNAL_KEYS = ("symbol", "signal")
_CROSS_TOLERANCE = 1e-9


def kd_crosses(kdj: DataFrame) -> DataFrame:
    """Find bars where K crosses D ``up`` or ``down``. Values within tolerance count as equal."""

    def compute_spread(k_col: str, d_col: str) -> Column:
        difference = col(k_col) - col(d_col)
        return when(F.abs(difference) < _CROSS_TOLERANCE, 0.0).otherwise(difference)

    spread = compute_spread("k", "d")
    prev_spread = compute_spread("prev_k", "prev_d")
    direction = when((prev_spread <= 0) & (spread > 0), "up").when(
        (prev_spread >= 0) & (spread < 0), "down"
    )
    return kdj.select(*BAR_KEY, direction.alias("direction"), "k", "d").dropna(
        subset="direction"
    )


def alert_onsets(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Return the first alert in each run of consecutive bars with the same signal."""
    alerts = numbered_alerts(bars, periods, band)
    is_repeat = (
        lag("bar_no").over(series_window(_SIGNAL_KEYS)).eqNullSafe(col("bar_no") - 1)
    )
    return (
        alerts.withColumn("repeats", is_repeat).filter(~col("repeats")).drop("repeats")
    )


def divergences(onsets: DataFrame) -> DataFrame:
    """Find onsets with a more extreme close but a less extreme J than the signal's prior onset."""
    window = series_window(_SIGNAL_KEYS)
    prior_cols = {
        f"prior_{name}": lag(name).over(window) for name in ("date", "close", "j")
    }
    close, j, prior_close, prior_j = map(col, ("close", "j", "prior_close", "prior_j"))
    bullish = (close < prior_close) & (j > prior_j)
    bearish = (close > prior_close) & (j < prior_j)
    return (
        onsets.withColumns(prior_cols)
        .filter(when(col("signal") == BUY, bullish).otherwise(bearish))
        .select(*BAR_KEY, "signal", "close", "j", *prior_cols)
    )


def zone_episodes(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Summarize each run of oversold or overbought bars: length, extreme J and first alert."""
    numbered = bars.withColumns({"bar_no": bar_number(), "is_last": is_last_bar()})
    extreme_j = when(col("zone") == OVERSOLD, F.min("j")).otherwise(F.max("j"))
    return (
        signal_history(numbered, periods, band)
        .withColumn("zone", zone(col("j"), band))
        .dropna(subset="zone")
        # Gaps and islands: the difference between the row numbers is constant within an episode.
        .withColumn("episode", col("bar_no") - bar_number(("symbol", "zone")))
        .groupBy("symbol", "zone", "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").alias("bars"),
            extreme_j.alias("extreme_j"),
            F.min(when(is_alert(col("signal")), col("date"))).alias("first_alert_date"),
            bool_or("is_last").alias("ongoing"),
        )
        .select(
            "symbol",
            "start_date",
            "end_date",
            "zone",
            "bars",
            "extreme_j",
            "first_alert_date",
            "ongoing",
        )
    )
