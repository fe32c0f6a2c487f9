"""Per-code anomaly detection for stored bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_diff,
    greatest,
    lag,
    lead,
    least,
    lit,
    log,
    percentile,
    sqrt,
    try_divide,
    when,
)

from barscreen.operators.series import CODE_KEYS, series_window
from barscreen.schemas import HISTORY_KEY

# In standard deviations: the interquartile range of a normal distribution, and the expected
# daily high-low range of a random walk.
_IQR_PER_SIGMA = 1.349
_DAILY_RANGE_FACTOR = 1.6
# Lower bounds on the z-score scale, in log units, for codes with almost no variation.
_MIN_PRICE_SCALE = 0.01
_MIN_VOLUME_SCALE = 0.25
_RECENT_BARS = 10


def score_anomalies(history: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Score each bar with robust z-scores and classify the anomalies.

    The baseline is each code's median and quartiles, which are insensitive to the outliers
    themselves. ``price_score`` scores the change in the close, ``volume_score`` the volume, and
    ``score`` is the greater. ``kind`` is the likely anomaly type, or null for a normal bar:

    - ``impossible``: the bar's values are inconsistent. It scores at least ``threshold``.
    - ``bad_print``: the close jumps and mostly reverts on the next bar.
    - ``basis_break``: the close jumps and does not revert, as when split-adjusted prices are
      appended to unadjusted ones.
    - ``missing_price``: one of the OHLC prices is null. It scores at least ``threshold``.
    - ``odd_volume``: only the volume is an outlier.

    A close is compared with the nearest valid ones, skipping impossible bars and null closes.
    """
    close, low, high, volume = map(col, ("close", "low", "high", "volume"))
    in_range = col("open").between(low, high) & close.between(low, high)
    is_inconsistent = (
        ~in_range | (volume < 0) | ((high == 0) & (low == 0) & (volume == 0))
    )
    is_impossible = coalesce(is_inconsistent, lit(False))
    is_incomplete = (col("open") + high + low + close).isNull()
    is_usable = close.isNotNull() & ~is_impossible

    jump = F.abs(close - col("close_before"))
    # Adjusted prices can approach zero, where any change is a huge ratio, so a jump must also be
    # large relative to the recent high-low range. The score is discounted when the close returns
    # toward its value two bars ago; otherwise the recovery from a bad print would be flagged too.
    jump_weight = least(
        try_divide(F.abs(close - col("close_two_before")), jump), lit(1.0)
    )
    price_score = jump_weight * least(
        _robust_z_score("daily_return", _MIN_PRICE_SCALE),
        try_divide(jump, col("recent_range") / _DAILY_RANGE_FACTOR * col("drift")),
    )
    scored = _with_anomaly_features(
        history.withColumn("usable", is_usable)
    ).withColumns(
        {
            "price_score": when(col("usable"), price_score),
            "volume_score": _robust_z_score("activity", _MIN_VOLUME_SCALE),
        }
    )

    is_jump = col("price_score") >= threshold
    is_reverted = F.abs(col("close_after") - col("close_before")) < jump / 2
    kind = (
        when(is_impossible, "impossible")
        .when(is_jump & is_reverted, "bad_print")
        .when(is_jump, "basis_break")
        .when(is_incomplete, "missing_price")
        .when(col("volume_score") >= threshold, "odd_volume")
    )
    min_score = when(is_impossible | is_incomplete, threshold).otherwise(0.0)
    score = greatest("price_score", "volume_score", min_score)
    return scored.select(
        *HISTORY_KEY,
        "price_score",
        "volume_score",
        score.alias("score"),
        kind.alias("kind"),
    )


def _with_anomaly_features(history: DataFrame) -> DataFrame:
    """Add the adjacent closes, the log return and log volume, and per-code quartiles of both."""
    window = series_window([*CODE_KEYS, "usable"])
    gap_days = date_diff("date", lag("date").over(window))
    recent_window = window.rowsBetween(-_RECENT_BARS, -1)
    window_features = {
        "close_before": lag("close").over(window),
        "close_two_before": lag("close", 2).over(window),
        "close_after": lead("close").over(window),
        "recent_range": avg(F.abs(col("high") - col("low"))).over(recent_window),
        # Volatility scales with the square root of elapsed sessions, including suspensions.
        "drift": sqrt(greatest((gap_days - 2) * 5 / 7, lit(1.0))),
    }
    log_return = log("close") - log("close_before")
    metrics = {
        "daily_return": when(col("usable"), log_return / col("drift")),
        "activity": log("volume"),
    }
    quartiles = {
        f"{name}_quartiles": percentile(name, [0.25, 0.5, 0.75]).over(
            Window.partitionBy("code")
        )
        for name in metrics
    }
    by_code = history.repartition(*CODE_KEYS)
    return (
        by_code.withColumns(window_features).withColumns(metrics).withColumns(quartiles)
    )


def _robust_z_score(name: str, min_scale: float) -> Column:
    q1, median, q3 = (col(f"{name}_quartiles")[index] for index in range(3))
    scale = greatest((q3 - q1) / _IQR_PER_SIGMA, lit(min_scale))
    return F.abs(col(name) - median) / scale
