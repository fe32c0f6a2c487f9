"""Simple per-symbol models, fitted with built-in aggregate functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    percentile,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from barscreen.functions.signals import classify_signal
from barscreen.operators.backtest import SCORING_HORIZON, with_outcomes
from barscreen.operators.indicators import kdj
from barscreen.operators.series import is_last_bar
from barscreen.settings import DEFAULT_BAND, DEFAULT_PERIODS, Band, Periods

_MIN_J_RANGE = 1e-9


def fit_return_regression(
    bars: DataFrame,
    horizon: int = SCORING_HORIZON,
    min_samples: int = 30,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Fit a least-squares regression of the ``horizon``-bar forward return on J for each symbol.

    The fit is null when J is constant, and ``r_squared`` is also null when the return is constant.
    """
    j = col("j")
    fwd_return = col("forward_return")
    kdj_bars = kdj(with_outcomes(bars, {"": horizon}).drop("end_date"), periods)
    j_varies = F.max(j) - F.min(j) >= _MIN_J_RANGE
    return_varies = F.max(fwd_return) > F.min(fwd_return)
    return (
        kdj_bars.filter(j.isNotNull() & fwd_return.isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("cases"),
            when(j_varies, regr_slope(fwd_return, j)).alias("slope"),
            when(j_varies, regr_intercept(fwd_return, j)).alias("intercept"),
            when(j_varies & return_varies, regr_r2(fwd_return, j)).alias("r_squared"),
        )
        .filter(col("cases") >= min_samples)
    )


def fit_thresholds(
    bars: DataFrame,
    quantiles: tuple[float, float] = (0.1, 0.9),
    min_samples: int = 60,
    fallback: Band = DEFAULT_BAND,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Fit each symbol's band to the ``quantiles`` of its historical J and classify its last bar.

    The last bar is excluded from the fit, and symbols with fewer than ``min_samples`` values use
    the ``fallback`` band. Quantiles are exact, since a symbol has at most one value per day.
    """
    past_j = when(~col("is_last"), col("j"))
    last_bar = [max_by(name, "date").alias(name) for name in ("date", "j", "prev_j")]
    has_min_samples = col("cases") >= min_samples
    oversold = when(has_min_samples, col("levels")[0]).otherwise(fallback.oversold)
    overbought = when(has_min_samples, col("levels")[1]).otherwise(fallback.overbought)
    return (
        kdj(bars.withColumn("is_last", is_last_bar()), periods)
        .groupBy("symbol")
        .agg(
            count(past_j).alias("cases"),
            percentile(past_j, list(quantiles)).alias("levels"),
            *last_bar,
        )
        .select(
            "symbol",
            "cases",
            oversold.alias("oversold"),
            overbought.alias("overbought"),
            "date",
            "j",
            classify_signal(col("j"), col("prev_j"), oversold, overbought).alias(
                "signal"
            ),
        )
    )
