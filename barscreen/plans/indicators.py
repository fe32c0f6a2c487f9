"""Queries that compute KDJ and its components from the feed."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barscreen.jobs.extension import extend_from_state
from barscreen.operators.bars import resample_bars
from barscreen.operators.indicators import (
    kdj,
    kdj_grid,
    with_kdj,
    with_rsv,
    with_smoothed,
)
from barscreen.operators.recent_kdj import recent_kdj
from barscreen.plans.common import PERIOD_GRID, TODAY, load_daily_bars
from barscreen.schemas import BAR_KEY, BAR_VALUES, KDJ_LINES
from barscreen.session import new_work_folder
from barscreen.settings import DEFAULT_PERIODS, Periods
from barscreen.sources.tables import Tables

LAST_MONTH_END = TODAY.replace(day=1) - timedelta(days=1)


def rolling_rsv(
    spark: SparkSession, folder: str, n: int = DEFAULT_PERIODS.n
) -> DataFrame:
    """Compute each bar's rolling price range and RSV, the close's position within that range."""
    return with_rsv(load_daily_bars(spark, folder), n).select(
        *BAR_KEY, "lowest", "highest", "rsv"
    )


def smoothed_close(
    spark: SparkSession, folder: str, m: int = DEFAULT_PERIODS.m
) -> DataFrame:
    """Return each bar's close and its exponential moving average, carried forward over nulls."""
    return with_smoothed(load_daily_bars(spark, folder, ["close"]), "close", m)


def kdj_daily(
    spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Compute K, D and J for every daily bar of every symbol."""
    return kdj(load_daily_bars(spark, folder), periods).select(*BAR_KEY, *KDJ_LINES)


def bars_with_kdj(spark: SparkSession, folder: str) -> DataFrame:
    """Return every daily bar's values with its K, D and J, for charting."""
    return with_kdj(load_daily_bars(spark, folder, BAR_VALUES)).select(
        *BAR_KEY, *BAR_VALUES, *KDJ_LINES
    )


def kdj_parameter_grid(
    spark: SparkSession, folder: str, grid: Sequence[Periods] = PERIOD_GRID
) -> DataFrame:
    """Compute K, D and J for each pair of periods in ``grid``."""
    return kdj_grid(load_daily_bars(spark, folder), grid).select(
        *BAR_KEY, "n", "m", *KDJ_LINES
    )


def period_kdj(spark: SparkSession, folder: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars and compute KDJ at each frequency."""
    daily = load_daily_bars(spark, folder, ["open", "high", "low", "close", "volume"])
    resampled = resample_bars(daily, ["week", "month"])
    kdj_df = with_kdj(resampled, keys=["symbol", "period"]).select(
        *resampled.columns, *KDJ_LINES
    )
    return kdj_df.withColumnRenamed("date", "period_start")


def kdj_from_saved_state(
    spark: SparkSession, folder: str, cut: date = LAST_MONTH_END
) -> DataFrame:
    """Compute KDJ and signals after ``cut`` incrementally, from the state saved at that date."""
    bars = load_daily_bars(spark, folder)
    state_folder = new_work_folder(spark, "kdj-state")
    extend_from_state(bars.filter(col("date") <= cut), state_folder)
    return extend_from_state(bars.filter(col("date") > cut), state_folder)


def latest_kdj_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate each symbol's latest KDJ to within 0.001, using only the required lookback."""
    return recent_kdj(Tables(spark, folder).feed)
