"""Market-wide statistics and backtests of the signal rule."""

from pyspark.sql import DataFrame, SparkSession

from barscreen.operators import alert_groups, backtest, breadth
from barscreen.operators.bars import has_bar_key
from barscreen.operators.indicators import kdj
from barscreen.operators.patterns import alert_onsets
from barscreen.operators.signals import filter_alerts
from barscreen.plans.common import (
    BANDS,
    PERIOD_GRID,
    load_daily_bars,
    load_signals,
    load_universe,
)
from barscreen.sources.tables import Tables

J_PERCENTS = (1, 5, 20, 50, 80, 95, 99)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Count the oversold, overbought and alerting symbols for each day."""
    return breadth.market_breadth(load_signals(spark, folder))


def signal_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Count bars and alerts by month, exchange and industry, with subtotals."""
    return breadth.signal_rollup(
        load_signals(spark, folder), load_universe(spark, folder)
    )


def j_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly J quantiles to show how extreme the 20 and 80 thresholds are."""
    return breadth.j_quantiles(kdj(load_daily_bars(spark, folder)), J_PERCENTS)


def alerting_symbols_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct alerting symbols per day and signal over a trailing 30-day window."""
    return breadth.alerting_symbols(load_signals(spark, folder))


def shared_alert_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group symbols that repeatedly alert on the same days."""
    symbols = (
        Tables(spark, folder).feed.filter(has_bar_key()).select("symbol").distinct()
    )
    return alert_groups.group_by_shared_alerts(
        symbols, alert_onsets(load_daily_bars(spark, folder))
    )


def alert_forward_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the 1-, 5- and 20-bar forward returns for each alert."""
    return filter_alerts(backtest.forward_returns(load_daily_bars(spark, folder)))


def signal_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize forward returns after BUY and SELL by year, with HOLD as the baseline."""
    return backtest.hit_rates(backtest.forward_returns(load_daily_bars(spark, folder)))


def signal_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each BUY entry with the next SELL and compute the round-trip return."""
    return backtest.round_trips(load_daily_bars(spark, folder))


def portfolio_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest an equal-weight alert portfolio: equity, maximum drawdown and market benchmark."""
    return backtest.backtest_portfolio(load_daily_bars(spark, folder))


def parameter_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Count alerts and hits for each combination of periods and thresholds."""
    return backtest.parameter_sweep(load_daily_bars(spark, folder), PERIOD_GRID, BANDS)


def walk_forward_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Select each quarter's parameters from prior results only and evaluate them out of sample."""
    return backtest.walk_forward(load_daily_bars(spark, folder), PERIOD_GRID, BANDS)
