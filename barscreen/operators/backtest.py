"""Alert backtesting and parameter optimization."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    last,
    lead,
    lit,
    product,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from barscreen.functions.signals import classify_signal, is_alert, is_hit
from barscreen.functions.values import price_return
from barscreen.operators.indicators import kdj_grid
from barscreen.operators.medians import aggregate_with_median
from barscreen.operators.series import series_window
from barscreen.operators.signals import numbered_alerts, filter_alerts, signal_history
from barscreen.schemas import BAR_KEY
from barscreen.settings import BUY, DEFAULT_BAND, DEFAULT_PERIODS, SELL, Band, Periods

HORIZONS = (1, 5, 20)
SCORING_HORIZON = 5

_PARAM_COLUMNS = ("n", "m", "oversold", "overbought")


def with_outcomes(bars: DataFrame, horizons: Mapping[str, int]) -> DataFrame:
    """Add ``end_date`` and ``forward_return`` columns for each holding period.

    ``horizons`` maps each column suffix to its holding period in bars.
    """
    end_cols = {
        f"end_{name}{suffix}": lead(name, horizon).over(series_window())
        for suffix, horizon in horizons.items()
        for name in ("date", "close")
    }
    end_closes = {
        f"forward_return{suffix}": f"end_close{suffix}" for suffix in horizons
    }
    returns = {
        name: price_return(col("close"), col(end)) for name, end in end_closes.items()
    }
    return bars.withColumns(end_cols).withColumns(returns).drop(*end_closes.values())


def forward_returns(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    periods: Periods = DEFAULT_PERIODS,
    band: Band = DEFAULT_BAND,
) -> DataFrame:
    """Return one row per bar and horizon, with the bar's signal and forward return."""
    outcomes = [
        struct(
            lit(horizon).alias("horizon"),
            *[
                col(f"{name}_{horizon}").alias(name)
                for name in ("end_date", "forward_return")
            ],
        )
        for horizon in horizons
    ]
    with_returns = with_outcomes(bars, {f"_{horizon}": horizon for horizon in horizons})
    return (
        signal_history(with_returns, periods, band)
        .select(*BAR_KEY, "signal", inline(array(*outcomes)))
        .select(*BAR_KEY, "horizon", "signal", "end_date", "forward_return")
    )


def hit_rates(returns: DataFrame) -> DataFrame:
    """Summarize the distribution of :func:`forward_returns` by year, signal and horizon."""
    fwd_return = col("forward_return")
    samples = returns.filter(fwd_return.isNotNull()).select(
        year("date").alias("year"), "signal", "horizon", fwd_return
    )
    aggregates = [
        count("*").alias("cases"),
        avg((fwd_return > 0).cast("double")).alias("up_share"),
        avg((fwd_return < 0).cast("double")).alias("down_share"),
        avg(fwd_return).alias("mean_return"),
    ]
    keys = ["year", "signal", "horizon"]
    return aggregate_with_median(
        samples, keys, aggregates, "forward_return", "median_return"
    )


def round_trips(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Return the long trades that enter on a BUY when flat and exit on the next SELL.

    Only an alert that differs from the previous one changes the position. These transitions
    alternate, so each BUY pairs with the next transition; the last trade may still be open.
    """
    window, signal = series_window(), col("signal")
    alerts = numbered_alerts(bars, periods, band)
    transitions = alerts.withColumn(
        "turns", signal != lag(signal, 1, SELL).over(window)
    ).filter("turns")
    trades = transitions.select(
        "symbol",
        "signal",
        col("date").alias("entry_date"),
        lead("date").over(window).alias("exit_date"),
        col("close").alias("entry_close"),
        lead("close").over(window).alias("exit_close"),
        (lead("bar_no").over(window) - col("bar_no")).cast("long").alias("bars_held"),
    )
    trade_return = price_return(col("entry_close"), col("exit_close"))
    return (
        trades.filter(signal == BUY)
        .drop("signal")
        .withColumn("trip_return", trade_return)
    )


def backtest_portfolio(
    bars: DataFrame, periods: Periods = DEFAULT_PERIODS, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Compute daily equity curves for equally weighted :func:`round_trips` and for the market.

    A position is open on a bar exactly when the symbol's previous alert is a BUY, so no join with
    the trades is needed. The cumulative products run over only one row per date.
    """
    preceding = series_window().rowsBetween(Window.unboundedPreceding, -1)
    price = when(col("close") > 0, col("close"))
    signal = col("signal")
    with_growth = bars.withColumn(
        "growth", price / last(price, ignorenulls=True).over(preceding)
    )
    last_alert = last(when(is_alert(signal), signal), ignorenulls=True).over(preceding)
    daily_growth = (
        signal_history(with_growth, periods, band)
        .withColumn("held_growth", when(last_alert == BUY, col("growth")))
        .groupBy("date")
        .agg(
            count("held_growth").alias("positions"),
            coalesce(avg("held_growth"), lit(1.0)).alias("day_growth"),
            coalesce(avg("growth"), lit(1.0)).alias("market_growth"),
        )
    )
    cumulative = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily_growth.withColumn("equity", product("day_growth").over(cumulative))
        .withColumn("peak", greatest(F.max("equity").over(cumulative), lit(1.0)))
        .withColumn("worst_ratio", F.min(col("equity") / col("peak")).over(cumulative))
        .withColumn("market_equity", product("market_growth").over(cumulative))
        .drop("market_growth")
    )


def parameter_sweep(
    bars: DataFrame,
    grid: Sequence[Periods],
    bands: Sequence[Band],
    horizon: int = SCORING_HORIZON,
) -> DataFrame:
    """Compute alert counts, hits and mean return per combination of periods, band and signal."""
    stats = (
        _candidate_alerts(bars, grid, bands, horizon)
        .groupBy(*_PARAM_COLUMNS, "signal")
        .agg(
            count("*").alias("alerts"),
            *_scores(),
            avg("forward_return").alias("mean_return"),
        )
    )
    grid_stats = (
        bars.sparkSession.tvf.inline(_build_param_grid(grid, bands))
        .withColumn("signal", explode(lit([BUY, SELL])))
        .join(stats, [*_PARAM_COLUMNS, "signal"], "left")
    )
    return grid_stats.fillna(0, ["alerts", "scored", "hits"])


def walk_forward(
    bars: DataFrame,
    grid: Sequence[Periods],
    bands: Sequence[Band],
    horizon: int = SCORING_HORIZON,
    min_scored: int = 30,
) -> DataFrame:
    """Select each quarter's periods and band by prior hit rate and evaluate them out of sample.

    An alert is test data for its own quarter, and training data only for the quarters after its
    outcome became known. Alerts are aggregated by both quarters at once, so the input to the
    running totals is bounded by the number of quarters rather than alerts.
    """
    alert_quarter = trunc("date", "quarter")
    outcome_quarter = trunc("end_date", "quarter")
    quarterly_scores = (
        _candidate_alerts(bars, grid, bands, horizon)
        .dropna(subset="forward_return")
        .groupBy(
            *_PARAM_COLUMNS, alert_quarter.alias("test"), outcome_quarter.alias("train")
        )
        .agg(*_scores())
        .unpivot(
            [*_PARAM_COLUMNS, "scored", "hits"],
            ["train", "test"],
            "use",
            "quarter_start",
        )
    )
    quarters = bars.select(alert_quarter.alias("quarter_start")).distinct()
    quarter_grid = quarters.select("*", inline(_build_param_grid(grid, bands)))
    aggregates = {
        f"{split}_{metric}": F.sum(when(col("use") == split, col(metric)).otherwise(0))
        for split in ("train", "test")
        for metric in ("scored", "hits")
    }
    param_window = Window.partitionBy(*_PARAM_COLUMNS).orderBy("quarter_start")
    preceding = param_window.rowsBetween(Window.unboundedPreceding, -1)
    hit_rate = try_divide("train_hits", "train_scored")
    rank_window = Window.partitionBy("quarter_start").orderBy(
        hit_rate.desc(), "n", "oversold", "m", "overbought"
    )
    return (
        quarterly_scores.unionByName(quarter_grid, allowMissingColumns=True)
        .groupBy("quarter_start", *_PARAM_COLUMNS)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
        .withColumns(
            {
                name: F.sum(name).over(preceding)
                for name in ("train_scored", "train_hits")
            }
        )
        .filter(col("train_scored") >= min_scored)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") == 1)
        .drop("place")
    )


def _candidate_alerts(
    bars: DataFrame, grid: Sequence[Periods], bands: Sequence[Band], horizon: int
) -> DataFrame:
    """Return the alerts and their outcomes for every combination of periods and band."""
    kdj_bars = kdj_grid(with_outcomes(bars, {"": horizon}), grid)
    with_bands = kdj_bars.select(
        "*", inline(array(*map(_to_struct, dict.fromkeys(bands))))
    )
    signal = classify_signal(*map(col, ("j", "prev_j", "oversold", "overbought")))
    return filter_alerts(with_bands.withColumn("signal", signal))


def _scores() -> list[Column]:
    hit = is_hit(col("signal"), col("forward_return"))
    return [count("forward_return").alias("scored"), count_if(hit).alias("hits")]


def _build_param_grid(grid: Sequence[Periods], bands: Sequence[Band]) -> Column:
    pairs = dict.fromkeys((periods, band) for periods in grid for band in bands)
    return array(*[_to_struct(*pair) for pair in pairs])


def _to_struct(*settings: Periods | Band) -> Column:
    fields = [field for setting in settings for field in asdict(setting).items()]
    return struct(*[lit(value).alias(name) for name, value in fields])
