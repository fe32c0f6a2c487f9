"""Market breadth metrics aggregated from the signal history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_format,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    trunc,
    when,
    xxhash64,
    year,
)

from barscreen.functions.signals import OVERBOUGHT, OVERSOLD, zone
from barscreen.operators.medians import aggregate_with_median
from barscreen.operators.signals import filter_alerts
from barscreen.settings import BUY, DEFAULT_BAND, SELL, Band

# Sketch accuracy: quantiles have a relative rank error of at most 1/10,000, and distinct counts
# have a standard error of 0.8%.
_QUANTILE_ACCURACY = 10_000
_HLL_LOG2_BUCKETS = 14


def alert_counts() -> list[Column]:
    """Return aggregate expressions that count alerts as ``buys`` and ``sells``."""
    signal = col("signal")
    return [
        count_if(signal == BUY).alias("buys"),
        count_if(signal == SELL).alias("sells"),
    ]


def market_breadth(signals: DataFrame, band: Band = DEFAULT_BAND) -> DataFrame:
    """Compute daily counts of traded, oversold, overbought and alerting symbols, and median J."""
    counts = [
        count("*").alias("symbols"),
        count("j").alias("with_j"),
        *[count_if(col("zone") == name).alias(name) for name in (OVERSOLD, OVERBOUGHT)],
        *alert_counts(),
    ]
    zoned = signals.select("date", "j", "signal", zone(col("j"), band).alias("zone"))
    return aggregate_with_median(zoned, ["date"], counts, "j", "median_j")


def signal_rollup(signals: DataFrame, universe: DataFrame) -> DataFrame:
    """Roll up bar and alert counts for listed symbols by month, exchange and industry.

    ``level`` is the number of dimensions a row is grouped by; the others are set to ``ALL``.
    Bars are pre-aggregated by symbol and month to reduce the input to the join and the rollup.
    """
    dimensions = ("month", "exchange", "industry")
    monthly = (
        signals.groupBy("symbol", trunc("date", "month").alias("month"))
        .agg(count("*").alias("bars"), *alert_counts())
        .withColumn("month", date_format("month", "yyyy-MM"))
        .join(universe.fillna({"industry": "unknown"}), "symbol")
    )
    alerting_symbol = when(col("buys") + col("sells") > 0, col("symbol"))
    measures = {
        **{name: F.sum(name) for name in ("bars", "buys", "sells")},
        "alerting_symbols": count_distinct(alerting_symbol),
    }
    level = len(dimensions) - bit_count(grouping_id())
    return (
        monthly.rollup(*dimensions)
        .agg(
            level.alias("level"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .fillna("ALL", list(dimensions))
        .select("level", *dimensions, *measures)
    )


def j_quantiles(kdj: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute approximate percentiles of J by year, using one mergeable sketch per year."""
    estimates = percentile_approx("j", [p / 100 for p in percents], _QUANTILE_ACCURACY)
    return (
        kdj.dropna(subset="j")
        .groupBy(year("date").alias("year"))
        .agg(count("*").alias("bars"), estimates.alias("j_estimate"))
        .withColumn("percent", lit(list(percents)))
        .select("year", "bars", inline(arrays_zip("percent", "j_estimate")))
        .select("year", "percent", "bars", "j_estimate")
    )


def alerting_symbols(signals: DataFrame, days: int = 30) -> DataFrame:
    """Count alerts per date and signal, and estimate distinct symbols over the trailing ``days``.

    Each day is pre-aggregated into a HyperLogLog sketch, so only the sketches are exploded
    across the rolling windows.
    """
    daily_sketches = (
        filter_alerts(signals)
        .groupBy(col("date").alias("alert_date"), "signal")
        .agg(
            count("*").alias("alerts"),
            hll_sketch_agg(xxhash64("symbol"), _HLL_LOG2_BUCKETS).alias("sketch"),
        )
    )
    window_ends = sequence("alert_date", date_add("alert_date", days - 1))
    return (
        daily_sketches.withColumn("date", explode(window_ends))
        .groupBy("date", "signal")
        .agg(
            F.max(when(col("date") == col("alert_date"), col("alerts"))).alias(
                "alerts"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"symbols_{days}d"),
        )
        .dropna(subset="alerts")
    )
