"""Approximate each symbol's latest KDJ from its recent bars, with a proven error bound."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    date_sub,
    desc,
    greatest,
    least,
    lit,
    nullif,
    pmod,
    unix_date,
    when,
)

from barscreen.functions.kernel import exponential_smooth, compute_rsv
from barscreen.functions.oscillator import j_line
from barscreen.operators.bars import daily_bars, prune_bars, filter_valid_deliveries
from barscreen.operators.series import SYMBOL_KEYS, pack_series
from barscreen.schemas import KDJ_INPUTS
from barscreen.session import checkpoint
from barscreen.settings import DEFAULT_PERIODS, Periods

_DOUBLE_PRECISION = 2.0**-53
_BLOCK_DAYS = 32


def recent_kdj(
    feed: DataFrame, tolerance: float = 1e-3, periods: Periods = DEFAULT_PERIODS
) -> DataFrame:
    """Return K, D and J for each symbol's latest bar, within ``tolerance`` of the exact values.

    Smoothing weights decay geometrically, so a few months of bars are usually enough. Older bars
    are only aggregated, never shuffled or sorted. The lookback is extended as needed for symbols
    that were suspended or had flat prices.
    """

    def compute_latest_kd(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        bars = series.flatten()
        end_offsets = np.cumsum(lengths)
        start_mask = np.zeros(len(bars), bool)
        start_mask[end_offsets - lengths] = True
        prices = (
            bars.field(name).to_numpy(zero_copy_only=False) for name in KDJ_INPUTS
        )
        k, _ = exponential_smooth(
            compute_rsv(*prices, start_mask, periods.n), start_mask, periods.m
        )
        d, _ = exponential_smooth(k, start_mask, periods.m)
        latest_values = [
            pa.array(line[end_offsets - 1], from_pandas=True) for line in (k, d)
        ]
        return pa.StructArray.from_arrays(latest_values, ["k", "d"])

    lookback = checkpoint(_lookback_plan(feed, tolerance, periods))
    bars = daily_bars(prune_bars(feed, lookback), KDJ_INPUTS).repartition("symbol")
    lookback_bars = F.filter("bars", lambda bar: bar.date >= col("start_date"))
    return (
        pack_series(bars, SYMBOL_KEYS, KDJ_INPUTS)
        .join(lookback, "symbol")
        .withColumn(
            "last", arrow_udf(compute_latest_kd, "k double, d double")(lookback_bars)
        )
        .select("symbol", array_max("bars.date").alias("date"), "last.*")
        .withColumn("j", j_line(col("k"), col("d")))
    )


def _lookback_plan(feed: DataFrame, tolerance: float, periods: Periods) -> DataFrame:
    """Find each symbol's latest ``start_date`` that guarantees enough bars with a non-null RSV.

    RSV is non-null if every version of the bar has a positive range and a close, and no bar in
    its window is missing a price. The number of bars required depends on the maximum spread
    between RSV values. RSV stays within 0..100 while each close lies in its own bar's range, and
    otherwise exceeds those limits by no more than the close overshoots that range. Where this
    gives no bound, as for an inverted bar, the fallback is that two distinct prices differ by at
    least a double's precision.
    """
    running_window = Window.partitionBy("symbol").orderBy(desc("block"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    precision_bound = (
        F.max("largest").over(full_window)
        / F.min("smallest").over(full_window)
        / _DOUBLE_PRECISION
    )
    rsv_spread = least(
        100 + 200 * F.max("overshoot").over(full_window), 400 * precision_bound
    )
    min_rsv_count = F.sum("sound").over(running_window) - (periods.n - 1) * (
        F.sum("lacking").over(running_window) + 1
    )
    within_tolerance = (min_rsv_count > 0) & (
        _error_bound(rsv_spread, min_rsv_count - 1, periods.m) <= tolerance
    )
    start_date = coalesce(F.max(when(col("enough"), col("block"))), F.min("block"))
    blocks = _block_summaries(feed).withColumn("enough", within_tolerance)
    return blocks.groupBy("symbol").agg(start_date.alias("start_date"))


def _block_summaries(feed: DataFrame) -> DataFrame:
    """Aggregate price extremes and bitmask-based day counts per symbol and block of days."""
    high, low, close = map(col, KDJ_INPUTS)
    excess = greatest(close - high, low - close, lit(0.0))
    overshoot = (
        when(excess == 0, 0).when(high > low, excess / (high - low)).otherwise(math.inf)
    )
    magnitudes = [nullif(F.abs(price), lit(0.0)) for price in KDJ_INPUTS]
    day_offset = pmod(unix_date("date"), lit(_BLOCK_DAYS))
    day_bit = call_function("shiftleft", lit(1).cast("long"), day_offset)
    uncertain_rsv_mask = bit_or(
        when((high > low) & close.isNotNull(), 0).otherwise(day_bit)
    )
    missing_price_mask = bit_or(
        when(high.isNull() | low.isNull(), day_bit).otherwise(0)
    )
    return (
        filter_valid_deliveries(feed, KDJ_INPUTS)
        .groupBy("symbol", date_sub("date", day_offset).alias("block"))
        .agg(
            (bit_count(bit_or(day_bit)) - bit_count(uncertain_rsv_mask)).alias("sound"),
            bit_count(missing_price_mask).alias("lacking"),
            F.max(overshoot).alias("overshoot"),
            F.max(greatest(*magnitudes)).alias("largest"),
            F.min(least(*magnitudes)).alias("smallest"),
        )
    )


def _error_bound(rsv_spread: Column, steps: Column, m: int) -> Column:
    """Return the maximum error in J after ``steps`` non-null RSV values from a cold start.

    The initial error in K and D is at most the RSV spread. With a = 1/m, K's error then decays to
    (1 - a)^steps of that, and D's bound is (1 + a*steps) times K's.
    """
    return rsv_spread * F.pow(lit(1 - 1 / m), steps) * (3 + 2 * (1 + steps / m))
