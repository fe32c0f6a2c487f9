"""Data quality checks for the provider feed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from barscreen.functions.values import finite_or_null, true_labels
from barscreen.operators.bars import filter_valid_deliveries
from barscreen.operators.listings import SYMBOL_PATTERN
from barscreen.operators.series import series_window
from barscreen.operators.skew import find_hot_keys, with_shard_count
from barscreen.operators.trading_days import build_trading_calendar
from barscreen.schemas import ARRIVAL, BAR_KEY, BAR_VALUES
from barscreen.session import checkpoint


def with_validation_errors(feed: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Add ``reasons``, an alphabetical list of the validation checks that each delivery fails.

    Zero and negative prices are valid, since forward adjustment can produce them.
    """
    symbol, bar_date, low, high = map(col, ("symbol", "date", "low", "high"))
    has_prices = reduce(
        and_,
        [finite_or_null(col(p)).isNotNull() for p in ("open", "high", "low", "close")],
    )
    in_range = col("open").between(low, high) & col("close").between(low, high)
    reasons = true_labels(
        {
            "bad_date": isnull("trade_date")
            | (bar_date > col("received_at").cast("date")),
            "bad_range": has_prices & ~in_range,
            "bad_symbol": symbol.isNull() | ~symbol.rlike(SYMBOL_PATTERN),
            "missing_price": ~has_prices,
            "negative_volume": col("volume") < 0,
        }
    )
    # The calendar is safe to broadcast: at most one row per day, regardless of market size.
    joined = feed.join(broadcast(trading_days), bar_date == col("trade_date"), "left")
    return joined.select(*feed.columns, reasons.alias("reasons"))


def find_bar_gaps(bars: DataFrame, trading_days: DataFrame) -> DataFrame:
    """Find trading-day gaps between a symbol's consecutive bars (suspensions or missing data)."""
    window = series_window()
    gaps = bars.join(build_trading_calendar(trading_days), "date").select(
        "symbol",
        lag("next_day").over(window).alias("gap_start"),
        col("previous_day").alias("gap_end"),
        (col("day_no") - lag("day_no").over(window) - 1).alias("missing_days"),
    )
    return gaps.filter(col("missing_days") > 0)


def bar_revisions(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each bar, with revisions numbered from 1.

    Consecutive duplicates are dropped; reverting to earlier values creates a new revision.
    """
    deliveries = filter_valid_deliveries(feed).select(
        *BAR_KEY, *ARRIVAL, struct(*BAR_VALUES).alias("bar")
    )
    hot_keys = find_hot_keys(deliveries, BAR_KEY)
    if hot_keys is None:
        revisions = _build_revision_history(deliveries, BAR_KEY)
    else:
        deliveries = with_shard_count(deliveries, hot_keys, BAR_KEY)
        is_hot = col("shards") > 1
        num_slices = hot_keys.agg(F.sum("shards")).first()[0]
        revisions = _build_revision_history(
            deliveries.filter(~is_hot), BAR_KEY
        ).unionByName(_revisions_by_slice(deliveries.filter(is_hot), num_slices))
    return revisions.select(*BAR_KEY, "revision", "valid_from", "valid_to", "bar.*")


def _build_revision_history(deliveries: DataFrame, keys: Sequence[str]) -> DataFrame:
    arrival_window = Window.partitionBy(*keys).orderBy(*ARRIVAL)
    is_duplicate = col("bar").eqNullSafe(lag("bar").over(arrival_window))
    changes = deliveries.withColumn("repeats", is_duplicate).filter(~col("repeats"))
    return changes.select(
        *keys,
        row_number().over(arrival_window).alias("revision"),
        col("received_at").alias("valid_from"),
        lead("received_at").over(arrival_window).alias("valid_to"),
        "bar",
    )


def _revisions_by_slice(deliveries: DataFrame, num_slices: int) -> DataFrame:
    """Apply :func:`_build_revision_history` to hot keys that are too large for a single task.

    Deliveries are range-partitioned into slices, and revisions are numbered within each slice.
    A summary row per slice then determines its revision offset, whether its first revision
    duplicates the previous slice's last, and the ``valid_to`` of its last revision.
    """
    slice_key = [*BAR_KEY, "slice"]
    partitioned = deliveries.distinct().repartitionByRange(
        num_slices, *BAR_KEY, *ARRIVAL
    )
    # Range boundaries are randomly sampled, so checkpoint to give both branches the same slices.
    sliced = checkpoint(partitioned.withColumn("slice", spark_partition_id()))
    # Set the partition count explicitly, or Spark would coalesce these highly compressible slices.
    slice_revisions = _build_revision_history(
        sliced.repartition(num_slices, *slice_key), slice_key
    )
    summaries = slice_revisions.groupBy(*slice_key).agg(
        count("*").alias("size"),
        min_by(struct("bar", "valid_from", "valid_to"), "revision").alias("head"),
        max_by("bar", "revision").alias("last_bar"),
    )
    slice_window = Window.partitionBy(*BAR_KEY).orderBy("slice")
    following_window = slice_window.orderBy(desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_continuation = col("continues")
    first_change = when(is_continuation, col("head.valid_to")).otherwise(
        col("head.valid_from")
    )
    running_count = F.sum(col("size") - is_continuation.cast("long")).over(slice_window)
    boundary_adjustments = summaries.withColumn(
        "continues", col("head.bar").eqNullSafe(lag("last_bar").over(slice_window))
    ).select(
        *slice_key,
        "continues",
        (running_count - col("size")).cast("int").alias("shift"),
        F.min(first_change).over(following_window).alias("next_change"),
    )
    return (
        slice_revisions.join(boundary_adjustments, slice_key)
        .filter(~is_continuation | (col("revision") > 1))
        .select(
            *BAR_KEY,
            (col("revision") + col("shift")).alias("revision"),
            "valid_from",
            coalesce("valid_to", "next_change").alias("valid_to"),
            "bar",
        )
    )
