"""Clean and deduplicate raw deliveries and stored rows into one bar per symbol and day."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    trunc,
    when,
    xxhash64,
)

from barscreen.functions.clock import is_partial_bar, timestamp_ntz_literal
from barscreen.functions.values import finite_columns
from barscreen.operators.dedupe import latest_per_key
from barscreen.operators.skew import salted_join, estimate_task_count
from barscreen.schemas import (
    ARRIVAL,
    BAR_KEY,
    BAR_VALUES,
    HISTORY_KEY,
    KDJ_INPUTS,
    KDJ_LINES,
)

_PRUNING_BUCKETS = 1 << 20


def has_bar_key() -> Column:
    """Check that a delivery has a non-null symbol and date."""
    return col("symbol").isNotNull() & col("date").isNotNull()


def filter_valid_deliveries(
    feed: DataFrame, values: Sequence[str] = BAR_VALUES
) -> DataFrame:
    """Keep deliveries with a symbol and a date, replacing NaN and infinite values with null."""
    keyed = feed.filter(has_bar_key()).select(*BAR_KEY, *ARRIVAL, *values)
    return keyed.withColumns(finite_columns(values))


def filter_post_close_deliveries(
    feed: DataFrame, values: Sequence[str] = KDJ_INPUTS
) -> DataFrame:
    """Keep valid deliveries received after the market close on their bar's date."""
    is_partial = is_partial_bar(col("date"), col("received_at"))
    return filter_valid_deliveries(feed, values).filter(~is_partial)


def daily_bars(feed: DataFrame, values: Sequence[str] = BAR_VALUES) -> DataFrame:
    """Return the latest received version of each bar, without merging fields across versions.

    Pass only the ``values`` you need, so the other columns are pruned from the scan.
    """
    return latest_per_key(
        filter_valid_deliveries(feed, values), BAR_KEY, ARRIVAL, values
    )


def prune_bars(
    rows: DataFrame, targets: DataFrame, key: str = "symbol", how: str = "left_semi"
) -> DataFrame:
    """Prune rows at the scan whose ``key`` is not in ``targets`` or that precede its ``start_date``.

    The scan is filtered by a summary of ``targets`` per hash bucket of keys, which is safe to
    broadcast because it has at most ``_PRUNING_BUCKETS`` rows. Hash collisions allow a few false
    positives, so an exact join must follow. The ``start_date`` column is optional. With
    ``how="left_anti"``, the pruned rows are returned instead.
    """
    bucket = pmod(xxhash64(key), lit(_PRUNING_BUCKETS))
    join_condition = bucket == col("bucket")
    if "start_date" in targets.columns:
        summary = targets.groupBy(bucket.alias("bucket")).agg(
            F.min("start_date").alias("earliest")
        )
        join_condition &= col("date") >= col("earliest")
    else:
        summary = targets.select(bucket.alias("bucket")).distinct()
    return rows.join(broadcast(summary), join_condition, how)


def min_arrival_of_later_dates(arrival: Column, key: str) -> Column:
    """Return the minimum ``arrival`` over a key's later dates, given one row per key and date."""
    date_desc_window = Window.partitionBy(key).orderBy(desc("date"))
    return F.min(arrival).over(
        date_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def flag_out_of_order(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add ``overtaken``: whether a row with the same ``key`` and a later date arrived earlier.

    A running maximum over all rows would put a hot key into one task. Instead, only each date's
    first arrival is sorted, and the few dates with out-of-order rows are joined back.
    """
    arrival = struct(*order)
    cutoffs = (
        rows.filter(col("date").isNotNull())
        .groupBy(key, "date")
        .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
        .withColumn("cutoff", min_arrival_of_later_dates(col("first"), key))
        .filter(col("last") > col("cutoff"))
        .select(key, "date", "cutoff")
    )
    joined = salted_join(rows, cutoffs, [key, "date"], order, "left")
    is_out_of_order = coalesce(arrival > col("cutoff"), lit(False))
    return joined.withColumn("overtaken", is_out_of_order).drop("cutoff")


def first_and_current_bars(
    feed: DataFrame, values: Sequence[str] = KDJ_INPUTS
) -> DataFrame:
    """Return each bar's earliest and latest versions as the structs ``first`` and ``current``."""
    version = struct(*ARRIVAL, *values)
    return (
        filter_valid_deliveries(feed, values)
        .groupBy(*BAR_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("current"))
    )


def bars_as_of(
    feed: DataFrame, timestamps: Sequence[datetime], values: Sequence[str] = KDJ_INPUTS
) -> DataFrame:
    """Return point-in-time snapshots of the daily bars at ``timestamps``, keyed by ``as_of``.

    Each delivery is assigned to the first snapshot in which it is visible. It is exploded to later
    snapshots only after the last shuffle, so extra snapshots add no network I/O. Spark would size
    that shuffle without the exploded rows, so the feed is counted here to set the partition count.
    """
    cutoffs = [
        timestamp_ntz_literal(timestamp) for timestamp in sorted(set(timestamps))
    ]
    first_snapshot = coalesce(
        *[
            when(
                (col("received_at") <= cutoff) & (col("date") <= cutoff.cast("date")),
                index,
            )
            for index, cutoff in enumerate(cutoffs, start=1)
        ]
    )
    visible = (
        filter_valid_deliveries(feed, values)
        .withColumn("since", first_snapshot)
        .dropna(subset="since")
    )
    num_partitions = estimate_task_count(feed.sparkSession, feed.count() * len(cutoffs))
    latest = latest_per_key(visible, [*BAR_KEY, "since"], ARRIVAL, values)
    versions = latest.repartition(num_partitions, "symbol")
    version_window = Window.partitionBy(*BAR_KEY).orderBy("since")
    superseded_at = lead("since", 1, len(cutoffs) + 1).over(version_window)
    valid_at = F.slice(array(*cutoffs), "since", col("replaced") - col("since"))
    return versions.withColumn("replaced", superseded_at).select(
        explode(valid_at).alias("as_of"), *BAR_KEY, *values
    )


def resample_bars(bars: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Resample daily bars to each of ``periods``: ``week``, ``month``, ``quarter`` or ``year``.

    ``date`` becomes the period's first calendar day. Null values are ignored. The result stays
    partitioned by symbol, so downstream indicators need no further shuffle.
    """

    def date_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col("date"))

    aggregates = {
        "open": min_by("open", date_if_not_null("open")),
        "high": F.max("high"),
        "low": F.min("low"),
        "close": max_by("close", date_if_not_null("close")),
        "volume": F.sum("volume"),
    }
    period_starts = [
        struct(lit(period).alias("period"), trunc("date", period).alias("start"))
        for period in periods
    ]
    return (
        bars.repartition("symbol")
        .select("*", inline(array(*period_starts)))
        .groupBy("symbol", "period", "start")
        .agg(
            count("*").alias("bars"),
            *[
                expr.alias(name)
                for name, expr in aggregates.items()
                if name in bars.columns
            ],
        )
        .withColumnRenamed("start", "date")
    )


def clean_history(
    stored: DataFrame, values: Sequence[str] = (*BAR_VALUES, *KDJ_LINES)
) -> DataFrame:
    """Drop rows with a null date and deduplicate by code and date, keeping the last one stored."""
    dated = stored.filter(col("date").isNotNull())
    latest = latest_per_key(dated, HISTORY_KEY, ["row_id"], values)
    return latest.withColumns(finite_columns(values))


def get_code_history(history: DataFrame, code: str) -> DataFrame:
    """Return the rows for ``code``, empty if unknown. The filter is pushed down to the scan."""
    return history.filter(col("code") == code)
