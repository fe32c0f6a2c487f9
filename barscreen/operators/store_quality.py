"""Data quality checks for the stored history."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from barscreen.functions.values import true_labels
from barscreen.operators.bars import flag_out_of_order
from barscreen.operators.trading_days import with_days_behind
from barscreen.schemas import BAR_VALUES, HISTORY_KEY


def store_coverage(
    history: DataFrame, universe: DataFrame, trading_days: DataFrame, today: date
) -> DataFrame:
    """Return the stored date range and lag in trading days for each listed or stored code."""
    date_ranges = history.groupBy("code").agg(
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    listed = universe.select("code", lit(True).alias("listed"))
    coverage = listed.join(date_ranges, "code", "full").fillna(
        {"listed": False, "bars": 0}
    )
    return with_days_behind(coverage, "last_date", trading_days, today)


def reconcile(
    history: DataFrame, current_bars: DataFrame, universe: DataFrame
) -> DataFrame:
    """Compare each listed code's stored bars with ``current_bars`` over its stored date range.

    Incremental runs never revisit earlier dates, so corrections, restated prices and gaps surface
    here. Each difference has a ``kind`` of ``changed``, ``not_stored`` or ``not_in_feed``. Rows are
    matched by a union and group-by instead of an outer join, so that matching and the date range
    window share one shuffle.
    """
    bar = struct(*BAR_VALUES)
    stored_bar = col("stored")
    feed_bar = col("fed")
    combined = history.select(*HISTORY_KEY, bar.alias("stored")).unionByName(
        current_bars.select(*HISTORY_KEY, bar.alias("fed")), allowMissingColumns=True
    )
    code_window = Window.partitionBy("code")
    stored_date = when(stored_bar.isNotNull(), col("date"))
    in_range = col("date").between(
        F.min(stored_date).over(code_window), F.max(stored_date).over(code_window)
    )
    differences = (
        combined.repartition("code")
        .groupBy(*HISTORY_KEY)
        .agg(F.max(stored_bar).alias("stored"), F.max(feed_bar).alias("fed"))
        .withColumn("in_range", in_range)
        .filter(col("in_range") & ~stored_bar.eqNullSafe(feed_bar))
        .join(universe.select("code"), "code")
    )
    is_matched = stored_bar.isNotNull() & feed_bar.isNotNull()
    kind = (
        when(is_matched, "changed")
        .when(feed_bar.isNull(), "not_in_feed")
        .otherwise("not_stored")
    )
    change_flags = {
        name: is_matched & ~stored_bar[name].eqNullSafe(feed_bar[name])
        for name in BAR_VALUES
    }
    return differences.select(
        *HISTORY_KEY,
        kind.alias("kind"),
        true_labels(change_flags).alias("changed_columns"),
        stored_bar["close"].alias("stored_close"),
        feed_bar["close"].alias("feed_close"),
    )


def restated_codes(history: DataFrame, current_bars: DataFrame) -> DataFrame:
    """Return the codes with a stored close that differs from the provider's current value."""
    stored_closes = history.select(*HISTORY_KEY, col("close").alias("stored_close"))
    joined = stored_closes.join(
        current_bars.select(*HISTORY_KEY, "close"), list(HISTORY_KEY)
    )
    return joined.filter(col("stored_close") != col("close")).select("code").distinct()


def repair_report(stored: DataFrame, compacted: DataFrame) -> DataFrame:
    """Count each code's undated, duplicate and out-of-order rows, and its rows after compaction."""
    counts_before = (
        flag_out_of_order(stored.select(*HISTORY_KEY, "row_id"), "code", ["row_id"])
        .groupBy("code")
        .agg(
            count("*").alias("rows_before"),
            count_if(isnull("date")).alias("undated"),
            count_if("overtaken").alias("out_of_order"),
        )
    )
    counts_after = compacted.groupBy("code").agg(count("*").alias("rows_after"))
    duplicate_count = (col("rows_before") - col("undated") - col("rows_after")).alias(
        "repeats"
    )
    return (
        counts_before.join(counts_after, "code", "left")
        .fillna({"rows_after": 0})
        .select(
            "code",
            "rows_before",
            "undated",
            duplicate_count,
            "out_of_order",
            "rows_after",
        )
    )
