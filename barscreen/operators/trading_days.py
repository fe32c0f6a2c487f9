"""Trading calendar lookups.

The calendar has at most one row per day (about 250 a year) regardless of the number of symbols,
so it is safe to collect into a single array and broadcast.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)


def build_trading_calendar(trading_days: DataFrame) -> DataFrame:
    """Return each trading ``date`` with its ``day_no``, adjacent days and count of later days."""
    days = trading_days.agg(sort_array(collect_set("trade_date")).alias("days"))
    position = col("position")
    calendar = days.select("days", posexplode("days").alias("position", "date")).select(
        "date",
        position.cast("long").alias("day_no"),
        get("days", position - 1).alias("previous_day"),
        get("days", position + 1).alias("next_day"),
        (size("days") - position - 1).cast("long").alias("later_days"),
    )
    return broadcast(calendar)


def with_days_behind(
    df: DataFrame, date_column: str, trading_days: DataFrame, today: date
) -> DataFrame:
    """Add ``days_behind``, the number of trading days after ``date_column`` through ``today``."""
    elapsed_days = trading_days.filter(col("trade_date") <= today)
    fill_dates = sequence("date", coalesce(date_sub("next_day", 1), lit(today)))
    lag_by_date = build_trading_calendar(elapsed_days).select(
        explode(fill_dates).alias(date_column), "later_days"
    )
    elapsed_count = elapsed_days.agg(count("*")).scalar()
    fallback_lag = when(col(date_column) > today, 0).when(
        col(date_column) <= today, elapsed_count
    )
    return df.join(lag_by_date, date_column, "left").select(
        *df.columns, coalesce("later_days", fallback_lag).alias("days_behind")
    )
