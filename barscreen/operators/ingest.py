"""Incremental ingestion: plan which bars to fetch and merge them into the history."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    isnotnull,
    isnull,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from barscreen.functions.clock import (
    is_after_close,
    timestamp_ntz_literal,
    format_request_date,
)
from barscreen.operators.bars import daily_bars, prune_bars
from barscreen.operators.indicators import with_kdj
from barscreen.operators.series import CODE_KEYS
from barscreen.schemas import BAR_VALUES, HISTORY, HISTORY_KEY, KDJ_LINES
from barscreen.settings import (
    BACKFILL_START,
    DEFAULT_PERIODS,
    PRICE_ADJUSTMENT,
    Periods,
)

BACKFILLED = "backfilled"
APPENDED = "appended"
RECOMPUTED = "recomputed"
SKIPPED = "skipped"
NO_DATA = "no_data"
FAILED = "failed"
INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def high_water_marks(history: DataFrame) -> DataFrame:
    """Return each code's latest stored date as ``mark``, ignoring duplicates and null dates."""
    dated = history.filter(col("date").isNotNull())
    return dated.groupBy("code").agg(F.max("date").alias("mark"))


def fetch_plan(
    universe: DataFrame,
    history: DataFrame,
    as_of: datetime,
    backfill_from: date = BACKFILL_START,
) -> DataFrame:
    """Plan each listed code's date range: incremental after its high-water mark, or a backfill."""
    high_water_mark = col("mark")
    return universe.join(high_water_marks(history), "code", "left").select(
        "code",
        "symbol",
        "mark",
        when(high_water_mark.isNull(), "backfill")
        .otherwise("incremental")
        .alias("mode"),
        coalesce(date_add(high_water_mark, 1), lit(backfill_from)).alias("start_date"),
        lit(as_of.date()).alias("end_date"),
        lit(PRICE_ADJUSTMENT).alias("adjust"),
    )


def to_provider_requests(plan: DataFrame) -> DataFrame:
    """Convert the plan's start and end dates to the quote provider's request format."""
    return plan.withColumns(
        {name: format_request_date(col(name)) for name in ("start_date", "end_date")}
    )


def ingest_bars(feed: DataFrame, plan: DataFrame, as_of: datetime) -> DataFrame:
    """Return the bars requested by ``plan``, keyed by code, using data received by ``as_of``."""
    received = feed.filter(col("received_at") <= timestamp_ntz_literal(as_of))
    return (
        daily_bars(prune_bars(received, plan))
        .join(plan, "symbol")
        .filter(col("date").between(col("start_date"), col("end_date")))
        .select(*HISTORY_KEY, *BAR_VALUES)
    )


def planned_arrivals(feed: DataFrame, plan: DataFrame) -> DataFrame:
    """Return ``code, date, received_at`` for the first delivery of each bar in ``plan``."""
    return (
        prune_bars(feed, plan)
        .groupBy("symbol", "date")
        .agg(F.min("received_at").alias("received_at"))
        .join(plan, "symbol")
        .filter(col("date").between(col("start_date"), col("end_date")))
        .select(*HISTORY_KEY, "received_at")
    )


def listed_bars(feed: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the latest version of every bar for all listed symbols, keyed by code and date."""
    bars = daily_bars(feed).join(universe.select("code", "symbol"), "symbol")
    return bars.select(*HISTORY_KEY, *BAR_VALUES)


def refresh_status(plan: DataFrame, new_bars: DataFrame, as_of: datetime) -> DataFrame:
    """Return the refresh status and new bar count for each code in ``plan``.

    A stored code with no new bars is skipped after market close and recomputed before it.
    """
    counts = new_bars.groupBy("code").agg(count("*").alias("new_bars"))
    has_history = col("mark").isNotNull()
    has_new_bars = col("new_bars") > 0
    status = (
        when(has_new_bars & has_history, APPENDED)
        .when(has_new_bars, BACKFILLED)
        .when(has_history, SKIPPED if is_after_close(as_of) else RECOMPUTED)
        .otherwise(NO_DATA)
    )
    return (
        plan.join(counts, "code", "left")
        .fillna({"new_bars": 0})
        .select(
            timestamp_ntz_literal(as_of).alias("as_of"),
            "code",
            "new_bars",
            status.alias("status"),
        )
    )


def with_failures(status: DataFrame, failures: DataFrame) -> DataFrame:
    """Flag codes whose request failed and add ``error``, so they do not appear up to date."""
    final_status = when(isnotnull("error"), FAILED).otherwise(col("status"))
    joined = status.join(failures, "code", "left").select(*status.columns, "error")
    return joined.withColumn("status", final_status)


def codes_to_save(status: DataFrame) -> DataFrame:
    """Return ``code, status`` for the codes that a refresh recomputes and saves."""
    should_save = col("status").isin(BACKFILLED, APPENDED, RECOMPUTED)
    return status.filter(should_save).select("code", "status")


def append_bars(history: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Upsert ``new_bars`` into ``history``, flagged with ``is_new`` and with null K, D and J.

    A new bar replaces the stored row for its date. If the history has a ``written`` column, it may
    contain duplicate dates, and the latest write is kept. The result has one row per code and date
    and is partitioned by code, ready for :func:`recompute`.
    """
    combined = history.withColumn("is_new", lit(False)).unionByName(
        new_bars.withColumn("is_new", lit(True)), allowMissingColumns=True
    )
    order_by = [
        name for name in ("date", "is_new", "written") if name in combined.columns
    ]
    next_date = lead("date").over(Window.partitionBy("code").orderBy(*order_by))
    flagged = combined.withColumn("replaced", next_date.eqNullSafe(col("date")))
    return flagged.filter(~col("replaced")).drop("replaced", "written")


def recompute(history: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """Recompute K, D and J, and set ``changed`` on the rows that need to be saved.

    A row is changed if it is flagged ``is_new`` or its stored KDJ values differ. Later bars never
    affect earlier values, so only the new bars change if the stored history is correct.
    """
    lines = struct(*KDJ_LINES)
    is_changed = lines != col("stored_lines")
    if "is_new" in history.columns:
        is_changed |= col("is_new")
    recomputed = with_kdj(history.withColumn("stored_lines", lines), periods, CODE_KEYS)
    return recomputed.select(*history.columns, is_changed.alias("changed")).drop(
        "is_new"
    )


def bar_changes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the inserts and updates in ``incoming`` as history rows with an ``action`` column.

    K, D and J are set to null because any stored values are stale for these prices.
    """
    values = struct(*BAR_VALUES)
    stored = history.select(*HISTORY_KEY, values.alias("stored"))
    action = when(isnull("stored"), INSERTED).when(values != col("stored"), UPDATED)
    null_double = lit(None).cast("double")
    return (
        incoming.join(stored, list(HISTORY_KEY), "left")
        .withColumns({"action": action, **dict.fromkeys(KDJ_LINES, null_double)})
        .dropna(subset="action")
        .select(*HISTORY.names, "action")
    )


def history_summary(history: DataFrame) -> DataFrame:
    """Return the bar count, date range and latest K, D and J for each code."""
    return history.groupBy("code").agg(
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        *[max_by(line, "date").alias(line) for line in KDJ_LINES],
    )
