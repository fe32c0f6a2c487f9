"""Daily refresh and maintenance jobs, each run against its own isolated store."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from barscreen.jobs import maintenance, refresh
from barscreen.operators.bars import clean_history
from barscreen.operators.ingest import KEPT, history_summary, listed_bars
from barscreen.operators.listings import normalize_listing
from barscreen.plans.common import (
    AS_OF,
    FEATURED_CODE,
    TODAY,
    load_validated_market,
    create_seeded_store,
    load_universe,
)
from barscreen.schemas import HISTORY_KEY, KDJ_LINES
from barscreen.session import new_work_folder
from barscreen.settings import SHANGHAI
from barscreen.sources.provider import FeedSource
from barscreen.sources.tables import Tables
from barscreen.sources.versions import history_store

DURING_TRADING = AS_OF.replace(hour=14)
A_MONTH_AGO = AS_OF - timedelta(days=31)


def market_screen(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the daily pipeline: refresh the store and report codes with a current BUY or SELL."""
    market = load_validated_market(spark, folder)
    store_folder = create_seeded_store(spark, folder)
    report_folder = new_work_folder(spark, "report")
    return refresh.screen_market(market, store_folder, report_folder, as_of)


def alert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the alert report from stored J values, without fetching or recomputing."""
    history = clean_history(Tables(spark, folder).stored_bars, ["j"])
    return refresh.report_alerts(history, new_work_folder(spark, "report"))


def refresh_backfill(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill an empty store with each listed code's full history and KDJ, and return it."""
    market = load_validated_market(spark, folder)
    store_folder = new_work_folder(spark, "store")
    refresh.refresh_store(market, store_folder, as_of)
    return history_store(spark, store_folder).read()


def refresh_incremental(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append new bars, recompute KDJ for the affected codes and return the store."""
    market = load_validated_market(spark, folder)
    store_folder = create_seeded_store(spark, folder)
    refresh.refresh_store(market, store_folder, as_of)
    return history_store(spark, store_folder).read()


def refresh_before_close(spark: SparkSession, folder: str) -> DataFrame:
    """Load partial intraday bars, recompute KDJ for all listed codes and return the store."""
    return refresh_incremental(spark, folder, DURING_TRADING)


def refresh_from_stored_lines(
    spark: SparkSession,
    folder: str,
    first_run: datetime = A_MONTH_AGO,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Backfill a store, refresh it incrementally from its stored K and D, and return it."""
    market = load_validated_market(spark, folder)
    store_folder = new_work_folder(spark, "store")
    refresh.refresh_store(market, store_folder, first_run)
    refresh.refresh_store(market, store_folder, as_of)
    return history_store(spark, store_folder).read()


def refresh_resume(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Interrupt a daily refresh halfway, restart it and summarize the resulting store."""
    market = load_validated_market(spark, folder)
    store_folder = create_seeded_store(spark, folder)
    first_run = refresh.refresh_in_batches(market, store_folder, as_of, instalments=2)
    next(first_run)
    first_run.close()
    refresh.refresh_store(market, store_folder, as_of)
    return history_summary(history_store(spark, store_folder).read(values=KDJ_LINES))


def update_symbol(
    spark: SparkSession, folder: str, code: str = FEATURED_CODE, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh a single code and return its stored rows."""
    tables = Tables(spark, folder)
    store_folder = create_seeded_store(spark, folder)
    market = refresh.Market(
        normalize_listing(tables.sh_listing, SHANGHAI),
        FeedSource(tables.feed).for_code(code),
    )
    refresh.update_symbol(market, store_folder, code, as_of)
    return history_store(spark, store_folder).lookup(code)


def upsert_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the full feed into the store and return each row with its merge action."""
    store_folder = create_seeded_store(spark, folder)
    incoming = listed_bars(Tables(spark, folder).feed, load_universe(spark, folder))
    changes = maintenance.upsert_bars(incoming, store_folder)
    merged = history_store(spark, store_folder).read()
    return merged.join(changes, list(HISTORY_KEY), "left").fillna({"action": KEPT})


def restated_backfill(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Backfill the codes whose prices were restated and return their stored rows."""
    store_folder = create_seeded_store(spark, folder)
    feed = Tables(spark, folder).feed
    universe = load_universe(spark, folder)
    restated_codes = maintenance.backfill_restated(feed, universe, store_folder, today)
    return (
        history_store(spark, store_folder)
        .read()
        .join(restated_codes, "code", "left_semi")
    )


def history_recompute(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute K, D and J to replace all stale or missing values, and return the store."""
    store_folder = create_seeded_store(spark, folder)
    maintenance.recompute_store(spark, store_folder)
    return history_store(spark, store_folder).read()


def history_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stored rows into a clean store and return repair counts per code."""
    stored_bars = Tables(spark, folder).stored_bars
    return maintenance.compact_history(stored_bars, new_work_folder(spark, "store"))
