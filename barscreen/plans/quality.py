"""Data quality reports for the listings, the feed and the stored history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barscreen.jobs.quarantine import quarantine_feed
from barscreen.operators import feed_quality, listings, store_quality
from barscreen.operators.bars import clean_history, has_bar_key
from barscreen.operators.ingest import listed_bars
from barscreen.plans.common import TODAY, load_universe
from barscreen.schemas import BAR_KEY, BAR_VALUES
from barscreen.session import new_work_folder
from barscreen.sources.tables import Tables


def listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find listing entries that would silently drop a name or map a code to the wrong symbol."""
    return listings.listing_conflicts(Tables(spark, folder).listings)


def bar_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the feed and return the quarantined messages with their rejection reasons."""
    tables = Tables(spark, folder)
    output_folders = new_work_folder(spark, "clean-feed"), new_work_folder(
        spark, "quarantine"
    )
    quarantined = quarantine_feed(tables.feed, tables.trading_days, *output_folders)
    return quarantined.select("feed_id", *BAR_KEY, "reasons")


def bar_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every revision of each bar with its validity interval (SCD Type 2)."""
    return feed_quality.bar_revisions(Tables(spark, folder).feed)


def missing_bar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of consecutive trading days on which a symbol has no bar."""
    tables = Tables(spark, folder)
    bar_keys = tables.feed.filter(has_bar_key()).select(*BAR_KEY).distinct()
    return feed_quality.find_bar_gaps(bar_keys, tables.trading_days)


def store_coverage(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Report each code's stored date range, lag in trading days and listing status."""
    tables = Tables(spark, folder)
    history = clean_history(tables.stored_bars)
    universe = load_universe(spark, folder)
    return store_quality.store_coverage(history, universe, tables.trading_days, today)


def history_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored bars with the provider's current bars and return the differences."""
    tables = Tables(spark, folder)
    universe = load_universe(spark, folder)
    history = clean_history(tables.stored_bars, BAR_VALUES)
    return store_quality.reconcile(
        history, listed_bars(tables.feed, universe), universe
    )
