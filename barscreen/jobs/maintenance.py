"""Jobs that load, repair and correct the history store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barscreen.operators.bars import clean_history, prune_bars
from barscreen.operators.ingest import append_bars, bar_changes, listed_bars, recompute
from barscreen.operators.store_quality import repair_report, restated_codes
from barscreen.schemas import HISTORY_KEY
from barscreen.session import checkpoint
from barscreen.settings import BACKFILL_START, DEFAULT_PERIODS, Periods
from barscreen.sources.csv_cache import bad_lines, parse_cache, read_cache_files
from barscreen.sources.versions import history_store, publish

BAD_LINES_SUBFOLDER = "csv_quarantine"


def import_history(stored_bars: DataFrame, store_folder: str) -> None:
    """Overwrite the store with bars deduplicated by code and date, in date order per code."""
    history_store(stored_bars.sparkSession, store_folder).replace(
        clean_history(stored_bars).repartition("code")
    )


def compact_history(stored_bars: DataFrame, store_folder: str) -> DataFrame:
    """Run :func:`import_history` and return a per-code repair report."""
    import_history(stored_bars, store_folder)
    return repair_report(
        stored_bars, history_store(stored_bars.sparkSession, store_folder).read()
    )


def recompute_store(
    spark: SparkSession, store_folder: str, periods: Periods = DEFAULT_PERIODS
) -> None:
    """Rewrite the whole store with recomputed K, D and J. Required after changing the periods."""
    store = history_store(spark, store_folder)
    store.replace(recompute(store.read(), periods))


def upsert_bars(incoming_bars: DataFrame, store_folder: str) -> DataFrame:
    """Upsert late and corrected bars, and return ``code, date, action`` for each change.

    Only changed rows are written. They have no K, D or J until they are recomputed.
    """
    store = history_store(incoming_bars.sparkSession, store_folder)
    changes = checkpoint(bar_changes(store.read(), incoming_bars))
    store.upsert(changes.repartition("code"))
    return changes.select(*HISTORY_KEY, "action")


def migrate_csv_cache(
    spark: SparkSession,
    cache_folder: str,
    store_folder: str,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Insert the CSV bars missing from the store and return the malformed lines.

    Stored bars take precedence, and only codes with new bars are recomputed. The CSV files are not
    modified. Malformed lines are also published to the store's ``csv_quarantine`` subfolder.
    """
    store = history_store(spark, store_folder)
    files = read_cache_files(spark, cache_folder)
    quarantined_lines = publish(
        bad_lines(files), f"{store_folder}/{BAD_LINES_SUBFOLDER}"
    )
    history = store.read_versions()
    missing_bars = checkpoint(
        parse_cache(files).join(history, list(HISTORY_KEY), "left_anti")
    )
    affected_codes = missing_bars.select("code").distinct()
    merged = append_bars(
        prune_bars(history, affected_codes, "code"), missing_bars
    ).join(affected_codes, "code")
    store.upsert(recompute(merged, periods).filter("changed"))
    return quarantined_lines


def backfill_restated(
    feed: DataFrame,
    universe: DataFrame,
    store_folder: str,
    today: date,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Backfill the listed codes whose stored closes the feed has restated; return those codes.

    A split or dividend changes every earlier forward-adjusted price. The daily run is
    append-only, so without a backfill a series would mix two adjustment bases.
    """
    store = history_store(feed.sparkSession, store_folder)
    restated = restated_codes(store.read(), listed_bars(feed, universe))
    backfill_codes = checkpoint(
        universe.join(restated, "code").select("code", "symbol")
    )
    backfill_feed = feed.filter(col("date").between(BACKFILL_START, today))
    merged = append_bars(
        prune_bars(store.read_versions(), backfill_codes, "code"),
        listed_bars(prune_bars(backfill_feed, backfill_codes), backfill_codes),
    )
    store.upsert(recompute(merged.join(backfill_codes.select("code"), "code"), periods))
    return backfill_codes.select("code")
