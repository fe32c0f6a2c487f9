"""Queries over the CSV cache, which stores the history as one file per code."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barscreen.jobs.maintenance import migrate_csv_cache
from barscreen.jobs.refresh import refresh_cache, screen_cache
from barscreen.operators.bars import clean_history
from barscreen.plans.common import AS_OF, load_validated_market, create_seeded_store
from barscreen.session import new_work_folder
from barscreen.sources.csv_cache import audit_cache, load_cache, save_cache
from barscreen.sources.files import write_files
from barscreen.sources.tables import Tables
from barscreen.sources.versions import history_store


def csv_cache_load(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack the archived CSV cache to files and load them as typed history."""
    return load_cache(spark, _unpack_cache(spark, folder))


def csv_cache_save(spark: SparkSession, folder: str) -> DataFrame:
    """Write the saved history to CSV files and read it back."""
    cache_folder = new_work_folder(spark, "cache")
    save_cache(clean_history(Tables(spark, folder).stored_bars), cache_folder)
    return load_cache(spark, cache_folder)


def csv_cache_refresh(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh a copy of the archived CSV cache with new bars and return its contents."""
    market = load_validated_market(spark, folder)
    cache_folder = _unpack_cache(spark, folder)
    refresh_cache(market, cache_folder, as_of)
    return load_cache(spark, cache_folder)


def csv_cache_screen(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the full daily job on the CSV cache and return the codes now signalling BUY or SELL."""
    market = load_validated_market(spark, folder)
    cache_folder = _unpack_cache(spark, folder)
    return screen_cache(market, cache_folder, new_work_folder(spark, "report"), as_of)


def csv_cache_migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Migrate missing bars from the archived CSV cache into the store and return its contents."""
    store_folder = create_seeded_store(spark, folder)
    migrate_csv_cache(spark, _unpack_cache(spark, folder), store_folder)
    return history_store(spark, store_folder).read()


def csv_cache_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the status of every file in the archived CSV cache."""
    return audit_cache(Tables(spark, folder).cache_files)


def _unpack_cache(spark: SparkSession, folder: str) -> str:
    cache_folder = new_work_folder(spark, "cache")
    write_files(Tables(spark, folder).cache_files, cache_folder)
    return cache_folder
