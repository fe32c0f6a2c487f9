"""Default parameters and input loaders shared by the queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barscreen.jobs.maintenance import import_history
from barscreen.jobs.refresh import Market
from barscreen.operators.bars import daily_bars
from barscreen.operators.listings import require_both_exchanges, symbol_universe
from barscreen.operators.signals import signal_history
from barscreen.schemas import KDJ_INPUTS
from barscreen.session import new_work_folder
from barscreen.settings import Band, Periods
from barscreen.sources.provider import FeedSource
from barscreen.sources.tables import Tables

AS_OF = datetime(2025, 6, 30, 16)
TODAY = AS_OF.date()
FEATURED_CODE = "607999"
PERIOD_GRID = (Periods(5, 3), Periods(9, 3), Periods(14, 5), Periods(21, 5))
BANDS = (Band(10, 90), Band(20, 80), Band(30, 70))


def load_daily_bars(
    spark: SparkSession, folder: str, columns: Sequence[str] = KDJ_INPUTS
) -> DataFrame:
    """Load the current daily bars from the feed, by default with only the KDJ input prices."""
    return daily_bars(Tables(spark, folder).feed, columns)


def load_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily bars and compute their KDJ and signals with the default settings."""
    return signal_history(load_daily_bars(spark, folder))


def load_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Load the listed codes with their symbols."""
    return symbol_universe(Tables(spark, folder).listings)


def load_validated_market(spark: SparkSession, folder: str) -> Market:
    """Build a market from the listings and bar feed, failing fast if either listing is empty."""
    tables = Tables(spark, folder)
    market = Market(tables.listings, FeedSource(tables.feed))
    require_both_exchanges(market.listings)
    return market


def create_seeded_store(spark: SparkSession, folder: str) -> str:
    """Create a store seeded with the saved history and return its path."""
    store_folder = new_work_folder(spark, "store")
    import_history(Tables(spark, folder).stored_bars, store_folder)
    return store_folder
