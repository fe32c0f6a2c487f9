"""Queries for exchange listings, daily bars and incremental ingestion."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barscreen.functions.clock import timestamp_ntz_literal
from barscreen.operators import bars, ingest, listings
from barscreen.plans.common import AS_OF, FEATURED_CODE, TODAY, load_universe
from barscreen.schemas import HISTORY
from barscreen.session import checkpoint, new_work_folder
from barscreen.settings import MARKET_CLOSE
from barscreen.sources.provider import RecordedSource
from barscreen.sources.tables import Tables

AT_AND_AFTER_CLOSE = (datetime.combine(TODAY, MARKET_CLOSE), AS_OF)


def exchange_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Combine both exchanges' listings into one table of names keyed by exchange and code."""
    return listings.exchange_listings(Tables(spark, folder).listings)


def symbol_universe(spark: SparkSession, folder: str) -> DataFrame:
    """Return tracked codes with name, exchange and provider symbol. Raise if a listing is empty."""
    all_listings = Tables(spark, folder).listings
    listings.require_both_exchanges(all_listings)
    return listings.symbol_universe(all_listings).drop("industry")


def daily_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each symbol's daily bars."""
    return bars.daily_bars(Tables(spark, folder).feed)


def market_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return all stored bars and their KDJ values, deduplicated by code and date."""
    return bars.clean_history(Tables(spark, folder).stored_bars)


def symbol_history(
    spark: SparkSession, folder: str, code: str = FEATURED_CODE
) -> DataFrame:
    """Return the stored history for ``code``."""
    return bars.get_code_history(market_history(spark, folder), code)


def high_water_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored date for each code, including unlisted codes."""
    return ingest.high_water_marks(Tables(spark, folder).stored_bars)


def fetch_plan(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Build the quote provider request for each listed code."""
    return ingest.to_provider_requests(_build_fetch_plan(spark, folder, as_of))


def ingest_bars(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the new feed bars to ingest for each listed code."""
    plan = checkpoint(_build_fetch_plan(spark, folder, as_of))
    return ingest.ingest_bars(Tables(spark, folder).feed, plan, as_of)


def provider_replay(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the fetch plan against recorded provider responses and return the landed bars."""
    source = RecordedSource(
        Tables(spark, folder).provider_answers, new_work_folder(spark, "landing")
    )
    return source.fetch(checkpoint(_build_fetch_plan(spark, folder, as_of))).bars


def append_bars(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """Return the stored history with new bars appended and flagged, without recomputing KDJ."""
    appended = ingest.append_bars(
        market_history(spark, folder), ingest_bars(spark, folder, as_of)
    )
    return appended.select(*HISTORY.names, "is_new")


def refresh_status(
    spark: SparkSession, folder: str, moments: Sequence[datetime] = AT_AND_AFTER_CLOSE
) -> DataFrame:
    """Return the status each listed code would get from a refresh at each of ``moments``."""
    plan = checkpoint(_build_fetch_plan(spark, folder, max(moments)))
    arrivals = checkpoint(ingest.planned_arrivals(Tables(spark, folder).feed, plan))
    statuses = []
    for as_of in moments:
        is_available = (col("received_at") <= timestamp_ntz_literal(as_of)) & (
            col("date") <= as_of.date()
        )
        statuses.append(
            ingest.refresh_status(plan, arrivals.filter(is_available), as_of)
        )
    return reduce(DataFrame.unionByName, statuses)


def _build_fetch_plan(spark: SparkSession, folder: str, as_of: datetime) -> DataFrame:
    return ingest.fetch_plan(
        load_universe(spark, folder), Tables(spark, folder).stored_bars, as_of
    )
