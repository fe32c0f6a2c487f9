"""Queries over user-defined watch rules."""

from pyspark.sql import DataFrame, SparkSession

from barscreen.operators import watchlists
from barscreen.plans.common import load_daily_bars, load_universe
from barscreen.session import new_work_folder
from barscreen.sources.tables import Tables
from barscreen.sources.versions import publish


def watchlist_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each rule on its code's latest bar, using the rule's periods and thresholds."""
    rules = Tables(spark, folder).watch_rules
    return watchlists.watchlist_signals(
        rules, load_universe(spark, folder), load_daily_bars(spark, folder)
    )


def watcher_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one digest per watcher, listing the codes that currently trigger their rules."""
    digests = watchlists.watcher_digests(watchlist_signals(spark, folder))
    return publish(digests, new_work_folder(spark, "digests"))


def watch_rule_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count each rule's alerts since its creation, to identify noisy and inactive rules."""
    rules = Tables(spark, folder).watch_rules
    return watchlists.rule_activity(
        rules, load_universe(spark, folder), load_daily_bars(spark, folder)
    )
