"""Streaming jobs, run by replaying the archived feed with a restart after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession

from barscreen.plans.common import load_universe
from barscreen.session import new_work_folder
from barscreen.sources.tables import Tables
from barscreen.streaming.board import SignalBoard
from barscreen.streaming.feed import replay
from barscreen.streaming.history import LiveHistory
from barscreen.streaming.monitoring import FeedHealthMonitor, SilentSymbolMonitor
from barscreen.streaming.signals import LiveBreadth, SignalLog
from barscreen.streaming.watch_alerts import WatchAlerts


def stream_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Return an append-only log of each closing bar's KDJ and signal, computed on arrival."""
    return replay(
        Tables(spark, folder).feed,
        SignalLog(spark, new_work_folder(spark, "signal-log")),
    )


def stream_market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Return market-wide daily alert counts, updated as bars arrive."""
    return replay(
        Tables(spark, folder).feed,
        LiveBreadth(spark, new_work_folder(spark, "breadth")),
    )


def stream_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bar history with KDJ, upserting late bars and corrections as they arrive."""
    return replay(
        Tables(spark, folder).feed,
        LiveHistory(spark, new_work_folder(spark, "history")),
    )


def stream_signal_board(spark: SparkSession, folder: str) -> DataFrame:
    """Return each symbol's current signal, refreshed on every intraday update."""
    return replay(
        Tables(spark, folder).feed, SignalBoard(spark, new_work_folder(spark, "board"))
    )


def stream_watch_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the notification outbox: one row per watch rule and incoming bar that triggered it."""
    tables = Tables(spark, folder)
    universe = load_universe(spark, folder)
    job = WatchAlerts(
        spark, new_work_folder(spark, "watch-alerts"), tables.watch_rules, universe
    )
    return replay(tables.feed, job)


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly feed metrics for volume and duplicate, intraday, late or null-key messages."""
    return replay(
        Tables(spark, folder).feed,
        FeedHealthMonitor(spark, new_work_folder(spark, "feed-health")),
    )


def stream_silent_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for symbols with no feed messages for more than ten days."""
    return replay(
        Tables(spark, folder).feed,
        SilentSymbolMonitor(spark, new_work_folder(spark, "silences")),
    )
