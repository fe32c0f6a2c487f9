"""Screen a market's daily bars with the KDJ oscillator."""

import argparse
import pkgutil
import sys
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barscreen.jobs import maintenance, refresh
from barscreen.operators.ingest import listed_bars
from barscreen.operators.listings import ListingError, symbol_universe
from barscreen.operators.signals import last_two_days
from barscreen.plans.catalog import QUERIES
from barscreen.session import build_session, new_work_folder
from barscreen.settings import DEFAULT_BAND, DEFAULT_PERIODS, Band, Periods
from barscreen.sources.csv_cache import (
    audit_cache,
    load_cache,
    read_cache_files,
    save_cache,
)
from barscreen.sources.files import HadoopFolder
from barscreen.sources.provider import FeedSource, ProviderSource, QuoteClient
from barscreen.sources.tables import Tables
from barscreen.sources.versions import KeyedTable, history_store, publish
from barscreen.streaming.board import SignalBoard
from barscreen.streaming.feed import read_feed
from barscreen.streaming.history import LiveHistory
from barscreen.streaming.job import StreamJob
from barscreen.streaming.monitoring import FeedHealthMonitor, SilentSymbolMonitor
from barscreen.streaming.signals import LiveBreadth, SignalLog
from barscreen.streaming.watch_alerts import WatchAlerts


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        _validate_settings(options)
    except ValueError as error:
        parser.error(str(error))
    spark = build_session(options.master, dict(options.conf))
    try:
        options.run(spark, options)
    except (ListingError, FileNotFoundError) as error:
        print(f"barscreen: {error}; nothing was written", file=sys.stderr)
        return 1
    return 0


def _run_screen(spark: SparkSession, options: Namespace) -> None:
    """Run the daily screen: refresh the store and report codes with a current BUY or SELL."""
    market = _build_market(spark, options)
    alerts = refresh.screen_market(
        market,
        options.store,
        options.report,
        options.as_of,
        options.periods,
        options.band,
    )
    _print_status_summary(refresh.read_last_status(spark, options.store))
    _preview(alerts.select("line"), options)


def _run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Bring every listed code in the store up to date; a missing store is backfilled."""
    refresh.refresh_store(
        _build_market(spark, options),
        options.store,
        options.as_of,
        options.periods,
        options.instalments,
    )
    _print_status_summary(refresh.read_last_status(spark, options.store))


def _run_update_symbol(spark: SparkSession, options: Namespace) -> None:
    """Bring one code in the store up to date."""
    market = _build_market(spark, options, options.code)
    status = refresh.update_symbol(
        market,
        options.store,
        options.code,
        options.as_of,
        options.periods,
        options.backfill,
    )
    _preview(status, options)


def _run_screen_csv(spark: SparkSession, options: Namespace) -> None:
    """Run the daily screen on a folder of CSV files instead of a store."""
    market = _build_market(spark, options)
    alerts = refresh.screen_cache(
        market,
        options.cache,
        options.report,
        options.as_of,
        options.periods,
        options.band,
    )
    _print_status_summary(refresh.read_last_status(spark, options.report))
    _preview(alerts.select("line"), options)


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Report alerts from the stored KDJ values without fetching new bars."""
    history = _require_store(spark, options).read(prune=last_two_days)
    _preview(
        refresh.report_alerts(history, options.report, options.band).select("line"),
        options,
    )


def _run_show(spark: SparkSession, options: Namespace) -> None:
    """Print the latest stored bars for one code."""
    history = _require_store(spark, options).lookup(options.code)
    _preview(history.orderBy(history.date.desc()), options)


def _run_import_saved(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the store with the stored_bars table and show the repair report."""
    stored_bars = Tables(spark, options.tables).stored_bars
    _preview(maintenance.compact_history(stored_bars, options.store), options)


def _run_audit_csv(spark: SparkSession, options: Namespace) -> None:
    """List the CSV files with lines that would be dropped on load."""
    audit = audit_cache(read_cache_files(spark, _require_cache(spark, options)))
    _preview(audit.filter(audit.status == "damaged"), options)


def _run_import_csv(spark: SparkSession, options: Namespace) -> None:
    """Merge a folder of CSV files into the store."""
    history = load_cache(spark, _require_cache(spark, options))
    history_store(spark, options.store).upsert(history.repartition("code"))


def _run_migrate_csv(spark: SparkSession, options: Namespace) -> None:
    """Insert the CSV bars missing from the store and show the quarantined lines."""
    cache_folder = _require_cache(spark, options)
    _preview(
        maintenance.migrate_csv_cache(
            spark, cache_folder, options.store, options.periods
        ),
        options,
    )


def _run_export_csv(spark: SparkSession, options: Namespace) -> None:
    """Write the store as one CSV file per code."""
    save_cache(_require_store(spark, options).read(), options.cache)


def _run_merge_feed(spark: SparkSession, options: Namespace) -> None:
    """Merge the feed's late and corrected bars into the store; run recompute afterwards."""
    _require_store(spark, options)
    tables = Tables(spark, options.tables)
    incoming_bars = listed_bars(tables.feed, symbol_universe(tables.listings))
    changes = maintenance.upsert_bars(incoming_bars, options.store)
    _preview(changes.groupBy("action").count(), options)


def _run_backfill_restated(spark: SparkSession, options: Namespace) -> None:
    """Reload the codes whose stored closes the provider has since restated."""
    _require_store(spark, options)
    tables = Tables(spark, options.tables)
    today = options.as_of.date()
    codes = maintenance.backfill_restated(
        tables.feed,
        symbol_universe(tables.listings),
        options.store,
        today,
        options.periods,
    )
    _preview(codes, options)


def _run_recompute(spark: SparkSession, options: Namespace) -> None:
    """Recompute K, D and J for the whole store."""
    _require_store(spark, options)
    maintenance.recompute_store(spark, options.store, options.periods)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the store into one version and list the superseded folders."""
    store = _require_store(spark, options)
    store.compact()
    print(*store.versions.superseded(), sep="\n")


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the named queries over the input tables."""
    result = QUERIES[options.name](spark, options.tables)
    _preview(publish(result, options.output) if options.output else result, options)


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over an inbox of feed files."""
    _execute_streaming_job(_STREAM_JOBS[options.job](spark, options), options)


def _run_notify(spark: SparkSession, options: Namespace) -> None:
    """Stream notifications for the watch rules into an outbox."""
    tables = Tables(spark, options.tables)
    universe = symbol_universe(tables.listings)
    _execute_streaming_job(
        WatchAlerts(spark, options.folder, tables.watch_rules, universe), options
    )


def _execute_streaming_job(job: StreamJob, options: Namespace) -> None:
    feed = read_feed(job.spark, options.inbox, options.batch_bytes)
    job.start(feed, options.every).awaitTermination()
    _preview(job.result(), options)


def _build_market(
    spark: SparkSession, options: Namespace, code: str | None = None
) -> refresh.Market:
    tables = Tables(spark, options.tables)
    if options.client:
        source = ProviderSource(
            options.client, new_work_folder(spark, "landing"), options.connections
        )
    else:
        source = (
            FeedSource(tables.feed)
            if code is None
            else FeedSource(tables.feed).for_code(code)
        )
    return refresh.Market(tables.listings, source)


def _require_store(spark: SparkSession, options: Namespace) -> KeyedTable:
    """Return the store, raising if it is missing so a mistyped path is not read as empty."""
    store = history_store(spark, options.store)
    if not store.versions.live():
        raise FileNotFoundError(f"there is no store in {options.store}")
    return store


def _require_cache(spark: SparkSession, options: Namespace) -> str:
    if not HadoopFolder(spark, options.cache).exists():
        raise FileNotFoundError(f"there is no folder {options.cache}")
    return options.cache


def _preview(df: DataFrame, options: Namespace) -> None:
    df.show(options.rows, truncate=False)


def _print_status_summary(status: DataFrame) -> None:
    status.groupBy("status").count().show()


def _parse_exchange_time(text: str) -> datetime:
    try:
        timestamp = datetime.fromisoformat(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error
    if timestamp.tzinfo is not None:
        raise argparse.ArgumentTypeError("give exchange-local time, without a zone")
    return timestamp


def _parse_count(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"expected a whole number above 0, got {text!r}"
        )
    return int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _resolve_client(text: str) -> QuoteClient:
    try:
        return pkgutil.resolve_name(text)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(error) from error


def _validate_settings(options: Namespace) -> None:
    if "n" in options:
        options.periods = Periods(options.n, options.m)
    if "oversold" in options:
        options.band = Band(options.oversold, options.overbought)


_STREAM_JOBS = {
    "signals": lambda spark, options: SignalLog(
        spark, options.folder, options.periods, options.band
    ),
    "breadth": lambda spark, options: LiveBreadth(
        spark, options.folder, options.periods, options.band
    ),
    "board": lambda spark, options: SignalBoard(
        spark, options.folder, options.periods, options.band
    ),
    "history": lambda spark, options: LiveHistory(
        spark, options.folder, options.periods
    ),
    "feed-health": lambda spark, options: FeedHealthMonitor(spark, options.folder),
    "silences": lambda spark, options: SilentSymbolMonitor(spark, options.folder),
}

_ARGUMENTS = {
    "name": dict(choices=QUERIES, metavar="NAME", help="one of: %(choices)s"),
    "job": dict(choices=_STREAM_JOBS),
    "--tables": dict(required=True, help="folder of the input tables"),
    "--store": dict(required=True, help="folder of the history store"),
    "--cache": dict(required=True, help="folder with one CSV file per code"),
    "--report": dict(required=True, help="folder for the report's text files"),
    "--inbox": dict(
        required=True, help="folder in which the feed's Parquet files land"
    ),
    "--folder": dict(required=True, help="folder for the job's tables and progress"),
    "--output": dict(help="folder to write the whole result to"),
    "--code": dict(required=True, help="security code, with its leading zeros"),
    "--as-of": dict(
        required=True, type=_parse_exchange_time, help="such as 2025-06-30T16:00"
    ),
    "--every": dict(help="keep running at this interval, such as '1 minute'"),
    "--batch-bytes": dict(
        type=_parse_count, help="take a backlog in batches of about this size"
    ),
    "--client": dict(
        type=_resolve_client, help="module:function to ask instead of the feed"
    ),
    "--connections": dict(
        type=_parse_count, default=ProviderSource.connections, help="calls at a time"
    ),
    "--instalments": dict(
        type=_parse_count, default=1, help="steps to save in; a failure loses one"
    ),
    "--backfill": dict(action="store_true", help="fetch the stored dates again too"),
    "-n": dict(type=int, default=DEFAULT_PERIODS.n, help="bars in the price range"),
    "-m": dict(type=int, default=DEFAULT_PERIODS.m, help="smoothing period of K and D"),
    "--oversold": dict(
        type=float, default=DEFAULT_BAND.oversold, help="J below this can be BUY"
    ),
    "--overbought": dict(
        type=float, default=DEFAULT_BAND.overbought, help="and above this SELL"
    ),
    "--rows": dict(type=_parse_count, default=20, help="rows of the result to print"),
    "--conf": dict(
        type=_parse_setting,
        action="append",
        default=[],
        help="Spark setting, NAME=VALUE",
    ),
    "--master": dict(help="Spark master, unless spark-submit gives one"),
}
_FETCH_ARGS = ("--tables", "--as-of", "--client", "--connections", "-n", "-m")
_BAND_ARGS = ("--oversold", "--overbought")
_STREAM_ARGS = ("--inbox", "--folder", "--every", "--batch-bytes")

_COMMANDS = {
    "screen": (_run_screen, "--store", "--report", *_FETCH_ARGS, *_BAND_ARGS),
    "screen-csv": (_run_screen_csv, "--cache", "--report", *_FETCH_ARGS, *_BAND_ARGS),
    "refresh": (_run_refresh, "--store", *_FETCH_ARGS, "--instalments"),
    "extend": (_run_refresh, "--store", *_FETCH_ARGS, "--instalments"),
    "update-symbol": (
        _run_update_symbol,
        "--store",
        "--code",
        *_FETCH_ARGS,
        "--backfill",
    ),
    "report": (_run_report, "--store", "--report", *_BAND_ARGS),
    "show": (_run_show, "--store", "--code"),
    "import-saved": (_run_import_saved, "--tables", "--store"),
    "audit-csv": (_run_audit_csv, "--cache"),
    "import-csv": (_run_import_csv, "--cache", "--store"),
    "migrate-csv": (_run_migrate_csv, "--cache", "--store", "-n", "-m"),
    "export-csv": (_run_export_csv, "--store", "--cache"),
    "merge-feed": (_run_merge_feed, "--tables", "--store"),
    "backfill-restated": (
        _run_backfill_restated,
        "--tables",
        "--store",
        "--as-of",
        "-n",
        "-m",
    ),
    "recompute": (_run_recompute, "--store", "-n", "-m"),
    "compact": (_run_compact, "--store"),
    "query": (_run_query, "name", "--tables", "--output"),
    "stream": (_run_stream, "job", *_STREAM_ARGS, "-n", "-m", *_BAND_ARGS),
    "notify": (_run_notify, "--tables", *_STREAM_ARGS),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barscreen", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--rows", "--master", "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser
