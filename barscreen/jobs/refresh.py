"""Daily refresh: fetch missing bars for each listed code, update and save KDJ, and screen it.

``as_of`` is the exchange-local run time; the system clock is never read. Every job is safe to
rerun after a failure, because it plans its work from the persisted data.
"""

from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from barscreen.operators.bars import prune_bars
from barscreen.operators.ingest import (
    RECOMPUTED,
    append_bars,
    codes_to_save,
    fetch_plan,
    recompute,
    refresh_status,
    with_failures,
)
from barscreen.operators.kdj_state import Extension, extend_kdj, with_periods
from barscreen.operators.listings import (
    require_both_exchanges,
    resolve_symbol,
    symbol_universe,
)
from barscreen.operators.series import pack_series
from barscreen.operators.signals import last_two_days, screen_history
from barscreen.schemas import BAR_VALUES, KDJ_LINES
from barscreen.session import checkpoint
from barscreen.settings import DEFAULT_BAND, DEFAULT_PERIODS, Band, Periods
from barscreen.sources.csv_cache import load_cache, save_cache
from barscreen.sources.ledger import Ledger
from barscreen.sources.provider import BarSource
from barscreen.sources.versions import (
    VersionLog,
    history_store,
    publish,
    publish_lines,
    read_published,
)

_STATUS_SUBFOLDER = "refresh_status"
_JOURNAL_SUBFOLDER = "refresh_journal"
_OUTCOME = ("new_bars", "status", "error")


class Market(NamedTuple):
    """Inputs to a run: the union of both exchanges' listings, and a bar source."""

    listings: DataFrame
    source: BarSource


def screen_market(
    market: Market,
    store_folder: str,
    report_folder: str,
    as_of: datetime,
    periods: Periods = DEFAULT_PERIODS,
    band: Band = DEFAULT_BAND,
) -> DataFrame:
    """Refresh the store, then report latest-bar alerts for all stored codes, listed or not."""
    refresh_store(market, store_folder, as_of, periods)
    history = history_store(market.listings.sparkSession, store_folder).read(
        prune=last_two_days
    )
    return report_alerts(history, report_folder, band)


def screen_cache(
    market: Market,
    cache_folder: str,
    report_folder: str,
    as_of: datetime,
    periods: Periods = DEFAULT_PERIODS,
    band: Band = DEFAULT_BAND,
) -> DataFrame:
    """Screen a CSV folder like :func:`screen_market`, writing the status to the report folder."""
    status = refresh_cache(market, cache_folder, as_of, periods)
    _publish_status(status, market, report_folder)
    history = load_cache(market.listings.sparkSession, cache_folder, last_days=2)
    return report_alerts(history, report_folder, band)


def report_alerts(
    history: DataFrame, report_folder: str, band: Band = DEFAULT_BAND
) -> DataFrame:
    """Write one report line per code whose latest stored J triggers an alert; return the alerts."""
    alerts = checkpoint(screen_history(history, band))
    publish_lines(alerts.sortWithinPartitions("code"), report_folder)
    return alerts


def refresh_store(
    market: Market,
    store_folder: str,
    as_of: datetime,
    periods: Periods = DEFAULT_PERIODS,
    instalments: int = 1,
) -> None:
    """Refresh every listed code, creating the store if it does not exist.

    A code whose saved state is valid for ``periods`` is updated incrementally, without reading its
    stored bars. Any other code with new bars gets a one-time full recompute.

    An empty listing fails the run before anything is written. Each listed code's status is
    written to the store folder at the end; see :func:`read_last_status`.
    """
    for _ in refresh_in_batches(market, store_folder, as_of, periods, instalments):
        pass


def refresh_in_batches(
    market: Market,
    store_folder: str,
    as_of: datetime,
    periods: Periods = DEFAULT_PERIODS,
    instalments: int = 1,
) -> Iterator[int]:
    """Refresh like :func:`refresh_store` in ``instalments`` batches of codes, yielding after each.

    Each batch is committed atomically, so an interrupted run leaves no code partially updated.
    A rerun has nothing to fetch for committed codes and, given the same ``as_of``, reports the
    status that the interrupted run would have reported for them.

    KDJ is computed per batch, so an interruption loses at most one batch of computation. The
    trade-off is one store scan for each batch that has codes to recompute.
    """
    if instalments < 1:
        raise ValueError(f"instalments must be at least 1, got {instalments}")
    require_both_exchanges(market.listings)
    store = history_store(market.listings.sparkSession, store_folder)
    ledger = Ledger(store)
    ledger_entries = ledger.read()
    watermarks = ledger_entries.select("code", col("last_date").alias("date"))
    new_bars, status = _fetch_missing_bars(
        symbol_universe(market.listings), watermarks, market.source, as_of
    )
    journal = _write_journal(status, watermarks, f"{store_folder}/{_JOURNAL_SUBFOLDER}")
    inputs = (store.read_versions(), ledger_entries, new_bars, journal)
    for batch_idx in range(instalments):
        in_batch = pmod(xxhash64("code"), lit(instalments)) == batch_idx
        kdj_bars, updated_states = _compute_incremental_update(
            *[df.filter(in_batch) for df in inputs], periods
        )
        store.upsert(kdj_bars)
        ledger.record(updated_states)
        yield batch_idx + 1
    _publish_status(journal.select("as_of", "code", "account.*"), market, store_folder)


def read_last_status(spark: SparkSession, folder: str) -> DataFrame:
    """Read each listed code's name and status for a store or report folder's last completed run."""
    return read_published(spark, f"{folder}/{_STATUS_SUBFOLDER}")


def update_symbol(
    market: Market,
    store_folder: str,
    code: str,
    as_of: datetime,
    periods: Periods = DEFAULT_PERIODS,
    backfill: bool = False,
) -> DataFrame:
    """Refresh one code and return its status. Only that code's rows are written.

    With ``backfill``, stored dates are also refetched, which is required after a stock split.
    """
    store = history_store(market.listings.sparkSession, store_folder)
    history = store.read_versions(code)
    existing_bars = history.limit(0) if backfill else history
    universe = resolve_symbol(market.listings, code)
    new_bars, status = _fetch_missing_bars(
        universe, existing_bars, market.source, as_of
    )
    status = checkpoint(status)
    store.upsert(
        _recompute_full_series(history, new_bars, status, periods).filter("changed")
    )
    return status


def refresh_cache(
    market: Market,
    cache_folder: str,
    as_of: datetime,
    periods: Periods = DEFAULT_PERIODS,
) -> DataFrame:
    """Refresh a CSV folder like :func:`refresh_store` and return each listed code's status.

    Only the files of updated codes are written. All other files remain byte-identical.
    """
    require_both_exchanges(market.listings)
    # Checkpoint so that a retried task cannot read a file this run has already overwritten.
    history = checkpoint(load_cache(market.listings.sparkSession, cache_folder))
    new_bars, status = _fetch_missing_bars(
        symbol_universe(market.listings), history, market.source, as_of
    )
    status = checkpoint(status)
    save_cache(_recompute_full_series(history, new_bars, status, periods), cache_folder)
    return status


def _fetch_missing_bars(
    universe: DataFrame, history: DataFrame, source: BarSource, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Fetch the bars missing from ``history`` once, and return them with each code's status."""
    plan = checkpoint(fetch_plan(universe, history, as_of))
    fetch_result = source.fetch(plan, as_of)
    new_bars = checkpoint(fetch_result.bars)
    return new_bars, with_failures(
        refresh_status(plan, new_bars, as_of), fetch_result.failures
    )


def _write_journal(status: DataFrame, watermarks: DataFrame, folder: str) -> DataFrame:
    """Publish the write-ahead journal, with each code's final outcome to report in ``account``.

    The outcome is the code's current status, unless a previous attempt of the same run already
    committed its bars, in which case that attempt's outcome is kept.
    """
    spark = status.sparkSession
    outcome = struct(col("date").alias("mark"), *_OUTCOME)
    journal = status.join(watermarks, "code", "left")
    if VersionLog(spark, folder).newest():
        previous_journal = read_published(spark, folder).select(
            "as_of", "code", "account"
        )
        journal = journal.join(previous_journal, ["as_of", "code"], "left")
        is_committed = isnotnull("account") & ~col("account.mark").eqNullSafe(
            col("date")
        )
        outcome = when(is_committed & (col("new_bars") == 0), col("account")).otherwise(
            outcome
        )
    return publish(journal.select(*status.columns, outcome.alias("account")), folder)


def _publish_status(status: DataFrame, market: Market, folder: str) -> None:
    status_with_names = status.join(symbol_universe(market.listings), "code")
    publish(
        status_with_names.select("as_of", "code", "name", *_OUTCOME),
        f"{folder}/{_STATUS_SUBFOLDER}",
    )


def _compute_incremental_update(
    history: DataFrame,
    ledger_entries: DataFrame,
    new_bars: DataFrame,
    status: DataFrame,
    periods: Periods,
) -> Extension:
    """Compute the rows to upsert and the new states for codes whose status requires a write."""
    pending_codes = codes_to_save(status)
    periods_match = (col("n") == periods.n) & (col("m") == periods.m)
    can_resume = coalesce(periods_match, lit(False)) & (col("status") != RECOMPUTED)
    pending_entries = ledger_entries.join(pending_codes, "code")
    bars = append_bars(
        prune_bars(history, pending_entries.filter(~can_resume), "code"), new_bars
    )
    bars = bars.join(pending_codes, "code").withColumn(
        "stored_lines", struct(*KDJ_LINES)
    )
    series = pack_series(
        bars, ["code", "status"], [*BAR_VALUES, "is_new", "stored_lines"]
    )
    resumable_states = pending_entries.filter(can_resume).drop("status")
    kdj_bars, updated_states = extend_kdj(
        resumable_states, with_periods(series, periods), "code"
    )
    is_changed = col("is_new") | (struct(*KDJ_LINES) != col("stored_lines"))
    return Extension(
        kdj_bars.filter(is_changed | (col("status") == RECOMPUTED)), updated_states
    )


def _recompute_full_series(
    history: DataFrame, new_bars: DataFrame, status: DataFrame, periods: Periods
) -> DataFrame:
    """Recompute KDJ over the full history of the codes whose status requires a write.

    Other codes are pruned at the scan. The append, the join and the indicator share one shuffle.
    """
    pending_codes = codes_to_save(status).select("code")
    bars = append_bars(prune_bars(history, pending_codes, "code"), new_bars)
    return recompute(bars.join(pending_codes, "code"), periods)
