"""Tests for streaming jobs across micro-batches, restarts and batch replays."""

import itertools
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barscreen.operators.listings import symbol_universe
from barscreen.operators.signals import signal_history
from barscreen.plans import streams_sql
from barscreen.plans.common import load_universe
from barscreen.schemas import BAR_FEED, WATCH_RULES
from barscreen.settings import Periods
from barscreen.sources.tables import Tables
from barscreen.sources.versions import KeyedTable, VersionLog
from barscreen.streaming.board import SignalBoard
from barscreen.streaming.feed import read_feed
from barscreen.streaming.history import LiveHistory
from barscreen.streaming.monitoring import FeedHealthMonitor, SilentSymbolMonitor
from barscreen.streaming.signals import LiveBreadth, SignalLog
from barscreen.streaming.watch_alerts import WatchAlerts
from tests.builders import (
    DIP_PRICES,
    FLAT_PRICES,
    PEAK_PRICES,
    UNSMOOTHED_PERIODS,
    create_arrow_table,
    at,
    bar,
    day,
    deliveries,
    create_df,
    listing_rows,
    create_listings_df,
    series,
    with_j,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows

MERGING_JOBS = {
    LiveBreadth: streams_sql.STREAM_MARKET_BREADTH,
    LiveHistory: streams_sql.STREAM_HISTORY_UPSERT,
    SignalBoard: streams_sql.STREAM_SIGNAL_BOARD,
    FeedHealthMonitor: streams_sql.STREAM_FEED_HEALTH,
    SilentSymbolMonitor: streams_sql.STREAM_SILENT_SYMBOLS,
    WatchAlerts: streams_sql.STREAM_WATCH_ALERTS,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper to write messages to the inbox, run a new job instance and get its result."""
    inbox = tmp_path / "inbox"
    file_counter = itertools.count()
    inbox.mkdir()

    def run_job(job_class, messages, **job_kwargs):
        if messages is not None:
            pq.write_table(
                create_arrow_table(messages, BAR_FEED),
                inbox / f"{next(file_counter)}.parquet",
            )
        job = job_class(spark, tmp_path / "job", **job_kwargs)
        job.start(read_feed(spark, str(inbox))).awaitTermination()
        return job.result()

    return run_job


def test_signal_log_resumes_within_gap_and_ignores_stale_bars(spark, deliver):
    periods = Periods(3, 3)
    closing_bars = series(FLAT_PRICES, symbol="a")
    correction = bar(5, (99, 1, 50), symbol="a", received_at=at(6, "09:00"))
    intraday_bar = bar(6, (99, 1, 50), symbol="a", received_at=at(6, "15:00"))
    messages = deliveries(
        [*closing_bars[:5], correction, intraday_bar, *closing_bars[5:]]
    )

    assert deliver(SignalLog, messages[:5], periods=periods).count() == 5
    streamed_df = deliver(SignalLog, messages[4:][::-1], periods=periods)
    batch_df = signal_history(create_df(spark, closing_bars), periods)
    assert_same_rows(streamed_df, batch_df.select(streamed_df.columns), 0)


def test_board_updates_on_each_poll_and_ignores_duplicates_and_older_dates(deliver):
    polls = [
        bar(12, (9, 7, 1), symbol="a", received_at=at(12, "10:00")),
        bar(11, (50, 1, 50), symbol="a", received_at=at(12, "10:30")),
        bar(12, DIP_PRICES[-1], symbol="a", received_at=at(12, "11:00")),
    ]
    messages = deliveries(series(DIP_PRICES[:-1], symbol="a") + polls)
    columns = ["date", "signal", "updates"]
    assert_same_rows(
        deliver(SignalBoard, messages[:12]).select(columns), [(day(12), "HOLD", 12)]
    )
    board_df = deliver(SignalBoard, messages[9:])
    assert_same_rows(
        board_df.select(*columns, "j"), [(day(12), "BUY", 13, 4.783951)], 1e-6
    )


def test_silent_symbol_alert_fires_before_symbol_resumes(deliver):
    just_past_timeout = at(11) + timedelta(microseconds=1)
    arrivals = [("a", at(1)), ("b", at(11)), (None, just_past_timeout), ("a", at(20))]
    messages = deliveries(
        bar(1, symbol=symbol, received_at=ts) for symbol, ts in arrivals
    )
    assert deliver(SilentSymbolMonitor, messages[:2]).isEmpty()
    assert_same_rows(deliver(SilentSymbolMonitor, messages[2:3]), [("a", at(1), None)])
    assert_same_rows(deliver(SilentSymbolMonitor, messages[3:]), [("a", at(1), at(20))])


def test_breadth_counts_late_arriving_symbol_by_bar_date(deliver):
    rows = series([with_j(5), with_j(10)], symbol="a") + [
        bar(3, with_j(None), symbol="flat")
    ]
    rows += series([with_j(j) for j in (95, 90)], symbol="late", received_at=at(40))
    rows += [bar(2, with_j(50), symbol="a", received_at=at(41))]
    deliver(LiveBreadth, deliveries(rows)[:3], periods=UNSMOOTHED_PERIODS)
    assert_same_rows(
        deliver(LiveBreadth, deliveries(rows)[3:], periods=UNSMOOTHED_PERIODS),
        [(day(1), 2, 0, 0, 50.0), (day(2), 2, 1, 1, 50.0), (day(3), 1, 0, 0, None)],
    )


def test_feed_health_at_market_close_and_midnight_boundaries(deliver):
    arrivals = [at(1, "15:00"), at(1, "15:00:01"), at(1, "23:59:59"), at(2, "00:00")]
    rows = [bar(1, symbol="a", received_at=ts) for ts in arrivals]
    messages = deliveries([*rows, bar(1, symbol=None, received_at=at(2, "00:59"))])
    assert_same_rows(
        deliver(FeedHealthMonitor, messages + messages[:1]),
        [(at(1, "15:00"), 3, 2, 0, 1, 0), (at(1, "23:00"), 1, 1, 0, 0, 0)]
        + [(at(2, "00:00"), 2, 2, 1, 0, 1)],
    )


def test_watch_rule_added_on_restart_uses_earlier_bars(spark, deliver):
    def build_job_kwargs(*rules: tuple) -> dict:
        rows = [
            dict(zip(("rule_id", "code", "created_at"), rule), watcher_id=7)
            for rule in rules
        ]
        universe_df = symbol_universe(create_listings_df(spark, ["a", "b"], []))
        return {"rules": create_df(spark, rows, WATCH_RULES), "universe": universe_df}

    late_bar = bar(3, (99, 1, 50), symbol="shb", received_at=at(12, "09:00"))
    messages = deliveries(
        [
            *series(DIP_PRICES[:-1], symbol="shb"),
            late_bar,
            bar(12, DIP_PRICES[-1], symbol="shb"),
        ]
    )
    assert deliver(
        WatchAlerts, messages[:-2], **build_job_kwargs((1, "a", at(1)))
    ).isEmpty()
    restart_kwargs = build_job_kwargs(
        (2, "b", at(12, "15:29:59")), (3, "b", at(12, "15:30"))
    )
    alerts_df = deliver(WatchAlerts, messages[-2:], **restart_kwargs)
    assert_same_rows(alerts_df, [(2, day(12), 7, "b", "BUY", 4.783951)], 1e-6)


def test_latest_bar_updates_do_not_read_history(spark, monkeypatch, deliver):
    polls = [bar(12, (9, 7, 1), symbol="a", received_at=at(12, "10:00"))]
    closing_bars = series([*DIP_PRICES, (9, 8, 9)], symbol="a")
    messages = deliveries([*closing_bars[:11], *polls, *closing_bars[11:]])
    deliver(LiveHistory, messages[:12])
    monkeypatch.setattr(
        LiveHistory, "_stored_from", lambda *_: pytest.fail("history was read")
    )
    history_df = deliver(LiveHistory, messages[11:]).select("date", "j")
    assert_same_rows(
        history_df,
        signal_history(create_df(spark, closing_bars)).select("date", "j"),
        0,
    )


def test_backlog_is_processed_in_batches_oldest_file_first(spark, tmp_path):
    (inbox := tmp_path / "in[1]").mkdir()
    messages = deliveries(series(DIP_PRICES, symbol="a"))
    for i, (name, batch) in enumerate({"z": messages[:6], "a": messages[6:]}.items()):
        pq.write_table(create_arrow_table(batch, BAR_FEED), inbox / f"{name}.parquet")
        os.utime(inbox / f"{name}.parquet", (i + 1, i + 1))
    job = SignalLog(spark, tmp_path / "job[1]")
    query = job.start(read_feed(spark, str(inbox), batch_bytes=1))
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1 and job.result().count() == 12


@pytest.fixture
def messages():
    rows = (
        series(DIP_PRICES + PEAK_PRICES, symbol="sha")
        + series(PEAK_PRICES + DIP_PRICES, symbol="shb")[::11]
    )
    rows += [bar(3, (20, 1, 2), symbol="sha", received_at=at(15)), bar(2, symbol="shc")]
    return sorted(
        deliveries(rows) * 2, key=lambda row: (row["received_at"], row["feed_id"])
    )


@pytest.mark.parametrize("job_class", [LiveHistory, FeedHealthMonitor])
def test_job_handles_out_of_order_batches(tmp_path, deliver, messages, job_class):
    deliver(job_class, messages[21:])
    tables_dir = write_tables(tmp_path / "tables", bar_feed=messages)
    assert_matches_sql(
        deliver(job_class, messages[:21]), tables_dir, MERGING_JOBS[job_class]
    )


def test_history_upserts_only_changed_rows(spark, tmp_path, deliver):
    correction = bar(11, (9, 6, 6), symbol="a", received_at=at(13))
    rows = [
        *series(DIP_PRICES, symbol="a"),
        *series(DIP_PRICES, symbol="b"),
        correction,
    ]
    deliver(LiveHistory, deliveries(rows)[:-2])
    deliver(LiveHistory, deliveries(rows)[-2:] + deliveries(rows)[:1])
    written_df = spark.read.parquet(
        VersionLog(spark, tmp_path / "job" / "history").live()[-1].path
    )
    assert_same_rows(
        written_df.select("symbol", "date"),
        [("a", day(11)), ("a", day(12)), ("b", day(12))],
    )


@pytest.mark.parametrize("job_class", MERGING_JOBS)
def test_batch_replay_is_idempotent_on_failure_before_or_after_writes(
    spark, tmp_path, monkeypatch, deliver, messages, job_class
):
    rules = [{"rule_id": 1, "watcher_id": 1, "code": "a", "created_at": at(1)}]
    tables = {"bar_feed": messages, "watch_rules": rules, **listing_rows(["a"], [])}
    tables_dir = write_tables(tmp_path / "tables", **tables)
    job_kwargs = {}
    if job_class is WatchAlerts:
        job_kwargs["rules"] = Tables(spark, tables_dir).watch_rules
        job_kwargs["universe"] = load_universe(spark, tables_dir)

    def run_with_failure(target_class, method_name, batch=None, call_original=True):
        def raise_error(*args):
            if call_original:
                original_method(*args)
            raise RuntimeError("lost")

        original_method = getattr(target_class, method_name)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patch.setattr(target_class, method_name, raise_error)
            deliver(job_class, batch, **job_kwargs)

    assert deliver(job_class, [], **job_kwargs).isEmpty()
    # The batch boundary falls between a message and its duplicate.
    deliver(job_class, messages[:21], **job_kwargs)
    run_with_failure(KeyedTable, "upsert", messages[21:], call_original=False)
    run_with_failure(KeyedTable, "upsert")
    run_with_failure(job_class, "apply")
    result_df = deliver(job_class, None, **job_kwargs)
    assert assert_matches_sql(result_df, tables_dir, MERGING_JOBS[job_class]) > 0
