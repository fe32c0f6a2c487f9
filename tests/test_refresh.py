"""Tests for refresh and maintenance jobs, including which rows and files they write."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barscreen.jobs import maintenance, refresh
from barscreen.jobs.extension import extend_from_state, read_saved_signals
from barscreen.jobs.quarantine import quarantine_feed
from barscreen.operators.ingest import recompute
from barscreen.operators.listings import (
    EmptyListingError,
    ListingError,
    symbol_universe,
)
from barscreen.plans.catalog import QUERIES
from barscreen.schemas import HISTORY
from barscreen.session import get_shared_folder
from barscreen.settings import Periods
from barscreen.sources.csv_cache import HEADER, save_cache
from barscreen.sources.ledger import Ledger
from barscreen.sources.provider import FeedSource
from barscreen.sources.tables import Tables
from barscreen.sources.versions import (
    KeyedTable,
    VersionLog,
    history_store,
    read_published,
)
from tests.builders import (
    DIP_PRICES,
    PEAK_PRICES,
    at,
    bar,
    day,
    deliveries,
    create_feed_df,
    read_files,
    create_df,
    listing_rows,
    create_listings_df,
    series,
    write_tables,
)
from tests.compare import assert_same_rows


@pytest.fixture
def market(spark):
    quotes = {
        "shbehind": DIP_PRICES,
        "shcurrent": DIP_PRICES,
        "sznew": PEAK_PRICES,
        "szunlisted": PEAK_PRICES,
    }
    rows = [
        row
        for symbol, prices in quotes.items()
        for row in series(prices, symbol=symbol)
    ]
    listings = create_listings_df(spark, ["behind", "current"], ["new", "unquoted"])
    return refresh.Market(listings, FeedSource(create_feed_df(spark, rows)))


@pytest.fixture
def saved(spark):
    rows = series(DIP_PRICES[:10], code="behind", j=50) + series(
        DIP_PRICES, code="current", j=50
    )
    return create_df(
        spark, rows + series(PEAK_PRICES[:3], code="unlisted", j=90), HISTORY
    )


@pytest.fixture
def store(spark, tmp_path, saved):
    table = history_store(spark, tmp_path / "store")
    table.replace(saved)
    return table


def count_last_written_rows(spark, store) -> dict[str, int]:
    written_df = spark.read.schema(HISTORY).parquet(store.versions.live()[-1].path)
    return dict(written_df.groupBy("code").count().collect())


def test_daily_run_writes_store_and_report_idempotently(spark, tmp_path, market, store):
    def run_screen() -> list[str]:
        refresh.screen_market(market, store.versions.uri, tmp_path / "report", at(12))
        (report,) = VersionLog(spark, tmp_path / "report").live()
        return sorted(row.value for row in spark.read.text(report.path).collect())

    lines = run_screen()
    assert lines == [
        "股票代码：behind，信号类型：BUY，2024-01-12 J值触底回升：4.78",
        "股票代码：new，信号类型：SELL，2024-01-12 J值见顶回落：95.22",
        "股票代码：unlisted，信号类型：SELL，2024-01-03 J值见顶回落：90.00",
    ]
    assert count_last_written_rows(spark, store) == {"behind": 12, "new": 12}
    assert_same_rows(
        refresh.read_last_status(spark, tmp_path / "store").drop("as_of"),
        [
            ("behind", "security 0", 2, "appended", None),
            ("current", "security 1", 0, "skipped", None),
            ("new", "a_share 0", 12, "backfilled", None),
            ("unquoted", "a_share 1", 0, "no_data", None),
        ],
    )
    assert run_screen() == lines
    assert count_last_written_rows(spark, store) == {}


def test_daily_refresh_of_consistent_store_writes_one_row_per_code(
    spark, tmp_path, market
):
    incremental_store, full_store = (
        history_store(spark, tmp_path / name) for name in ("stepwise", "at once")
    )
    refresh.refresh_store(market, incremental_store.versions.uri, at(11))
    refresh.refresh_store(market, incremental_store.versions.uri, at(12))
    refresh.refresh_store(market, full_store.versions.uri, at(12))
    assert count_last_written_rows(spark, incremental_store) == {
        "behind": 1,
        "current": 1,
        "new": 1,
    }
    assert_same_rows(incremental_store.read(), full_store.read(), 0)


def test_incremental_refresh_matches_full_recompute(spark, tmp_path):
    flat_prices = [(8, 8, 8)]
    quotes = {
        "steady": series(DIP_PRICES * 9),
        "in a short flat stretch": series(
            DIP_PRICES * 7 + flat_prices * 14 + DIP_PRICES[:10]
        ),
        "flat for months": series(DIP_PRICES + flat_prices * 86 + DIP_PRICES[:10]),
        "warming up": series(DIP_PRICES * 9)[92:],
        "new": series(DIP_PRICES * 9)[96:],
        "suspended": series(DIP_PRICES),
    }
    rows = [
        row | {"symbol": f"sh{code}"} for code, bars in quotes.items() for row in bars
    ]
    listings = create_listings_df(spark, list(quotes), ["unquoted"])
    market = refresh.Market(listings, FeedSource(create_feed_df(spark, rows)))
    store = history_store(spark, tmp_path)

    refresh.refresh_store(market, tmp_path, at(96))
    refresh.refresh_store(market, tmp_path, at(108))
    assert count_last_written_rows(spark, store) == dict.fromkeys(
        quotes.keys() - {"suspended"}, 12
    )
    recomputed_df = recompute(store.read())
    assert dict(recomputed_df.groupBy("changed").count().collect()) == {
        False: len(rows)
    }


def assert_kdj_matches_recomputed(history, periods: Periods = Periods()) -> None:
    assert {row.changed for row in recompute(history, periods).collect()} == {False}


def test_refresh_of_consistent_store_does_not_read_stored_bars(spark, tmp_path, market):
    store = history_store(spark, tmp_path)
    refresh.refresh_store(market, tmp_path, at(11))
    original_files = {
        path: path.read_bytes() for path in tmp_path.glob("era=*/**/*.parquet")
    }
    # Deliberately corrupt the Parquet files so that any attempt to read them fails.
    for path, content in original_files.items():
        path.write_bytes(bytes(len(content)))
    refresh.refresh_store(market, tmp_path, at(12))
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and store.read().count() == 36
    assert_kdj_matches_recomputed(store.read())


def test_refresh_recomputes_kdj_after_stale_values_upserts_or_period_changes(
    spark, market, store
):
    stale_kdj = {"k": 99, "d": 1, "j": 50}
    store.replace(
        create_df(spark, series(DIP_PRICES[:9], code="behind", **stale_kdj), HISTORY)
    )
    refresh.refresh_store(market, store.versions.uri, at(10))
    assert_kdj_matches_recomputed(store.read())
    correction_df = create_df(spark, [bar(5, (40, 1, 2), code="new")], HISTORY)
    maintenance.upsert_bars(correction_df, store.versions.uri)
    refresh.refresh_store(market, store.versions.uri, at(11))
    assert_kdj_matches_recomputed(store.read())
    refresh.refresh_store(market, store.versions.uri, at(12), Periods(9, 5))
    assert_kdj_matches_recomputed(store.read(), Periods(9, 5))


def test_refresh_recovers_from_failure_between_bar_and_ledger_writes(
    spark, tmp_path, monkeypatch, market
):
    refresh.refresh_store(market, tmp_path, at(10))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Ledger, "record", lambda *_: 1 / 0)
        refresh.refresh_store(market, tmp_path, at(11))
    refresh.refresh_store(market, tmp_path, at(12))
    store = history_store(spark, tmp_path)
    assert count_last_written_rows(spark, store) == {
        "behind": 1,
        "current": 1,
        "new": 1,
    }
    assert_kdj_matches_recomputed(store.read())


def test_ledger_read_materializes_merged_versions(spark, store):
    ledger = Ledger(store)
    ledger.read()
    store.upsert(create_df(spark, [bar(11, code="behind"), bar(1, code=None)], HISTORY))
    entries = ledger.read()
    assert_same_rows(
        entries.select("code", "last_date"),
        [
            ("behind", day(11)),
            ("current", day(12)),
            ("unlisted", day(3)),
            (None, day(1)),
        ],
    )
    assert entries.inputFiles() == []


def test_signals_are_saved_before_state_is_advanced(spark, tmp_path, monkeypatch):
    def fail_after_state_upsert(table, df):
        original_upsert(table, df)
        if "state" in df.columns:
            raise RuntimeError("lost")

    bars = create_df(spark, series(DIP_PRICES, symbol="a"))
    original_upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="lost"):
        patch.setattr(KeyedTable, "upsert", fail_after_state_upsert)
        extend_from_state(bars, tmp_path)
    assert extend_from_state(bars, tmp_path).isEmpty()
    alerts = read_saved_signals(spark, tmp_path).filter("signal <> 'HOLD'")
    assert_same_rows(alerts.select("date", "signal"), [(day(12), "BUY")])


def test_refresh_before_close_recomputes_all_listed_codes(spark, market, store):
    refresh.refresh_store(market, store.versions.uri, at(12, "14:00"))
    assert count_last_written_rows(spark, store) == {
        "behind": 11,
        "current": 12,
        "new": 11,
    }
    refresh.refresh_store(market, store.versions.uri, at(12, "15:00"))
    assert count_last_written_rows(spark, store) == {
        "behind": 11,
        "current": 12,
        "new": 11,
    }


def test_interrupted_refresh_is_atomic_per_code_and_resume_skips_completed_codes(
    spark, tmp_path
):
    codes = [f"60000{digit}" for digit in range(10)]
    feed = create_feed_df(
        spark, [row for code in codes for row in series(DIP_PRICES, symbol=f"sh{code}")]
    )
    market = refresh.Market(
        create_listings_df(spark, codes, ["000001"]), FeedSource(feed)
    )
    store = history_store(spark, tmp_path)

    next(refresh.refresh_in_batches(market, tmp_path, at(12), instalments=3))
    initial_counts = count_last_written_rows(spark, store)
    refresh.refresh_store(market, tmp_path, at(12))
    resumed_counts = count_last_written_rows(spark, store)

    assert (
        initial_counts
        and resumed_counts
        and not initial_counts.keys() & resumed_counts.keys()
    )
    assert initial_counts | resumed_counts == dict.fromkeys(codes, 12)
    assert_same_rows(
        refresh.read_last_status(spark, tmp_path).select("code", "new_bars", "status"),
        [("000001", 0, "no_data"), *[(code, 12, "backfilled") for code in codes]],
    )


def test_resumed_refresh_computes_each_code_once(spark, tmp_path, monkeypatch):
    def spy_extend_kdj(states, packed, key):
        computed_codes.extend(row.code for row in packed.select("code").collect())
        return extend_kdj(states, packed, key)

    codes = [f"60000{digit}" for digit in range(10)]
    computed_codes = []
    extend_kdj = refresh.extend_kdj
    feed_rows = [
        row for code in codes for row in series(DIP_PRICES, symbol=f"sh{code}")
    ]
    feed = deliveries([*feed_rows, bar(1, symbol=None), bar(1, symbol="sh600000")])
    feed[-1]["date"] = None
    stored_rows = [
        row
        for code in [*codes[:5], None]
        for row in series(DIP_PRICES[:10], code=code, j=50)
    ] * 2
    folder = write_tables(
        tmp_path,
        bar_feed=feed * 2,
        stored_bars=[
            row | {"row_id": row_id} for row_id, row in enumerate(stored_rows)
        ],
        **listing_rows([*codes, *codes, None], ["000001"]),
    )
    monkeypatch.setattr(refresh, "extend_kdj", spy_extend_kdj)
    summary = QUERIES["refresh_resume"](spark, folder).select(
        "code", "bars", "last_date", "j"
    )
    expected = [
        (None, 10, day(10), 50.0),
        *[(code, 12, day(12), 4.78) for code in codes],
    ]
    assert_same_rows(summary, expected, 0.005)
    assert sorted(computed_codes) == codes


def test_multi_batch_refresh_matches_single_batch_refresh(
    spark, tmp_path, market, store, saved
):
    single_batch_store = history_store(spark, tmp_path / "at once")
    single_batch_store.replace(saved)
    refresh.refresh_store(market, single_batch_store.versions.uri, at(12))
    refresh.refresh_store(market, store.versions.uri, at(12), instalments=3)
    assert_same_rows(store.read(), single_batch_store.read(), 0)
    assert_same_rows(Ledger(store).read(), Ledger(single_batch_store).read(), 0)


def test_update_symbol_writes_only_requested_code(spark, market, store):
    refresh.update_symbol(market, store.versions.uri, "unlisted", at(12))
    assert count_last_written_rows(spark, store) == {"unlisted": 12}


def test_forced_backfill_overwrites_stored_prices(spark, market, store):
    store.upsert(create_df(spark, series(PEAK_PRICES, code="current"), HISTORY))
    refresh.update_symbol(market, store.versions.uri, "current", at(12), backfill=True)
    prices = (
        store.read().filter("code = 'current'").select("date", "high", "low", "close")
    )
    assert_same_rows(prices, create_df(spark, series(DIP_PRICES)).drop("symbol"))


def test_refresh_uses_latest_version_of_each_stored_bar(spark, market, store):
    for close in (99, 9.5):
        store.upsert(
            create_df(spark, [bar(1, code="behind", close=close, j=50)], HISTORY)
        )
    refresh.refresh_store(market, store.versions.uri, at(12))
    first_bar = store.read().filter("code = 'behind' AND date = '2024-01-01'")
    assert_same_rows(first_bar.select("close", "j"), [(9.5, None)])


def test_csv_refresh_rewrites_only_files_with_new_bars(tmp_path, market, saved):
    def get_mtimes() -> dict[str, int]:
        return {path.name: path.stat().st_mtime_ns for path in tmp_path.iterdir()}

    save_cache(saved, tmp_path)
    (tmp_path / "notes.txt").write_text("keep")
    before = get_mtimes()
    refresh.refresh_cache(market, tmp_path, at(12))
    after = get_mtimes()
    assert {name for name in after if after[name] != before.get(name)} == {
        "behind.csv",
        "new.csv",
    }
    refresh.refresh_cache(market, tmp_path, at(12))
    assert get_mtimes() == after


def test_csv_screen_accepts_listings_with_exchange_column_names(
    spark, tmp_path, market, saved
):
    listings = {
        "sh": {"证券代码": ["behind"], "证券简称": ["甲"]},
        "sz": {"A股代码": ["new"]},
    }
    for exchange, columns in listings.items():
        pq.write_table(pa.table(columns), tmp_path / f"{exchange}_listing.parquet")
    market = market._replace(listings=Tables(spark, tmp_path).listings)
    cache_dir = tmp_path / "cache[1]"
    report_dir = tmp_path / "report"
    save_cache(saved, cache_dir)
    (cache_dir / "unlisted 12:30.csv").write_bytes(
        (cache_dir / "unlisted.csv").read_bytes()
    )

    refresh.screen_cache(market, cache_dir, report_dir, at(12))
    (report,) = VersionLog(spark, report_dir).live()
    assert sorted(row.value for row in spark.read.text(report.path).collect()) == [
        "股票代码：behind，信号类型：BUY，2024-01-12 J值触底回升：4.78",
        "股票代码：new，信号类型：SELL，2024-01-12 J值见顶回落：95.22",
        "股票代码：unlisted 12:30，信号类型：SELL，2024-01-03 J值见顶回落：90.00",
        "股票代码：unlisted，信号类型：SELL，2024-01-03 J值见顶回落：90.00",
    ]
    assert_same_rows(
        refresh.read_last_status(spark, report_dir).select("code", "name", "status"),
        [("behind", "甲", "appended"), ("new", None, "backfilled")],
    )


def test_csv_screen_loads_two_bars_per_code(tmp_path, monkeypatch, market, saved):
    save_cache(saved, tmp_path / "cache")
    monkeypatch.setattr(refresh, "report_alerts", lambda history, *_: history)
    screened_df = refresh.screen_cache(
        market, tmp_path / "cache", tmp_path / "report", at(12)
    )
    bar_counts = dict(screened_df.groupBy("code").count().collect())
    assert bar_counts == dict.fromkeys(["behind", "current", "new", "unlisted"], 2)


def test_rejects_listing_without_known_code_column(spark, tmp_path):
    folder = write_tables(tmp_path, **listing_rows(["600000"], ["000001"]))
    pq.write_table(pa.table({"ticker": ["600000"]}), tmp_path / "sh_listing.parquet")
    with pytest.raises(ListingError, match="security_code or 证券代码"):
        QUERIES["csv_cache_screen"](spark, folder)


def test_migration_inserts_only_missing_bars_and_returns_malformed_lines(
    spark, tmp_path, store
):
    (cache_dir := tmp_path / "cache").mkdir()
    # The last line is deliberately truncated.
    (cache_dir / "behind.csv").write_text(
        f"{HEADER}\n2024-01-01,7,7,7,7\n2023-12-29,1,2,1,2\n2024-0"
    )
    (cache_dir / "current.csv").write_text(f"{HEADER}\n2024-01-01,7,7,7,7\n")
    before = read_files(cache_dir)
    malformed_df = maintenance.migrate_csv_cache(spark, cache_dir, store.versions.uri)
    assert_same_rows(malformed_df, [("behind.csv", 4, "2024-0")])
    assert (
        count_last_written_rows(spark, store) == {"behind": 11}
        and read_files(cache_dir) == before
    )
    first_bars = (
        store.lookup("behind").filter("date <= '2024-01-01'").select("date", "close")
    )
    assert_same_rows(first_bars, [(day(-2), 2.0), (day(1), 10.0)])
    assert_kdj_matches_recomputed(store.lookup("behind"))
    maintenance.migrate_csv_cache(spark, cache_dir, store.versions.uri)
    assert count_last_written_rows(spark, store) == {}


def test_upsert_writes_only_new_or_changed_bars(spark, store):
    rows = [
        *series(DIP_PRICES, code="current"),
        bar(1, code="behind", high=12),
        bar(11, code="behind"),
    ]
    incoming_df = create_df(spark, rows, HISTORY).drop("k", "d", "j")
    changes = maintenance.upsert_bars(incoming_df, store.versions.uri)
    assert_same_rows(
        changes, [("behind", day(1), "updated"), ("behind", day(11), "inserted")]
    )
    assert count_last_written_rows(spark, store) == {"behind": 2}
    assert maintenance.upsert_bars(incoming_df, store.versions.uri).isEmpty()


def test_backfills_only_restated_codes(spark, market, store):
    halved_prices = [tuple(price / 2 for price in prices) for prices in DIP_PRICES]
    rows = series(halved_prices, symbol="shbehind") + series(
        DIP_PRICES, symbol="shcurrent", volume=5
    )
    universe = symbol_universe(market.listings)
    maintenance.backfill_restated(
        create_feed_df(spark, rows), universe, store.versions.uri, day(11)
    )
    assert count_last_written_rows(spark, store) == {"behind": 11}


def test_each_message_is_written_once_to_clean_or_quarantine_table(
    spark, tmp_path, awkward_folder
):
    tables = Tables(spark, awkward_folder)
    quarantine_feed(
        tables.feed, tables.trading_days, tmp_path / "clean", tmp_path / "bad"
    )
    clean_df, quarantined_df = (
        read_published(spark, tmp_path / name) for name in ("clean", "bad")
    )
    assert not clean_df.isEmpty() and not quarantined_df.isEmpty()
    written_ids = clean_df.select("feed_id").union(quarantined_df.select("feed_id"))
    assert_same_rows(written_ids, tables.feed.select("feed_id").distinct())


@pytest.mark.parametrize("job", [refresh.refresh_store, refresh.refresh_cache])
def test_job_fails_on_empty_listing_before_writing(spark, tmp_path, market, job):
    with pytest.raises(EmptyListingError):
        job(
            market._replace(listings=create_listings_df(spark, ["behind"], [])),
            tmp_path / "out",
            at(12),
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "name",
    [
        "csv_cache_refresh",
        "csv_cache_screen",
        "market_screen",
        "refresh_backfill",
        "refresh_before_close",
        "refresh_incremental",
        "symbol_universe",
    ],
)
def test_query_fails_on_empty_listing_before_writing(spark, tmp_path, name):
    folder = write_tables(tmp_path, **listing_rows([], ["000001"]))
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    before = set(shared_dir.iterdir())
    input_files = read_files(tmp_path)
    with pytest.raises(EmptyListingError):
        QUERIES[name](spark, folder)
    assert set(shared_dir.iterdir()) <= before and read_files(tmp_path) == input_files
