"""Tests for exchange listings, the symbol universe, fetch planning and bar ingestion."""

from datetime import UTC, date

import pytest

from barscreen.operators import bars
from barscreen.operators.ingest import (
    append_bars,
    to_provider_requests,
    fetch_plan,
    ingest_bars,
    refresh_status,
)
from barscreen.operators.listings import (
    EmptyListingError,
    exchange_listings,
    require_both_exchanges,
    resolve_symbol,
    stack_listings,
    symbol_universe,
)
from barscreen.schemas import HISTORY
from tests.builders import at, bar, day, create_feed_df, create_df, create_listings_df
from tests.compare import assert_same_rows
from tests.stages import stages_run


def test_code_in_both_listings_uses_shenzhen_name_and_shanghai_prefix(spark):
    listings = create_listings_df(
        spark, ["600000", "600001", "600001", None], ["600000", "000001"]
    )
    assert_same_rows(
        symbol_universe(listings).select("code", "name", "symbol"),
        [
            ("600000", "a_share 0", "sh600000"),
            ("600001", "security 2", "sh600001"),
            ("000001", "a_share 1", "sz000001"),
        ],
    )


def test_listings_accept_native_exchange_column_names(spark):
    shanghai = spark.createDataFrame(
        [("600000", "b"), ("600000", "a")], ["证券代码", "证券简称"]
    )
    shenzhen = spark.createDataFrame([("000001", "c")], ["A股代码", "A股简称"])
    names = exchange_listings(stack_listings(shanghai, shenzhen))
    assert_same_rows(names, [("sh", "600000", "b"), ("sz", "000001", "c")])


@pytest.mark.parametrize("shanghai, shenzhen", [([], ["000001"]), (["600000"], [])])
def test_empty_listing_is_rejected(spark, shanghai, shenzhen):
    with pytest.raises(EmptyListingError):
        require_both_exchanges(create_listings_df(spark, shanghai, shenzhen))


def test_empty_listing_check_runs_one_task_per_exchange_and_accepts_null_codes(spark):
    df = spark.range(8, numPartitions=8).selectExpr(
        "null security_code", "null a_share_code"
    )
    listings = stack_listings(df, df)
    with stages_run(spark) as task_counts:
        require_both_exchanges(listings)
    assert task_counts == [1, 1]


@pytest.mark.parametrize(
    "code, symbol", [("600000", "sh600000"), ("600001", "sz600001")]
)
def test_code_resolves_to_shenzhen_unless_listed_in_shanghai(spark, code, symbol):
    assert_same_rows(
        resolve_symbol(create_listings_df(spark, ["600000"] * 2, []), code),
        [(code, symbol)],
    )


def test_fetch_starts_day_after_last_stored_date(spark):
    universe = symbol_universe(
        create_listings_df(spark, ["leap", "year", "new"], ["undated"])
    )
    watermarks = {
        "leap": date(2024, 2, 28),
        "year": date(2023, 12, 31),
        "undated": None,
        "gone": day(1),
    }
    history = create_df(
        spark,
        [{"code": code, "date": watermark} for code, watermark in watermarks.items()],
        HISTORY,
    )
    requests = to_provider_requests(fetch_plan(universe, history, at(5)))
    assert_same_rows(
        requests.select("code", "mode", "start_date", "end_date"),
        [
            ("leap", "incremental", "20240229", "20240105"),
            ("year", "incremental", "20240101", "20240105"),
            ("new", "backfill", "19910101", "20240105"),
            ("undated", "backfill", "19910101", "20240105"),
        ],
    )


@pytest.mark.parametrize(
    "clock, idle", [("15:00", "recomputed"), ("15:00:00.000001", "skipped")]
)
def test_refresh_status_at_and_after_market_close(spark, clock, idle):
    universe = symbol_universe(
        create_listings_df(spark, ["behind", "current"], ["new", "unquoted"])
    )
    history = create_df(spark, [bar(1, code="behind"), bar(2, code="current")], HISTORY)
    new_rows = [bar(2, code="behind"), bar(1, code="new"), bar(2, code="new")]
    new_bars = create_df(spark, new_rows, HISTORY)
    status = refresh_status(
        fetch_plan(universe, history, at(2, clock)), new_bars, at(2, clock)
    )
    assert_same_rows(
        status.drop("as_of"),
        [
            ("behind", 1, "appended"),
            ("current", 0, idle),
            ("new", 2, "backfilled"),
            ("unquoted", 0, "no_data"),
        ],
    )


def test_symbols_in_same_pruning_bucket_are_filtered_to_own_date_range(
    spark, monkeypatch
):
    monkeypatch.setattr(bars, "_PRUNING_BUCKETS", 1)
    universe = symbol_universe(create_listings_df(spark, ["a"], ["b"]))
    plan = fetch_plan(universe, create_df(spark, [bar(2, code="a")], HISTORY), at(3))
    feed = create_feed_df(
        spark, [bar(i, symbol=s) for i in (2, 3, 4) for s in ("sha", "szb", "sza")]
    )
    ingested = ingest_bars(feed, plan, at(3)).select("code", "date")
    assert_same_rows(ingested, [("a", day(3)), ("b", day(2)), ("b", day(3))])


def test_new_bar_for_existing_date_replaces_entire_row(spark):
    history = create_df(spark, [bar(1, code="a", j=1), bar(2, code="a", j=2)], HISTORY)
    new_bars = create_df(spark, [bar(2, (5, 4, None), code="a")], HISTORY).drop(
        "k", "d", "j"
    )
    merged = append_bars(history, new_bars).select(
        "date", "high", "close", "j", "is_new"
    )
    assert_same_rows(
        merged, [(day(1), 11.0, 10.0, 1.0, False), (day(2), 5.0, None, None, True)]
    )


def test_timezone_aware_timestamp_is_rejected(spark):
    empty_df = create_feed_df(spark, [])
    with pytest.raises(ValueError, match="without a zone"):
        ingest_bars(empty_df, empty_df, at(1).replace(tzinfo=UTC))
