"""Tests for fetching bars through a caller-supplied client, using fake clients and quotes."""

import pandas as pd
import pytest

from barscreen.jobs.refresh import Market, read_last_status, screen_market
from barscreen.operators.ingest import fetch_plan
from barscreen.operators.listings import symbol_universe
from barscreen.schemas import HISTORY, PROVIDER_ANSWERS
from barscreen.sources.provider import ProviderSource, RecordedSource
from tests.builders import (
    DIP_PRICES,
    at,
    bar,
    day,
    create_df,
    create_listings_df,
    series,
)
from tests.compare import assert_same_rows


@pytest.fixture
def plan(spark):
    universe = symbol_universe(
        create_listings_df(spark, ["behind", "current"], ["new"])
    )
    history = create_df(spark, [bar(1, code="behind"), bar(3, code="current")], HISTORY)
    return fetch_plan(universe, history, at(3))


def test_each_pending_date_range_is_requested_once(tmp_path, plan):
    log_path = tmp_path / "requests"

    def client(*, symbol, start_date, end_date, adjust):
        with log_path.open("a") as log_file:
            log_file.write(f"{symbol} {start_date} {end_date} {adjust}\n")
        return None if symbol == "sznew" else pd.DataFrame()

    bars, failures = ProviderSource(client, tmp_path / "landing").fetch(plan)
    assert bars.isEmpty() and failures.isEmpty()
    assert sorted(log_path.read_text().splitlines()) == [
        "shbehind 20240102 20240103 qfq",
        "sznew 19910101 20240103 qfq",
    ]


def test_responses_are_cast_and_filtered_to_date_range(tmp_path, plan):
    quotes = [
        bar(1, date="2024-01-01", outstanding_share=5),
        bar(2, date=pd.Timestamp(day(2)), close=99),
        bar(2, close="--"),
        bar(3, date="20240103", close=float("inf")),
        bar(4),
        bar(3, date="not a date"),
    ]
    source = ProviderSource(
        lambda **request: pd.DataFrame(quotes), tmp_path, connections=1
    )
    assert_same_rows(
        source.fetch(plan).bars.select("code", "date", "close"),
        [
            ("behind", day(2), None),
            ("behind", day(3), None),
            ("new", day(1), 10.0),
            ("new", day(2), None),
            ("new", day(3), None),
        ],
    )


def test_requests_are_retried_and_failures_are_isolated(tmp_path, plan):
    quotes, requested_symbols = [bar(3)], []

    def client(*, symbol, **kwargs):
        requested_symbols.append(symbol)
        if symbol == "sznew" or requested_symbols.count(symbol) < 3:
            raise TimeoutError(f"try {requested_symbols.count(symbol)}")
        return pd.DataFrame(quotes)

    bars, failures = ProviderSource(
        client, tmp_path, attempts=3, backoff_seconds=0
    ).fetch(plan)
    assert_same_rows(bars.select("code", "date"), [("behind", day(3))])
    assert_same_rows(failures, [("new", "TimeoutError: try 3")])


def test_daily_run_uses_live_client_and_records_failures(spark, tmp_path):
    quotes = {"sh600000": pd.DataFrame(series(DIP_PRICES))}
    source = ProviderSource(
        lambda symbol, **_: quotes[symbol], tmp_path / "landing", attempts=1
    )
    market = Market(create_listings_df(spark, ["600000"], ["000001"]), source)
    alerts = screen_market(market, tmp_path / "store", tmp_path / "report", at(12))
    assert_same_rows(alerts.select("code", "signal"), [("600000", "BUY")])
    assert_same_rows(
        read_last_status(spark, tmp_path / "store").drop("as_of", "name"),
        [
            ("600000", 12, "backfilled", None),
            ("000001", 0, "failed", "KeyError: 'sz000001'"),
        ],
    )


def test_recorded_responses_are_replayed_until_first_success(spark, tmp_path, plan):
    calls = [
        ("shbehind", "hfq", None, 1),
        ("shbehind", "qfq", "", 2),
        ("shbehind", "qfq", None, 3),
    ]
    calls += [
        ("shbehind", "qfq", None, 4),
        *[("sznew", "qfq", f"try {n}", 5) for n in (1, 2, 3)],
    ]
    calls += [("sznew", "qfq", None, 6)]
    rows = [
        {"answer_id": i, "symbol": symbol, "adjust": adjust, "error": error}
        | {"bars": [bar(1), bar(2), bar(2, close=close), bar(4)]}
        for i, (symbol, adjust, error, close) in enumerate(calls)
    ]
    bars, failures = RecordedSource(
        create_df(spark, rows, PROVIDER_ANSWERS), tmp_path
    ).fetch(plan)
    assert_same_rows(bars.select("code", "date", "close"), [("behind", day(2), 3.0)])
    assert_same_rows(failures, [("new", "try 3")])
