"""Tests for data quality reports and watch rules against hand-calculated results."""

import math

import pytest

from barscreen.plans import csv_cache, quality, refresh, watchlists
from barscreen.sources.csv_cache import HEADER
from tests.builders import (
    at,
    bar,
    day,
    deliveries,
    listing_rows,
    series,
    with_j,
    write_tables,
)
from tests.compare import assert_same_rows

# Two weeks of trading days, excluding a holiday on the second Tuesday.
CALENDAR = [{"trade_date": day(day_num)} for day_num in (1, 2, 3, 4, 5, 8, 10, 11, 12)]


def assign_row_ids(rows: list[dict]) -> list[dict]:
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]


def test_listing_conflicts(spark, tmp_path):
    shanghai = [("600001", "A"), ("600001", "A"), ("600001", None), ("600002", "A")]
    shanghai += [
        ("600002", "B"),
        ("600003", "A"),
        ("600004", "A"),
        ("60005", "A"),
        (None, "A"),
    ]
    listings = listing_rows(
        [code for code, _ in shanghai], ["600003", "６０００06", None]
    )
    for row, (_, name) in zip(listings["sh_listing"], shanghai):
        row["security_name"] = name
    assert_same_rows(
        quality.listing_conflicts(spark, write_tables(tmp_path, **listings)),
        [
            ("600001", "repeated", 3),
            ("600002", "repeated", 2),
            ("600002", "renamed", 2),
            ("600003", "both_exchanges", 2),
            ("60005", "malformed", 1),
            ("６０００06", "malformed", 1),
        ],
    )


def test_gap_detection_ignores_weekends_and_holidays(spark, tmp_path):
    rows = [bar(day_num, symbol="gappy") for day_num in (2, 4, 6, 11)]
    rows += [bar(day_num, (None, None, None), symbol="whole") for day_num in (5, 8, 10)]
    folder = write_tables(tmp_path, bar_feed=deliveries(rows), trading_days=CALENDAR)
    assert_same_rows(
        quality.missing_bar_gaps(spark, folder),
        [("gappy", day(3), day(3), 1), ("gappy", day(5), day(10), 3)],
    )


def test_coverage_counts_trading_days_after_last_bar_through_today(spark, tmp_path):
    rows = [bar(1, code="behind"), bar(5, code="behind"), bar(5, code="behind")]
    rows += [
        bar(11, code="current"),
        bar(12, code="unlisted"),
        {"code": "new", "date": None},
    ]
    listings = listing_rows(["behind", "current"], ["new"])
    folder = write_tables(
        tmp_path, stored_bars=assign_row_ids(rows), trading_days=CALENDAR, **listings
    )
    assert_same_rows(
        quality.store_coverage(spark, folder, day(11)),
        [
            ("behind", True, 2, day(1), day(5), 3),
            ("current", True, 1, day(11), day(11), 0),
            ("unlisted", False, 1, day(12), day(12), 0),
            ("new", True, 0, None, None, None),
        ],
    )


def test_reconciliation_is_limited_to_stored_date_range(spark, tmp_path):
    stored_rows = [bar(2, j=1, volume=None), bar(3), bar(5, amount=None)]
    feed_rows = [bar(1), bar(2, volume=math.nan), bar(4), bar(5, close=10.5), bar(6)]
    folder = write_tables(
        tmp_path,
        stored_bars=assign_row_ids(
            [row | {"code": code} for row in stored_rows for code in ("a", "unlisted")]
        ),
        bar_feed=deliveries(row | {"symbol": "sha"} for row in feed_rows),
        **listing_rows(["a"], []),
    )
    assert_same_rows(
        quality.history_reconcile(spark, folder),
        [
            ("a", day(3), "not_in_feed", [], 10.0, None),
            ("a", day(4), "not_stored", [], None, 10.0),
            ("a", day(5), "changed", ["close", "amount"], 10.0, 10.5),
        ],
    )


def test_compaction_does_not_count_duplicate_of_latest_date_as_out_of_order(
    spark, tmp_path
):
    rows = [bar(day_num, code="a") for day_num in (1, 3, 3, 2, 1, 4)]
    rows += [{"code": code, "date": None} for code in ("a", "undated")]
    report = refresh.history_compact(
        spark, write_tables(tmp_path, stored_bars=assign_row_ids(rows))
    )
    assert_same_rows(report, [("a", 7, 1, 2, 2, 4), ("undated", 1, 1, 0, 0, 0)])


def test_csv_audit_assigns_first_matching_status_to_each_file(spark, tmp_path):
    # Some of these files are deliberately malformed.
    csv_bodies = {
        "ok.csv": "2024-01-02,1,1,1,1,1,1,1,1,1,7\r\n\n2024-01-01 00:00:00,1\n",
        "repeat.csv": "2024-01-01,1\n2024-01-01,2",
        "torn.csv": "2024-02-30,1,1,1,1,1,1,1,1,1,7",
        "empty.csv": "",
        "other.CSV": "2024-01-01,1",
    }
    files = [
        {"file_name": name, "content": f"{HEADER}\n{body}"}
        for name, body in csv_bodies.items()
    ]
    assert_same_rows(
        csv_cache.csv_cache_audit(spark, write_tables(tmp_path, cache_files=files)),
        [
            ("ok.csv", "ok", 2, 0, 2, day(2), True),
            ("repeat.csv", "damaged", 2, 0, 1, day(1), False),
            ("torn.csv", "damaged", 0, 1, 0, None, False),
            ("empty.csv", "empty", 0, 0, 0, None, False),
            ("other.CSV", "ignored", 0, 0, 0, None, False),
        ],
    )


@pytest.fixture
def watched(tmp_path):
    """Write tables where J is 5, 10, 90, 85, 25, 30 for all rules but the last (still in warm-up)."""
    rule_overrides = [
        {"watcher_id": 1, "oversold": 30},
        {"watcher_id": 1, "oversold": 30.5, "created_at": at(2, "00:00")},
        {"watcher_id": 1, "oversold": 40, "created_at": at(6, "00:00")},
        {"watcher_id": 1, "oversold": 80},
        {"watcher_id": 2, "code": "unlisted"},
        {"watcher_id": 2, "code": "unquoted"},
        {"watcher_id": 2, "n": None},
    ]
    defaults = {"code": "a", "n": 1, "m": 1, "created_at": at(1)}
    rules = [
        {"rule_id": rule_id, **defaults, **overrides}
        for rule_id, overrides in enumerate(rule_overrides)
    ]
    feed = deliveries(
        series([with_j(j) for j in (5, 10, 90, 85, 25, 30)], symbol="sha")
    )
    listings = listing_rows(["a"], ["unquoted"])
    return write_tables(tmp_path, bar_feed=feed, watch_rules=rules, **listings)


def test_each_rule_is_evaluated_with_its_own_settings(spark, watched):
    assert_same_rows(
        watchlists.watchlist_signals(spark, watched).drop("watcher_id", "code"),
        [
            (0, day(6), 30.0, "HOLD"),
            (1, day(6), 30.0, "BUY"),
            (2, day(6), 30.0, "BUY"),
            (3, None, None, "INVALID"),
            (4, None, None, "UNKNOWN"),
            (5, None, None, "HOLD"),
            (6, day(6), None, "HOLD"),
        ],
    )


def test_digest_counts_all_rules_and_deduplicates_codes(spark, watched):
    assert_same_rows(watchlists.watcher_digest(spark, watched), [(1, 4, 2, ["a"], [])])


def test_activity_counts_from_day_after_rule_creation(spark, watched):
    assert_same_rows(
        watchlists.watch_rule_activity(spark, watched),
        [
            (0, 5, 1, 1, day(4)),
            (1, 4, 1, 1, day(6)),
            (2, 0, 0, 0, None),
            (5, 0, 0, 0, None),
            (6, 5, 0, 0, None),
        ],
    )
