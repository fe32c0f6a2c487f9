"""Tests comparing approximate queries with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from barscreen.operators.recent_kdj import recent_kdj
from barscreen.plans import indicators, research
from barscreen.plans.indicators_sql import KDJ_DAILY, LATEST_KDJ
from barscreen.plans.research_sql import ALERTING_SYMBOLS
from barscreen.sources.tables import Tables
from tests.builders import DIP_PRICES, deliveries, series, write_tables
from tests.compare import assert_same_rows, collect_spark_rows, fetch_sql_rows


@pytest.fixture(params=["market_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("tolerance", [1e-3, 1e-8])
def test_recent_kdj_matches_latest_kdj_within_tolerance(spark, folder, tolerance):
    estimate = recent_kdj(Tables(spark, folder).feed, tolerance)
    assert_same_rows(estimate, fetch_sql_rows(folder, LATEST_KDJ), tolerance)


def test_approx_kdj_accounts_for_old_outliers_flat_prices_and_nulls(spark, tmp_path):
    outlier_prices = [(10 + 1e-14, 10, 1e9)] * 12 + DIP_PRICES * 8
    flat_prices = DIP_PRICES + [(8, 8, 8)] * 400
    prices_with_nulls = (
        DIP_PRICES * 5 + [*DIP_PRICES[:8], (None, 7, 8)] * 40 + DIP_PRICES
    )
    quotes = {"wild": outlier_prices, "flat": flat_prices, "holed": prices_with_nulls}
    feed = deliveries(
        row for symbol, bars in quotes.items() for row in series(bars, symbol=symbol)
    )
    folder = write_tables(tmp_path, bar_feed=feed)
    estimate = indicators.latest_kdj_approx(spark, folder)
    assert_same_rows(estimate, fetch_sql_rows(folder, LATEST_KDJ), 1e-3)


def test_approx_j_quantiles_are_within_rank_tolerance(spark, folder):
    query = f"SELECT year(date), list(j ORDER BY j) FROM ({KDJ_DAILY}) WHERE j NOTNULL GROUP BY 1"
    j_by_year = dict(fetch_sql_rows(folder, query))
    rows = sorted(collect_spark_rows(research.j_quantiles_approx(spark, folder)))
    assert [row[:2] for row in rows] == [
        (y, p) for y in sorted(j_by_year) for p in research.J_PERCENTS
    ]
    for year, percentile, num_bars, estimate in rows:
        min_rank = bisect_left(j_by_year[year], estimate - 1e-9) + 1
        max_rank = bisect_right(j_by_year[year], estimate + 1e-9)
        rank_tolerance = 0.001 * num_bars + 1
        assert num_bars == len(j_by_year[year]) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= num_bars * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_approx_distinct_alerting_symbol_count_is_within_tolerance(spark, folder):
    estimates = sorted(
        collect_spark_rows(research.alerting_symbols_approx(spark, folder))
    )
    exact = sorted(fetch_sql_rows(folder, ALERTING_SYMBOLS))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimates, exact):
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
