"""Tests that every query with an exact result matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from barscreen.plans.catalog import QUERIES
from tests.awkward import SMALL_TASK_CONFIG
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}
APPROXIMATE_QUERIES = {
    "alert_success_model",
    "alerting_symbols_approx",
    "bar_anomaly_scores",
    "j_quantiles_approx",
    "j_shape_clusters",
    "latest_kdj_approx",
    "similar_j_shapes",
}
MARKETS = {
    "typical": ("market_folder", {}),
    "awkward": ("awkward_folder", SMALL_TASK_CONFIG),
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit the selected comparisons and yield their futures, keyed by market and query name.

    On small tables, single-threaded query planning dominates the runtime, so several queries run
    concurrently. Each uses its own Spark session, and streaming queries run one at a time.
    """

    def run_comparison(name: str, folder: str, spark_conf: dict) -> int:
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        return assert_matches_sql(
            QUERIES[name](session, folder), folder, SQL_BY_QUERY[name]
        )

    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for item in request.session.items:
        if "comparisons" in item.fixturenames:
            market, name = item.callspec.params["market"], item.callspec.params["name"]
            fixture_name, spark_conf = MARKETS[market]
            pool = stream_pool if name.startswith("stream_") else batch_pool
            folder = request.getfixturevalue(fixture_name)
            futures[market, name] = pool.submit(
                run_comparison, name, folder, spark_conf
            )
    yield futures
    for pool in (stream_pool, batch_pool):
        pool.shutdown(cancel_futures=True)


def test_every_query_has_reference_sql_or_is_approximate():
    assert set(QUERIES) - set(SQL_BY_QUERY) == APPROXIMATE_QUERIES


@pytest.mark.parametrize("market", MARKETS)
@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_matches_reference_sql_and_returns_rows(comparisons, name, market):
    assert comparisons[market, name].result() > 0
