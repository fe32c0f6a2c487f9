"""Tests for physical plan structure, which determines how a query scales."""

import re

import pytest

from barscreen.operators import kdj_state
from barscreen.operators.bars import get_code_history
from barscreen.operators.ingest import append_bars, history_summary, recompute
from barscreen.operators.signals import screen_history
from barscreen.plans.catalog import QUERIES
from barscreen.plans.common import create_seeded_store
from barscreen.schemas import KDJ_LINES
from barscreen.sources.versions import history_store


@pytest.fixture
def explain(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def plan(spark, small_market_folder, explain):
    return lambda name: explain(QUERIES[name](spark, small_market_folder))


def get_shuffle_keys(plan_text: str) -> list[str]:
    """Return the partitioning keys of each shuffle, in execution order."""
    exchanges = re.findall(
        r"\bExchange (?:hashpartitioning\((.*), \d+\)|\w+)", plan_text
    )
    return [re.sub(r"#\d+L?", "", keys) for keys in reversed(exchanges)]


@pytest.mark.parametrize(
    "name",
    [
        "alert_forward_returns",
        "kd_crosses",
        "kdj_daily",
        "kdj_parameter_grid",
        "period_kdj",
        "signal_history",
        "signal_repaints",
        "smoothed_close",
        "volume_confirmed_alerts",
    ],
)
def test_feed_is_aggregated_per_bar_before_single_shuffle_by_symbol(plan, name):
    plan_text = plan(name)
    assert get_shuffle_keys(plan_text) == ["symbol, date", "symbol"]
    assert plan_text.count("FileScan") == 1 and plan_text.count("MapInArrow") == 1
    assert "partial_max" in plan_text


def test_kdj_scan_prunes_unused_columns(plan):
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan("kdj_daily"))
    column_names = {field.split(":")[0] for field in read_schema.split(",")}
    assert column_names == {
        "feed_id",
        "received_at",
        "symbol",
        "date",
        "high",
        "low",
        "close",
    }


def test_lookup_predicate_is_pushed_down_to_scan(plan):
    assert "EqualTo(code,607999)" in plan("symbol_history")


def test_top_candidates_applies_partial_window_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan("top_candidates"))


def test_watchlist_series_are_smoothed_after_join_on_symbol(plan):
    udf_input_plan = plan("watchlist_signals").partition("ArrowEvalPython")[2]
    assert (
        re.search(r"\w+Join \[\w+", udf_input_plan).group() == "SortMergeJoin [symbol"
    )


def test_csv_lines_are_parsed_once_and_not_sorted_before_shuffle(plan):
    plan_text = plan("csv_cache_load")
    assert (
        get_shuffle_keys(plan_text) == ["code, date"]
        and plan_text.count("regexp_replace(line") == 1
    )
    assert "Sort" not in plan_text.partition("Exchange")[2]


def test_store_queries_shuffle_once_and_push_down_predicates(
    spark, small_market_folder, explain
):
    store = history_store(spark, create_seeded_store(spark, small_market_folder))
    history = store.read()
    screen_plan = explain(screen_history(history))
    assert get_shuffle_keys(screen_plan) == ["code"] and re.search(
        r"WindowGroupLimit .* 2, Partial", screen_plan
    )

    store.upsert(history)
    store.upsert(history)
    assert get_shuffle_keys(
        explain(recompute(append_bars(store.read_versions(), history)))
    ) == ["code"]
    scans = re.findall(r"FileScan.*", explain(get_code_history(store.read(), "607999")))
    assert scans and all("EqualTo(code,607999)" in scan for scan in scans)


def test_history_summary_after_upserts_uses_single_column_pruned_scan(
    spark, small_market_folder, explain
):
    store = history_store(spark, create_seeded_store(spark, small_market_folder))
    history = store.read()
    store.upsert(history)
    store.upsert(history)
    plan_text = explain(history_summary(store.read(values=KDJ_LINES)))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == ["code", "date", *KDJ_LINES, "written"]
    assert get_shuffle_keys(plan_text) == ["code"]


def test_refresh_filters_out_unchanged_codes_before_shuffling_store(
    plan, explain, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        kdj_state, "checkpoint", lambda df: plans.append(explain(df)) or df
    )
    plan("refresh_incremental")
    store_scan = re.search(r"FileScan parquet \[code#\d+,date#\d+,open", plans[0])
    plan_above_scan = plans[0][: store_scan.start()]
    pre_shuffle_plan = plan_above_scan.rpartition("Exchange hashpartitioning(code")[2]
    assert re.search(r"BroadcastHashJoin .*xxhash64\(code.* LeftSemi", pre_shuffle_plan)
