"""Evaluate user-defined watchlist rules, each with its own code, periods and thresholds.

Popular stocks have many rules but few distinct periods. KDJ is therefore computed once per code
and pair of periods, then joined to the rules with hot keys salted.
"""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    isnan,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from barscreen.functions.signals import classify_signal, is_alert
from barscreen.operators.bars import prune_bars
from barscreen.operators.kdj_state import advance_state, j_after
from barscreen.operators.series import SYMBOL_KEYS, pack_series
from barscreen.operators.skew import salted_join
from barscreen.schemas import KDJ_INPUTS
from barscreen.session import checkpoint
from barscreen.settings import BUY, DEFAULT_BAND, DEFAULT_PERIODS, SELL

INVALID, UNKNOWN = "INVALID", "UNKNOWN"

_TRACKER_KEYS = ("code", "n", "m")
# Approximate cost of a row joined to an entire series, relative to an ordinary row.
SERIES_WEIGHT = 100


def with_default_settings(rules: DataFrame) -> DataFrame:
    """Fill null rule settings with defaults and add a ``valid`` flag for the result."""
    defaults = asdict(DEFAULT_PERIODS) | asdict(DEFAULT_BAND)
    settings = {
        name: coalesce(name, lit(default)) for name, default in defaults.items()
    }
    is_valid_band = (col("oversold") < col("overbought")) & ~isnan("overbought")
    return rules.withColumns(settings).withColumn(
        "valid", (least("n", "m") >= 1) & is_valid_band
    )


def usable_rules(rules: DataFrame, universe: DataFrame) -> DataFrame:
    """Return the valid rules for listed codes, with defaults applied and ``symbol`` added."""
    valid_rules = with_default_settings(rules).filter("valid").drop("valid")
    return salted_join(
        valid_rules, universe.select("code", "symbol"), ["code"], ["rule_id"]
    )


def aggregate_rule_bounds(rules: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the least restrictive band and earliest ``created_at`` per group of valid rules.

    These bounds trigger whenever any rule in the group does.
    """
    return rules.groupBy(*keys).agg(
        F.max("oversold").alias("oversold"),
        F.min("overbought").alias("overbought"),
        F.min("created_at").alias("created_at"),
    )


def watchlist_signals(
    rules: DataFrame, universe: DataFrame, bars: DataFrame
) -> DataFrame:
    """Evaluate each rule against the latest bar of its code.

    In addition to BUY, SELL and HOLD, the signal can be INVALID for invalid settings or UNKNOWN
    for an unlisted code.
    """
    rules = with_default_settings(rules)
    last_index = size("k_line") - 1
    latest = _build_kdj_trackers(rules.filter("valid"), universe, bars, last=2).select(
        *_TRACKER_KEYS,
        struct(
            array_max("bars.date").alias("date"),
            j_after(last_index).alias("j"),
            j_after(last_index - 1).alias("prev_j"),
        ).alias("latest"),
    )
    bar = when(col("valid"), col("latest"))
    signal = (
        when(~col("valid"), INVALID)
        .when(bar.isNull(), UNKNOWN)
        .otherwise(_classify_bar(bar))
    )
    return salted_join(rules, latest, _TRACKER_KEYS, ["rule_id"], "left").select(
        "rule_id",
        "watcher_id",
        "code",
        bar.date.alias("date"),
        bar.j.alias("j"),
        signal.alias("signal"),
    )


def watcher_digests(rule_signals: DataFrame) -> DataFrame:
    """Aggregate :func:`watchlist_signals` into one notification per watcher with any alerts."""

    def collect_codes(signal: str) -> Column:
        return sort_array(collect_set(when(col("signal") == signal, col("code"))))

    digests = rule_signals.groupBy("watcher_id").agg(
        count("*").alias("rules"),
        count_if(is_alert(col("signal"))).alias("fired"),
        collect_codes(BUY).alias("buy_codes"),
        collect_codes(SELL).alias("sell_codes"),
    )
    return digests.filter(col("fired") > 0)


def rule_activity(rules: DataFrame, universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Count the bars and alerts for each usable rule after its creation date.

    To avoid a row per rule and bar, each rule is joined to two short arrays for its code and
    periods: the dates since the oldest rule was created, and the alerts under the least
    restrictive band.
    """
    rules = with_default_settings(rules).filter("valid")
    created_date = col("made_on")
    offset = size("bars") - size("days")

    def build_j_struct(day: Column, index: Column) -> Column:
        j = j_after(offset + index + 1)
        prev_j = j_after(offset + index)
        return struct(day.alias("date"), j.alias("j"), prev_j.alias("prev_j"))

    def get_alert_dates(signal: str) -> Column:
        return F.filter(
            "alerts",
            lambda bar: (bar.date > created_date) & (_classify_bar(bar) == signal),
        ).date

    def with_active_days(df: DataFrame, dates_column: str) -> DataFrame:
        dated_df = df.withColumn("made_on", col("created_at").cast("date"))
        return dated_df.withColumn(
            "days", F.filter(dates_column, lambda day: day > created_date)
        )

    alerts = F.filter(
        transform("days", build_j_struct), lambda bar: is_alert(_classify_bar(bar))
    )
    tracker_activity = with_active_days(
        _build_kdj_trackers(rules, universe, bars), "bars.date"
    ).select(*_TRACKER_KEYS, "days", alerts.alias("alerts"))
    return (
        with_active_days(
            salted_join(
                rules,
                tracker_activity,
                _TRACKER_KEYS,
                ["rule_id"],
                weight=SERIES_WEIGHT,
            ),
            "days",
        )
        .withColumns({"buys": get_alert_dates(BUY), "sells": get_alert_dates(SELL)})
        .select(
            "rule_id",
            size("days").cast("long").alias("bars"),
            size("buys").cast("long").alias("buys"),
            size("sells").cast("long").alias("sells"),
            array_max(concat("buys", "sells")).alias("last_alert_date"),
        )
    )


def _build_kdj_trackers(
    rules: DataFrame, universe: DataFrame, bars: DataFrame, last: int | None = None
) -> DataFrame:
    """Compute KDJ for each distinct combination of listed code and periods in ``rules``.

    The merge hint keeps the packed series in their existing partitions. Broadcasting them would
    concentrate all smoothing in the few tasks that hold the periods.
    """
    symbols = universe.select("code", "symbol")
    rule_bounds = checkpoint(
        aggregate_rule_bounds(rules, _TRACKER_KEYS).join(symbols, "code")
    )
    series = pack_series(prune_bars(bars, rule_bounds), SYMBOL_KEYS, KDJ_INPUTS).hint(
        "merge"
    )
    joined = salted_join(
        rule_bounds, series, SYMBOL_KEYS, ["n", "m"], "left", SERIES_WEIGHT
    )
    return advance_state(
        joined.withColumn("bars", coalesce("bars", array())), col("bars"), last
    )


def _classify_bar(bar: Column) -> Column:
    return classify_signal(bar.j, bar.prev_j, col("oversold"), col("overbought"))
