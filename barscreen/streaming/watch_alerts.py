"""Notifications for watchers whose rules are triggered by closing bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import DataStreamWriter

from barscreen.functions.signals import classify_signal, is_alert
from barscreen.operators.bars import filter_post_close_deliveries, prune_bars
from barscreen.operators.kdj_state import SAVED_STATES, STATE_KEY, extend_kdj
from barscreen.operators.series import SYMBOL_KEYS, pack_series
from barscreen.operators.skew import salted_join
from barscreen.operators.watchlists import (
    SERIES_WEIGHT,
    aggregate_rule_bounds,
    usable_rules,
)
from barscreen.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    KDJ_INPUTS,
    LONG,
    TEXT,
    double_fields,
    schema_of,
)
from barscreen.session import checkpoint
from barscreen.streaming.closing_bars import drop_out_of_order_bars
from barscreen.streaming.job import StreamJob

NOTIFICATION_SCHEMA = schema_of(
    rule_id=LONG, date=DATE, watcher_id=LONG, code=TEXT, signal=TEXT, j=DOUBLE
)
_ACCEPTED_BAR_SCHEMA = schema_of(symbol=TEXT, date=DATE, **double_fields(*KDJ_INPUTS))
_HIGH_WATER_MARK_SCHEMA = schema_of(symbol=TEXT, mark=DATE)


class WatchAlerts(StreamJob):
    """Appends to ``outbox``, exactly once, each bar that triggers a rule created before it arrived.

    Rules with the same symbol and periods share one KDJ state. Each symbol has several states, too
    many for one Python call each, so they are stored in a table and updated in bulk.

    Rules are fixed when the job is constructed. Accepted bars for all symbols are stored in the
    ``bars`` table and used to backfill state for symbols or periods added at a restart. Their
    rules then trigger from the next bar onward as if they had always existed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: DataFrame, universe: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._rules = checkpoint(usable_rules(rules, universe))
        self._loosest = checkpoint(aggregate_rule_bounds(self._rules, STATE_KEY))
        self._states = self._table("states", SAVED_STATES, STATE_KEY)
        self._marks = self._table("marks", _HIGH_WATER_MARK_SCHEMA, SYMBOL_KEYS)
        if self._marks.versions.newest():
            self._catch_up()

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return filter_post_close_deliveries(feed).writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's notifications before updating states and high-water marks."""
        incoming = drop_out_of_order_bars(deliveries).join(
            self._marks.read(), "symbol", "left"
        )
        accepted = checkpoint(
            incoming.filter(isnull("mark") | (col("date") > col("mark")))
        )
        bars = pack_series(accepted, SYMBOL_KEYS, ["received_at", *KDJ_INPUTS])
        series = salted_join(
            self._loosest, bars, SYMBOL_KEYS, ["n", "m"], weight=SERIES_WEIGHT
        )
        kdj_df, states = extend_kdj(self._states.read(), series)

        signal = classify_signal(*map(col, ("j", "prev_j", "oversold", "overbought")))
        is_triggered = is_alert(signal) & (col("received_at") > col("created_at"))
        # Filter before the fan-out join: a bar that misses the loosest bounds triggers no rule.
        candidates = kdj_df.filter(is_triggered).select(
            *STATE_KEY, "date", "received_at", "j", "prev_j"
        )
        joined = salted_join(
            self._rules, candidates, STATE_KEY, ["rule_id"], weight=SERIES_WEIGHT
        )
        notifications = (
            joined.filter(is_triggered)
            .withColumn("signal", signal)
            .select(*NOTIFICATION_SCHEMA.names)
        )
        self._append_once("outbox", notifications, ["rule_id", "date"], batch_id)
        self._append_once(
            "bars", accepted.select(*_ACCEPTED_BAR_SCHEMA.names), BAR_KEY, batch_id
        )
        self._states.upsert(states)
        self._marks.upsert(accepted.groupBy("symbol").agg(F.max("date").alias("mark")))

    def result(self) -> DataFrame:
        return self._appended("outbox", NOTIFICATION_SCHEMA)

    def _catch_up(self) -> None:
        """Backfill the rules' missing or stale states up to each symbol's high-water mark."""
        states = self._states.read()
        stale_keys = checkpoint(
            self._loosest.join(self._marks.read(), "symbol")
            .join(states, list(STATE_KEY), "left")
            .filter(isnull("last_date") | (col("last_date") < col("mark")))
            .select(*STATE_KEY, "mark")
        )
        if stale_keys.isEmpty():
            return
        stored_bars = prune_bars(
            self._appended("bars", _ACCEPTED_BAR_SCHEMA), stale_keys
        )
        bars = pack_series(stored_bars, SYMBOL_KEYS, KDJ_INPUTS)
        series = salted_join(
            stale_keys, bars, SYMBOL_KEYS, ["n", "m"], weight=SERIES_WEIGHT
        )
        # Bars past the high-water mark belong to a batch that has yet to be replayed.
        committed_bars = F.filter("bars", lambda bar: bar.date <= col("mark"))
        self._states.upsert(
            extend_kdj(states, series.withColumn("bars", committed_bars)).states
        )
