"""Streaming jobs that compute signals and market breadth from closing bars."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide
from pyspark.sql.streaming import DataStreamWriter

from barscreen.operators.bars import filter_post_close_deliveries
from barscreen.operators.breadth import alert_counts
from barscreen.operators.kdj_state import (
    SAVED_STATES,
    STATE_KEY,
    extend_kdj,
    with_periods,
)
from barscreen.operators.series import SYMBOL_KEYS, pack_series
from barscreen.operators.signals import with_signal
from barscreen.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    KDJ_INPUTS,
    LONG,
    SIGNALS,
    schema_of,
)
from barscreen.settings import DEFAULT_BAND, DEFAULT_PERIODS, Band, Periods
from barscreen.streaming.closing_bars import drop_out_of_order_bars
from barscreen.streaming.job import RunningTotals, StreamJob

_DAILY_TOTALS_SCHEMA = schema_of(
    date=DATE, symbols=LONG, buys=LONG, sells=LONG, with_j=LONG, sum_j=DOUBLE
)


class SignalJob(StreamJob):
    """A job that classifies bars. ``periods`` must not change between runs that share a folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        periods: Periods = DEFAULT_PERIODS,
        band: Band = DEFAULT_BAND,
    ) -> None:
        super().__init__(spark, folder)
        self.periods, self.band = periods, band


class ClosingBarJob(SignalJob):
    """Base class for jobs that process the KDJ and signal of each accepted closing bar.

    A bar is accepted only if it is dated after every bar already received for its symbol. Each
    symbol has a fixed-size state in the ``states`` table. State never expires, since a suspended
    stock resumes where it stopped. Each batch updates all of its symbols in bulk.
    """

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return filter_post_close_deliveries(feed).writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Record one micro-batch's signals before updating the state table."""
        state_table = self._table("states", SAVED_STATES, STATE_KEY)
        series = pack_series(
            drop_out_of_order_bars(deliveries), SYMBOL_KEYS, KDJ_INPUTS
        )
        kdj_df, states = extend_kdj(
            state_table.read(), with_periods(series, self.periods)
        )
        self.record(with_signal(kdj_df, self.band).select(*SIGNALS.names), batch_id)
        state_table.upsert(states)

    @abstractmethod
    def record(self, signals: DataFrame, batch_id: int) -> None:
        """Write the output for a batch's signals. Implementations must be idempotent."""


class SignalLog(ClosingBarJob):
    """Appends each accepted closing bar's KDJ and signal to the ``signals`` table exactly once."""

    def record(self, signals: DataFrame, batch_id: int) -> None:
        self._append_once("signals", signals, BAR_KEY, batch_id)

    def result(self) -> DataFrame:
        return self._appended("signals", SIGNALS)


class LiveBreadth(ClosingBarJob):
    """Maintains the bar count, alert counts and mean J for each day.

    A bar counts toward its own date however late it arrives, so no day is ever finalized by a
    watermark. Totals are stored in the ``daily_counts`` table rather than the state store.
    """

    def record(self, signals: DataFrame, batch_id: int) -> None:
        increments = signals.groupBy("date").agg(
            count("*").alias("symbols"),
            *alert_counts(),
            count("j").alias("with_j"),
            coalesce(F.sum("j"), lit(0.0)).alias("sum_j"),
        )
        self._totals().add(increments, batch_id)

    def result(self) -> DataFrame:
        mean_j = try_divide("sum_j", "with_j").alias("mean_j")
        return self._totals().read().select("date", "symbols", "buys", "sells", mean_j)

    def _totals(self) -> RunningTotals:
        return RunningTotals(
            self.spark, f"{self.folder}/daily_counts", _DAILY_TOTALS_SCHEMA
        )
