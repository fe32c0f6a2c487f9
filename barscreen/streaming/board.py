"""A live board of each symbol's current signal, refreshed on every intraday update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_prepend,
    coalesce,
    col,
    count,
    element_at,
    isnull,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from barscreen.operators.bars import filter_valid_deliveries, flag_out_of_order
from barscreen.operators.kdj_state import (
    KDJ_STATE,
    advance_state,
    j_after,
    with_periods,
)
from barscreen.operators.series import SYMBOL_KEYS, pack_series
from barscreen.operators.signals import with_signal
from barscreen.operators.skew import salted_join
from barscreen.schemas import (
    ARRIVAL,
    BAR_KEY,
    DATE,
    KDJ_INPUTS,
    LONG,
    TEXT,
    TIME,
    double_fields,
    schema_of,
)
from barscreen.session import checkpoint
from barscreen.sources.versions import KeyedTable
from barscreen.streaming.signals import SignalJob

_BOARD_SCHEMA = schema_of(
    symbol=TEXT,
    date=DATE,
    received_at=TIME,
    feed_id=LONG,
    **double_fields(*KDJ_INPUTS, "j"),
    signal=TEXT,
    updates=LONG,
    settled=KDJ_STATE,
)
_BAR_COLUMNS = (*ARRIVAL, *KDJ_INPUTS)


class SignalBoard(SignalJob):
    """Maintains the ``board`` table: one row per symbol with its latest bar, J and signal.

    A delivery replaces the latest bar or starts a new one; older dates are dropped. The ``settled``
    column stores the KDJ state before the latest bar, so that bar can be recomputed.

    Every poll is processed here, and a stateful operator would send all polls of a hot symbol to
    one task. Each batch is therefore aggregated to one row per bar before merging into the board.
    """

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        not_future = col("date") <= col("received_at").cast("date")
        deliveries = filter_valid_deliveries(feed, KDJ_INPUTS).filter(not_future)
        return deliveries.writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Update the board with one micro-batch of valid deliveries."""
        board = self._board().read()
        series = _merge_with_board(_accepted_bars(deliveries, board), board)
        series = with_periods(series, self.periods)
        settled = advance_state(series, F.slice("bars", 1, size("bars") - 1))
        current = advance_state(
            settled.withColumn("settled", col("state")), F.slice("bars", -1, 1)
        )
        latest_bar = {
            name: element_at("bars", -1)[name] for name in ("date", *_BAR_COLUMNS)
        }
        j_columns = {"j": j_after(lit(1)), "prev_j": j_after(lit(0))}
        self._board().upsert(
            with_signal(current.withColumns(latest_bar | j_columns), self.band)
        )

    def result(self) -> DataFrame:
        return self._board().read().select(*BAR_KEY, "close", "j", "signal", "updates")

    def _board(self) -> KeyedTable:
        return self._table("board", _BOARD_SCHEMA, SYMBOL_KEYS)


def _accepted_bars(deliveries: DataFrame, board: DataFrame) -> DataFrame:
    """Return the latest accepted delivery and the accepted count for each new or updated bar.

    Deliveries that arrived no later than the one on the board are dropped as duplicates, which
    also makes replaying a batch idempotent.
    """
    arrival = struct(*ARRIVAL)
    existing = board.select(
        "symbol", col("date").alias("shown_date"), arrival.alias("shown")
    )
    is_newer = (arrival > col("shown")) & (col("date") >= col("shown_date"))
    new_df = salted_join(deliveries, existing, SYMBOL_KEYS, ["feed_id"], "left").filter(
        isnull("shown") | is_newer
    )
    return (
        flag_out_of_order(
            checkpoint(new_df.select(deliveries.columns).distinct()), "symbol", ARRIVAL
        )
        .filter(~col("overtaken"))
        .groupBy(*BAR_KEY)
        .agg(F.max(struct(*_BAR_COLUMNS)).alias("last"), count("*").alias("updates"))
        .select(*BAR_KEY, "last.*", "updates")
    )


def _merge_with_board(accepted: DataFrame, board: DataFrame) -> DataFrame:
    """Return each symbol's settled ``state``, all subsequent ``bars`` and its total ``updates``.

    The existing bar on the board is prepended, unless the batch's first bar replaces it.
    """
    prev_bar, bars = col("shown"), col("bars")
    existing = board.select(
        "symbol",
        struct("date", *_BAR_COLUMNS, "updates").alias("shown"),
        col("settled").alias("state"),
    )
    updates = aggregate(
        bars.updates, coalesce(prev_bar.updates, lit(0)), lambda a, b: a + b
    )
    keep_prev_bar = prev_bar.date < array_min(bars.date)
    return (
        pack_series(accepted, SYMBOL_KEYS, [*_BAR_COLUMNS, "updates"])
        .join(existing, "symbol", "left")
        .withColumn("updates", updates)
        .withColumn(
            "bars", when(keep_prev_bar, array_prepend(bars, prev_bar)).otherwise(bars)
        )
    )
