"""Bar and KDJ history updated incrementally from the feed, including late bars and corrections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, date_sub, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from barscreen.operators.bars import prune_bars, filter_valid_deliveries
from barscreen.operators.dedupe import latest_per_key
from barscreen.operators.kdj_state import (
    SAVED_STATES,
    extend_kdj,
    recover_states,
    with_periods,
)
from barscreen.operators.series import SYMBOL_KEYS, pack_series
from barscreen.schemas import (
    ARRIVAL,
    BAR_FEED,
    BAR_KEY,
    BAR_VALUES,
    KDJ_LINES,
    double_fields,
    schema_of,
)
from barscreen.session import checkpoint
from barscreen.settings import DEFAULT_PERIODS, Periods
from barscreen.streaming.job import StreamJob

_VERSIONED_BAR_SCHEMA = StructType([*BAR_FEED, *schema_of(**double_fields(*KDJ_LINES))])
_LATEST_STATE_SCHEMA = StructType(
    [*SAVED_STATES, *schema_of(newest=_VERSIONED_BAR_SCHEMA)]
)
_DELIVERY_COLUMNS = (*ARRIVAL, *BAR_VALUES)
# Lookback needed for a full price range window, allowing for weekends, holidays and flat days.
_LOOKBACK_DAYS_PER_BAR = 5


class LiveHistory(StreamJob):
    """Maintains the ``history`` table with the bars and KDJ of all deliveries received so far.

    Each row records its source delivery, so deliveries may arrive out of order. The ``tips`` table
    stores each symbol's latest bar and the KDJ state before it, so updates to that bar and later
    bars need no history scan. An older bar affects the KDJ of all subsequent bars, so its symbol is
    recomputed from just before that bar. In both cases, only changed rows are written.

    ``periods`` must not change between runs that use the same folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, periods: Periods = DEFAULT_PERIODS
    ) -> None:
        super().__init__(spark, folder)
        self._periods = periods
        self._history = self._table("history", _VERSIONED_BAR_SCHEMA, BAR_KEY)
        self._tips = self._table("tips", _LATEST_STATE_SCHEMA, SYMBOL_KEYS)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return filter_valid_deliveries(feed).writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of valid deliveries into ``history``, then update ``tips``."""
        states, stored = self._starting_points(deliveries)
        version = struct(*ARRIVAL, *KDJ_LINES)
        stored = stored.select(*BAR_KEY, *_DELIVERY_COLUMNS, version.alias("as_stored"))
        combined = stored.unionByName(deliveries, allowMissingColumns=True)
        merged = latest_per_key(
            combined, BAR_KEY, ARRIVAL, [*_DELIVERY_COLUMNS, "as_stored"]
        )
        series = pack_series(merged, SYMBOL_KEYS, [*_DELIVERY_COLUMNS, "as_stored"])
        kdj_df, settled = extend_kdj(
            states, with_periods(series, self._periods), last_is_open=True
        )
        self._history.upsert(kdj_df.filter(~version.eqNullSafe(col("as_stored"))))
        latest_bar = max_by(struct(*_VERSIONED_BAR_SCHEMA.names), "date").alias(
            "newest"
        )
        self._tips.upsert(
            settled.join(kdj_df.groupBy("symbol").agg(latest_bar), "symbol")
        )

    def result(self) -> DataFrame:
        return self._history.read().select(*BAR_KEY, *BAR_VALUES, *KDJ_LINES)

    def _starting_points(self, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return a state preceding each symbol's bars in the batch, and stored bars after it."""
        min_dates = deliveries.groupBy("symbol").agg(F.min("date").alias("earliest"))
        saved = checkpoint(min_dates.join(self._tips.read(), "symbol"))
        is_late = coalesce(col("earliest") <= col("last_date"), lit(False))
        in_order = saved.filter(~is_late)
        late = saved.filter(is_late).select("symbol", "earliest")
        states = in_order.select(*SAVED_STATES.names)
        stored = in_order.select("newest.*")
        if late.isEmpty():
            return states, stored

        lookback_start = date_sub("earliest", _LOOKBACK_DAYS_PER_BAR * self._periods.n)
        lookback_bars = self._stored_from(late.withColumn("start_date", lookback_start))
        prior_bars = lookback_bars.filter(col("date") < col("earliest"))
        recovered = checkpoint(recover_states(prior_bars, self._periods))
        # A symbol with no RSV in the lookback window is recomputed from its first bar.
        resume_on = coalesce(
            date_add("last_date", 1), lit(date.min.isoformat()).cast("date")
        )
        to_recompute = late.join(recovered, "symbol", "left").withColumn(
            "start_date", resume_on
        )
        bars = self._stored_from(to_recompute.select("symbol", "start_date")).select(
            stored.columns
        )
        return states.unionByName(recovered), stored.union(bars)

    def _stored_from(self, start_dates: DataFrame) -> DataFrame:
        bars = self._history.read(prune=lambda df: prune_bars(df, start_dates))
        return bars.join(start_dates, "symbol").filter(col("date") >= col("start_date"))
