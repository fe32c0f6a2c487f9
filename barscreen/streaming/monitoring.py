"""Feed monitoring: delivery volume and inactive symbols."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lead,
    lit,
    pmod,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from barscreen.functions.clock import (
    epoch_micros,
    hour_start,
    is_partial_bar,
    timestamp_ntz_literal,
)
from barscreen.operators.bars import has_bar_key
from barscreen.schemas import DATE, FLAG, LONG, TEXT, TIME, schema_of
from barscreen.session import checkpoint
from barscreen.streaming.job import RunningTotals, StreamJob

_FAULT_TYPES = ("keyless", "unfinished", "late")
HOURLY_COUNTS_SCHEMA = schema_of(
    hour_start=TIME, deliveries=LONG, messages=LONG, **dict.fromkeys(_FAULT_TYPES, LONG)
)
ALARM_SCHEMA = schema_of(symbol=TEXT, last_seen=TIME, resumed_at=TIME)
_SEEN_MESSAGE_SCHEMA = schema_of(feed_id=LONG, first_day=DATE, last_day=DATE)
_LAST_SEEN_SCHEMA = schema_of(symbol=TEXT, last_seen=TIME, silent=FLAG)


class FeedHealthMonitor(StreamJob):
    """Counts deliveries, distinct messages and message faults per hour.

    Late rows must not be dropped, so seen IDs cannot expire under a watermark. They are stored
    outside the state store, in a table partitioned by arrival date range. Duplicates of a message
    share its arrival time, so a batch reads only the partitions that overlap its own date range.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._counts = RunningTotals(
            spark, f"{folder}/hourly_counts", HOURLY_COUNTS_SCHEMA
        )

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Count one micro-batch. IDs are saved last so a replay cannot treat them as duplicates."""
        arrival_date = col("received_at").cast("date")
        first_day, last_day = deliveries.agg(
            F.min(arrival_date), F.max(arrival_date)
        ).first()
        if first_day is None:
            return
        seen_ids = (
            self._appended("seen_messages", _SEEN_MESSAGE_SCHEMA)
            .filter((col("last_day") >= first_day) & (col("first_day") <= last_day))
            .select("feed_id", lit(True).alias("was_seen"))
            .distinct()
        )
        messages = checkpoint(
            _deduplicate_messages(deliveries).join(seen_ids, "feed_id", "left")
        )
        is_new = isnull("was_seen")
        hourly_counts = messages.groupBy("hour_start").agg(
            F.sum("copies").alias("deliveries"),
            count_if(is_new).alias("messages"),
            *[
                count_if(is_new & (col("kind") == name)).alias(name)
                for name in _FAULT_TYPES
            ],
        )
        self._counts.add(hourly_counts, batch_id)
        bounds = {"first_day": lit(first_day), "last_day": lit(last_day)}
        new_ids = messages.filter(is_new).select("feed_id").withColumns(bounds)
        new_ids.write.partitionBy(*bounds).parquet(
            f"{self.folder}/seen_messages", mode="append"
        )

    def result(self) -> DataFrame:
        return self._counts.read()


def _deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Return one row per message with its arrival hour, fault type (if any) and delivery count."""
    received_at = col("received_at")
    fault_type = (
        when(~has_bar_key(), "keyless")
        .when(is_partial_bar(col("date"), received_at), "unfinished")
        .when(received_at.cast("date") > col("date"), "late")
    )
    classified = deliveries.withColumns(
        {"hour_start": hour_start(received_at), "kind": fault_type}
    )
    return classified.groupBy("feed_id", "hour_start", "kind").agg(
        count("*").alias("copies")
    )


class SilentSymbolMonitor(StreamJob):
    """Writes to the ``alarms`` table whenever a symbol is inactive for longer than ``timeout``.

    The latest arrival in the feed serves as the current time. An alarm is raised as soon as the
    timeout is exceeded, and its ``resumed_at`` is set if the symbol's deliveries resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        timeout: timedelta = timedelta(hours=240),
    ) -> None:
        super().__init__(spark, folder)
        self._limit = timeout
        self._alarms = self._table("alarms", ALARM_SCHEMA, ["symbol", "last_seen"])
        self._last_seen = self._table("last_seen", _LAST_SEEN_SCHEMA, ["symbol"])

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return feed.select("symbol", "received_at").writeStream.foreachBatch(self.apply)

    def apply(self, deliveries: DataFrame, batch_id: int) -> None:
        """Raise and resolve alarms for one micro-batch, writing them before updating the state."""
        (now,) = deliveries.agg(F.max("received_at")).first()
        if now is None:
            return
        stored = self._last_seen.read().withColumnRenamed("silent", "was_silent")
        last_seen = col("last_seen")
        resumed_at = col("resumed_at")
        symbol_window = Window.partitionBy("symbol")
        is_stored = isnotnull("was_silent")
        stored_last_seen = F.max(when(is_stored, last_seen)).over(symbol_window)
        silent = coalesce(resumed_at, timestamp_ntz_literal(now)) > last_seen + lit(
            self._limit
        )
        has_changed = resumed_at.isNotNull() | ~col("silent").eqNullSafe(
            col("was_silent")
        )
        updates = checkpoint(
            self._signs_of_life(deliveries)
            .unionByName(stored, allowMissingColumns=True)
            .withColumn("known_until", stored_last_seen)
            .filter(
                is_stored | isnull("known_until") | (last_seen > col("known_until"))
            )
            .withColumn(
                "resumed_at", lead(last_seen).over(symbol_window.orderBy(last_seen))
            )
            .withColumn("silent", silent)
            .filter(has_changed & (col("silent") | resumed_at.isNull()))
        )
        self._alarms.upsert(updates.filter("silent"))
        self._last_seen.upsert(updates.filter(resumed_at.isNull()))

    def result(self) -> DataFrame:
        return self._alarms.read()

    def _signs_of_life(self, deliveries: DataFrame) -> DataFrame:
        """Return each symbol's first and last arrival in each timeout-sized time bucket.

        No gap within a bucket can exceed the timeout, so a hot symbol's other rows are dropped
        before the window functions run.
        """
        micros = epoch_micros(col("received_at"))
        bucket_start = micros - pmod(
            micros, lit(self._limit // timedelta(microseconds=1))
        )
        return (
            deliveries.dropna(subset="symbol")
            .groupBy("symbol", bucket_start)
            .agg(array(F.min("received_at"), F.max("received_at")).alias("ends"))
            .select("symbol", explode(array_distinct("ends")).alias("last_seen"))
        )
