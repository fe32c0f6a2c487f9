"""Base class and shared helpers for the streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from barscreen.schemas import LONG, schema_of
from barscreen.sources.files import HadoopFolder, escape_glob
from barscreen.sources.versions import KeyedTable, empty_dataframe


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in ``folder`` and holds no state in memory.

    Restarting with the same folder resumes from the checkpoint. Replaying a batch after a failure
    is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the writer that processes a stream of deliveries."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger every ``interval`` if one is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(feed).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.trigger(**trigger).start()

    def _table(self, name: str, schema: StructType, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.folder}/{name}", schema, keys)

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        """Read one of the job's append-only Parquet tables, which is empty until first written."""
        path = f"{self.folder}/{name}"
        if not HadoopFolder(self.spark, path).exists():
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(escape_glob(path))
            .select(*schema.names)
        )

    def _append_once(
        self, name: str, df: DataFrame, keys: Sequence[str], batch_id: int
    ) -> None:
        """Append a batch to a table idempotently, skipping rows written by an earlier attempt."""
        partition = f"{name}/batch={batch_id}"
        new_rows = df.join(
            self._appended(partition, df.schema), list(keys), "left_anti"
        )
        new_rows.select(df.columns).write.parquet(
            f"{self.folder}/{partition}", "append"
        )


class RunningTotals:
    """A table of running sums, keyed by the first column, that applies each batch exactly once."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._key, *self._sums = schema.names
        table_schema = StructType([*schema, *schema_of(batch_id=LONG)])
        self._table = KeyedTable(spark, folder, table_schema, [self._key])

    def add(self, increments: DataFrame, batch_id: int) -> None:
        """Add ``increments``, one row per key, skipping keys that already include this batch."""
        existing = self._table.read().select(self._key, struct("*").alias("before"))
        sums = {
            name: col(name) + coalesce(f"before.{name}", lit(0)) for name in self._sums
        }
        self._table.upsert(
            increments.join(existing, self._key, "left")
            .filter(isnull("before") | (col("before.batch_id") < batch_id))
            .withColumns({**sums, "batch_id": lit(batch_id).cast("long")})
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop("batch_id")
