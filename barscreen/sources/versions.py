"""Append-only versioned outputs in plain Parquet or text, with no table format required.

Every write goes to a new ``version=...`` folder and is committed once Spark writes its
``_SUCCESS`` marker. A job can therefore read a table while writing to it, a failed write has no
effect, and nothing is overwritten or deleted. Each output supports one writer at a time.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, col, isnull, lit, pmod
from pyspark.sql.types import StructType

from barscreen.operators.bars import prune_bars
from barscreen.operators.dedupe import latest_per_key
from barscreen.schemas import HISTORY, HISTORY_KEY, INT, LONG, schema_of
from barscreen.sources.files import HadoopFolder, escape_glob

# A version is either a full snapshot or a delta on top of earlier versions.
_FULL, _CHANGES = "full", "changes"
# Versions are grouped into era folders, so finding the live ones avoids listing every version.
_VERSIONS_PER_ERA = 256
_SMALL_CHANGES_BYTES = 8 << 20
_BUCKET_FOLDERS = schema_of(buckets=INT, bucket=INT)

MOST_LIVE_VERSIONS = 16


class Version(NamedTuple):
    """A committed write that covers versions ``since`` through ``number``, inclusive."""

    path: str
    number: int
    since: int
    kind: str


class VersionLog:
    """The log of committed writes to one output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = HadoopFolder(spark, folder)
        self.uri = self._folder.uri
        if next(self._folder.find("version=*"), None):
            raise ValueError(
                f"{self.uri} has the layout of barscreen 0.1, which is no longer read"
            )

    def newest(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return next((version.number for version in self._before(math.inf)), 0)

    def add(
        self,
        writer: DataFrameWriter,
        kind: str = _FULL,
        number: int = 0,
        since: int = 0,
    ) -> str:
        """Write a new version, using the next number by default, and return its path."""
        number = number or self.newest() + 1
        name = f"version={number:08d}-{uuid.uuid4().hex[:8]}-{since or number}-{kind}"
        path = f"{self.uri}/era={number // _VERSIONS_PER_ERA:06d}/{name}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").save(
            path
        )
        return path

    def live(self) -> list[Version]:
        """Return the versions that make up the current snapshot, oldest first."""
        live = []
        while not live or live[0].kind != _FULL:
            version = next(self._before(live[0].since if live else math.inf), None)
            if version is None:
                break
            live.insert(0, version)
        return live

    def superseded(self) -> list[str]:
        """Return the paths that new readers no longer need. Cleanup is left to the owner."""
        return sorted(
            version.path for version in set(self._before(math.inf)) - set(self.live())
        )

    def _before(self, limit: float) -> Iterator[Version]:
        """Yield versions numbered below ``limit``, newest first, listing era folders lazily."""
        for era in self._folder.find("era=*"):
            if int(era.removeprefix("era=")) * _VERSIONS_PER_ERA < limit:
                for name in self._folder.find(f"{era}/version=*"):
                    number, _, since, kind = name.removeprefix("version=").split("-")
                    if int(number) < limit and self._folder.exists(
                        f"{era}/{name}/_SUCCESS"
                    ):
                        yield Version(
                            f"{self.uri}/{era}/{name}", int(number), int(since), kind
                        )


class KeyedTable:
    """A merge-on-read Parquet table that resolves each key to its latest version.

    The cost of an upsert is proportional to the rows it changes. Above ``most_versions`` live
    versions, the newest ones of similar size are compacted, so a row is rewritten a logarithmic
    number of times. A ``bucketed`` table is hash-partitioned by its first key column, with one
    folder per shuffle partition; input rows should already be partitioned by that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        most_versions: int = MOST_LIVE_VERSIONS,
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.versions = VersionLog(spark, folder)
        self._schema, self._keys = schema, list(keys)
        self._most_versions = most_versions
        self._bucketed = bucketed

    def read(
        self,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
        values: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the current snapshot, isolated from later writes. A missing folder reads as empty.

        ``prune`` filters rows by key before versions are merged, keeping them out of the merge's
        shuffle. Use it for joins and limits; Spark pushes down plain filters itself. Spark cannot
        prune unused columns here, so pass ``values`` to read only some of the non-key columns.
        """
        live = self.versions.live()
        columns = self._schema.names if values is None else [*self._keys, *values]
        return self._merged(
            live, lambda df: prune(df).select(*columns, "written")
        ).select(*columns)

    def lookup(self, key: object) -> DataFrame:
        """Return the current rows whose first key is ``key``. Bucketed tables scan one bucket."""
        return self._latest(self.read_versions(key)).select(*self._schema.names)

    def read_versions(self, key: object = None) -> DataFrame:
        """Scan the live versions unmerged. A key's current row has the highest ``written``."""
        return self._scan(self.versions.live(), key)

    def upsert(self, rows: DataFrame) -> None:
        """Atomically insert or update ``rows``, which must be unique by key."""
        self._write(rows, _CHANGES)
        if len(live := self.versions.live()) > self._most_versions:
            sizes = [self._size(version) for version in live]
            count = 2
            while count < len(live) and sizes[-count - 1] <= 2 * sum(sizes[-count:]):
                count += 1
            self._fold(live[-count:])

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which must be unique by key."""
        self._write(rows, _FULL)

    def compact(self) -> None:
        """Rewrite the table as a single version, so that reads need no merge."""
        if live := self.versions.live():
            self._fold(live)

    def _write(self, rows: DataFrame, kind: str) -> None:
        number = self.versions.newest() + 1
        versioned_df = rows.withColumn("written", lit(number).cast(LONG))
        self.versions.add(self._writer(versioned_df), kind, number)

    def _fold(self, versions: list[Version]) -> None:
        rows = self._latest(self._scan(versions).repartition(self._keys[0]))
        self.versions.add(self._writer(rows), versions[0].kind, since=versions[0].since)

    def _merged(
        self, live: list[Version], prune: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self._bucketed and len(live) > 2:
            if sum(map(self._size, live[1:])) >= self._size(live[0]):
                return self._merged_in_one_pass(prune(self._scan(live)), live[0])
        base = prune(self._scan(live[:1]))
        if len(live) <= 1:
            return base
        deltas = prune(self._scan(live[1:]))
        current = deltas if len(live) == 2 else self._latest(deltas)
        if (
            "date" in self._keys[1:]
            and sum(map(self._size, live[1:])) > _SMALL_CHANGES_BYTES
        ):
            # These deltas will not be broadcast, so bars older than all of them bypass the join.
            start_dates = deltas.select(self._keys[0], col("date").alias("start_date"))
            current = current.unionByName(
                prune_bars(base, start_dates, self._keys[0], "left_anti")
            )
            base = prune_bars(base, start_dates, self._keys[0])
        return current.unionByName(
            base.join(deltas.select(*self._keys), self._keys, "left_anti")
        )

    def _merged_in_one_pass(self, rows: DataFrame, base: Version) -> DataFrame:
        """Merge in one shuffle when the deltas exceed the base, as most rows are shuffled anyway.

        Including the base at most doubles the shuffle size, so the partition count is doubled. The
        result stays partitioned by the first key column.
        """
        # Follow join semantics: null keys never match, so deltas cannot replace such base rows.
        has_null_key = array_contains(array(*map(isnull, self._keys)), True)
        unmatched = has_null_key & (col("written") <= base.number)
        num_partitions = 2 * int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        flagged = rows.repartition(num_partitions, self._keys[0]).withColumn(
            "unmatched", unmatched
        )
        return self._latest(flagged, "unmatched")

    def _latest(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        keys = [*self._keys, *extra_keys]
        value_columns = [name for name in rows.columns if name not in keys]
        return latest_per_key(rows, keys, ["written"], value_columns)

    def _scan(self, versions: list[Version], key: object = None) -> DataFrame:
        file_schema = StructType([*self._schema, *schema_of(written=LONG)])
        if not versions:
            return empty_dataframe(self.spark, file_schema)
        reader = self.spark.read.schema(StructType([*file_schema, *_BUCKET_FOLDERS]))
        paths = [escape_glob(version.path) for version in versions]
        rows = reader.option("basePath", self.versions.uri).parquet(*paths)
        if key is not None:
            rows = rows.filter(col(self._keys[0]) == key)
            if self._bucketed:
                rows = rows.filter(col("bucket") == pmod(F.hash(lit(key)), "buckets"))
        return rows.select(*file_schema.names)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = rows.select(*self._schema.names, "written")
        bucket_cols = {}
        if self._bucketed:
            count = lit(int(self.spark.conf.get("spark.sql.shuffle.partitions")))
            bucket_cols = {
                "buckets": count,
                "bucket": pmod(F.hash(self._keys[0]), count),
            }
        # Sorting lets Parquet statistics skip all but a few pages in a point lookup.
        sorted_df = rows.withColumns(bucket_cols).sortWithinPartitions(
            *bucket_cols, *self._keys
        )
        return sorted_df.write.partitionBy(*bucket_cols).format("parquet")

    def _size(self, version: Version) -> int:
        return HadoopFolder(self.spark, version.path).size()


def history_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of bars and their K, D and J values, keyed by code and date."""
    return KeyedTable(spark, folder, HISTORY, HISTORY_KEY, bucketed=True)


def publish(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as a new version of ``folder`` and return a DataFrame that reads it."""
    spark = rows.sparkSession
    path = VersionLog(spark, folder).add(rows.write.format("parquet"))
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version that :func:`publish` wrote to ``folder``."""
    versions = VersionLog(spark, folder).live()
    if not versions:
        raise FileNotFoundError(f"nothing has been published to {folder}")
    return spark.read.parquet(escape_glob(versions[-1].path))


def publish_lines(rows: DataFrame, folder: str) -> str:
    """Write the ``line`` column as UTF-8 text to a new version of ``folder``; return its path."""
    return VersionLog(rows.sparkSession, folder).add(
        rows.select("line").write.format("text")
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are optimized away."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).filter(lit(False))
