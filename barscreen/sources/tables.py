"""Readers for the input tables, stored in a folder with one Parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barscreen import schemas
from barscreen.operators.listings import stack_listings
from barscreen.sources.files import escape_glob


@dataclass(frozen=True)
class Tables:
    """Reads ``{folder}/{table}.parquet`` with the table's declared schema."""

    spark: SparkSession
    folder: str

    @property
    def feed(self) -> DataFrame:
        """All versions of every daily bar delivered by the quote provider."""
        return self._read("bar_feed", schemas.BAR_FEED)

    @property
    def stored_bars(self) -> DataFrame:
        """Bars saved by previous runs, including duplicates."""
        return self._read("stored_bars", schemas.STORED_BARS)

    @property
    def cache_files(self) -> DataFrame:
        """An archived CSV folder, with one row per file."""
        return self._read("cache_files", schemas.CACHE_FILES)

    @property
    def sh_listing(self) -> DataFrame:
        """Shanghai stock listings, with English or the exchange's original column names."""
        return self.spark.read.parquet(self._path("sh_listing"))

    @property
    def sz_listing(self) -> DataFrame:
        """Shenzhen stock listings, with English or the exchange's original column names."""
        return self.spark.read.parquet(self._path("sz_listing"))

    @property
    def listings(self) -> DataFrame:
        """The union of both exchanges' listings, normalized to a common schema."""
        return stack_listings(self.sh_listing, self.sz_listing)

    @property
    def watch_rules(self) -> DataFrame:
        """User-defined alert rules."""
        return self._read("watch_rules", schemas.WATCH_RULES)

    @property
    def trading_days(self) -> DataFrame:
        """The exchanges' trading calendar."""
        return self._read("trading_days", schemas.TRADING_DAYS)

    @property
    def provider_answers(self) -> DataFrame:
        """Recorded quote service responses, with one row per call."""
        return self._read("provider_answers", schemas.PROVIDER_ANSWERS)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table))

    def _path(self, table: str) -> str:
        return escape_glob(f"{self.folder}/{table}.parquet")
