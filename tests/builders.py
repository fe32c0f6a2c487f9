"""Builders for small test inputs. All codes, names and prices are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barscreen import schemas
from barscreen.operators.listings import stack_listings
from barscreen.settings import Periods
from tests.compare import INPUT_TABLES

HighLowClose = tuple[float | None, float | None, float | None]

BARS_SCHEMA = schemas.schema_of(
    symbol=schemas.TEXT, date=schemas.DATE, **schemas.double_fields(*schemas.KDJ_INPUTS)
)

# With these periods, J is the position of the close within the bar's high-low range; see with_j.
UNSMOOTHED_PERIODS = Periods(1, 1)

# (high, low, close) for a stock that rises, falls and rebounds, triggering BUY on the last bar.
DIP_PRICES = [
    (11, 9, 10),
    (12, 10, 11),
    (13, 11, 12),
    (14, 12, 13),
    (15, 13, 14),
    (14, 12, 12),
    (13, 11, 11),
    (12, 10, 10),
    (11, 9, 10),
    (10, 8, 8),
    (9, 7, 7),
    (9, 7, 8),
]
PEAK_PRICES = [(22 - low, 22 - high, 22 - close) for high, low, close in DIP_PRICES]
# Edge cases for a three-bar window: a series with a flat stretch, and one with null prices.
FLAT_PRICES = [
    (12, 8, 10),
    (12, 9, 11),
    *[(10, 10, 10)] * 4,
    (14, 10, 13),
    (14, 12, 14),
]
PRICES_WITH_NULLS = [
    (12, 8, 10),
    (13, 9, 12),
    (14, 10, 11),
    (14, None, 12),
    (15, 11, 14),
    (16, 12, 15),
    (16, 13, None),
    (17, 13, 16),
]


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=day_number - 1)


def at(day_number: int, time_of_day: str = "16:00") -> datetime:
    return datetime.combine(day(day_number), time.fromisoformat(time_of_day))


def bar(day_number: int, prices: HighLowClose = (11, 9, 10), **fields: object) -> dict:
    high, low, close = prices
    ohlc = {"open": close, "high": high, "low": low, "close": close}
    return {
        "date": day(day_number),
        **ohlc,
        "volume": 1,
        "amount": 1,
        "turnover": 1,
        **fields,
    }


def series(prices: Sequence[HighLowClose], **fields: object) -> list[dict]:
    """Build consecutive daily bars starting on day 1, setting ``fields`` on each."""
    return [
        bar(day_number, hlc, **fields) for day_number, hlc in enumerate(prices, start=1)
    ]


def with_j(j: float | None, close: float = 100) -> HighLowClose:
    """Return prices that produce the given J under ``UNSMOOTHED_PERIODS``.

    If ``j`` is None, return flat prices, which leave J unchanged.
    """
    return (close, close, close) if j is None else (close + 100 - j, close - j, close)


def create_bars_with_j(
    spark: SparkSession, **symbols: Sequence[float | tuple | None]
) -> DataFrame:
    """Create daily bars for each symbol, starting on day 1, from J values or (J, close) tuples."""
    rows = []
    for symbol, bar_specs in symbols.items():
        prices = [
            with_j(*spec) if isinstance(spec, tuple) else with_j(spec)
            for spec in bar_specs
        ]
        rows += series(prices, symbol=symbol)
    return create_df(spark, rows)


def deliveries(rows: Iterable[dict]) -> list[dict]:
    """Convert bars to feed messages, defaulting ``received_at`` to 15:30 on the bar's date."""
    return [
        {
            "feed_id": feed_id,
            "received_at": datetime.combine(row["date"], time(15, 30)),
            **row,
        }
        for feed_id, row in enumerate(rows)
    ]


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = BARS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from dicts; missing fields become null and extra fields are dropped."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def create_feed_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, deliveries(rows), schemas.BAR_FEED)


def listing_rows(
    shanghai_codes: Sequence[str | None], shenzhen_codes: Sequence[str | None]
) -> dict:
    def build_rows(codes: Sequence[str | None], prefix: str) -> list[dict]:
        return [
            {
                "ordinal": ordinal,
                f"{prefix}_code": code,
                f"{prefix}_name": f"{prefix} {ordinal}",
            }
            for ordinal, code in enumerate(codes)
        ]

    return {
        "sh_listing": build_rows(shanghai_codes, "security"),
        "sz_listing": build_rows(shenzhen_codes, "a_share"),
    }


def create_listings_df(
    spark: SparkSession,
    shanghai_codes: Sequence[str | None],
    shenzhen_codes: Sequence[str | None],
) -> DataFrame:
    rows = listing_rows(shanghai_codes, shenzhen_codes)
    return stack_listings(
        create_df(spark, rows["sh_listing"], schemas.SH_LISTING),
        create_df(spark, rows["sz_listing"], schemas.SZ_LISTING),
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        table = create_arrow_table(tables.get(name, []), getattr(schemas, name.upper()))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}
