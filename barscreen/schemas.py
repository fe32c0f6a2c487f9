"""Schema definitions for the input tables and the bar history."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

BAR_VALUES = ("open", "high", "low", "close", "volume", "amount", "turnover")
KDJ_INPUTS = ("high", "low", "close")
KDJ_LINES = ("k", "d", "j")
BAR_KEY = ("symbol", "date")
HISTORY_KEY = ("code", "date")
ARRIVAL = ("received_at", "feed_id")


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def double_fields(*names: str) -> dict[str, DataType]:
    """Map each column name to ``DoubleType``, for unpacking into :func:`schema_of`."""
    return dict.fromkeys(names, DOUBLE)


BAR_FEED = schema_of(
    feed_id=LONG, symbol=TEXT, date=DATE, **double_fields(*BAR_VALUES), received_at=TIME
)
STORED_BARS = schema_of(
    row_id=LONG, code=TEXT, date=DATE, **double_fields(*BAR_VALUES, *KDJ_LINES)
)
CACHE_FILES = schema_of(file_name=TEXT, content=TEXT)
SH_LISTING = schema_of(ordinal=LONG, security_code=TEXT, security_name=TEXT)
SZ_LISTING = schema_of(
    ordinal=LONG, a_share_code=TEXT, a_share_name=TEXT, industry=TEXT
)
WATCH_RULES = schema_of(
    rule_id=LONG,
    watcher_id=LONG,
    code=TEXT,
    n=INT,
    m=INT,
    oversold=DOUBLE,
    overbought=DOUBLE,
    created_at=TIME,
)
TRADING_DAYS = schema_of(trade_date=DATE)
PROVIDER_ANSWERS = schema_of(
    answer_id=LONG,
    symbol=TEXT,
    adjust=TEXT,
    error=TEXT,
    bars=ArrayType(schema_of(date=DATE, **double_fields(*BAR_VALUES))),
)

HISTORY = schema_of(code=TEXT, date=DATE, **double_fields(*BAR_VALUES, *KDJ_LINES))
SIGNALS = schema_of(symbol=TEXT, date=DATE, **double_fields(*KDJ_LINES), signal=TEXT)
