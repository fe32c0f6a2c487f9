"""Exchange-local time helpers. Timestamps are naive, so the session time zone has no effect."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    hour,
    lit,
    make_dt_interval,
    timestamp_diff,
)

from barscreen.settings import MARKET_CLOSE

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime."""
    if timestamp.tzinfo is not None:
        raise ValueError(
            f"give exchange-local time without a zone, got {timestamp.isoformat()}"
        )
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def is_after_close(timestamp: datetime) -> bool:
    """Return whether the market has closed. The exact closing time counts as trading time."""
    return timestamp.time() > MARKET_CLOSE


def is_partial_bar(trade_date: Column, received_at: Column) -> Column:
    """Return whether a bar arrived at or before its session's close, so it may not be final."""
    close_offset = datetime.combine(_EPOCH, MARKET_CLOSE) - _EPOCH
    return received_at <= trade_date.cast("timestamp_ntz") + lit(close_offset)


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour, avoiding the time zone conversion in ``date_trunc``."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the epoch, preserving sort order."""
    return timestamp_diff("MICROSECOND", timestamp_ntz_literal(_EPOCH), timestamp)


def format_request_date(request_date: Column) -> Column:
    """Format a date as ``yyyyMMdd`` for the quote provider."""
    return date_format(request_date, "yyyyMMdd")
