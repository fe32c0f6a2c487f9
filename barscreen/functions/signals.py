"""Trading signal rules based on J, and alert message formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, isnan, printf, when

from barscreen.settings import BUY, DEFAULT_BAND, HOLD, SELL, Band

# Alert templates, with full-width punctuation: "J has bottomed out and is rising", "J has peaked
# and is falling", and the report line "stock code, signal type, message".
BUY_MESSAGE = "%s J值触底回升：%.2f"
SELL_MESSAGE = "%s J值见顶回落：%.2f"
REPORT_LINE = "股票代码：%s，信号类型：%s，%s"

OVERSOLD, OVERBOUGHT = "oversold", "overbought"


def classify_signal(
    j: Column,
    prev_j: Column,
    oversold: Column | float = DEFAULT_BAND.oversold,
    overbought: Column | float = DEFAULT_BAND.overbought,
) -> Column:
    """Return BUY if J is oversold and not falling, SELL if it is overbought and not rising,
    and HOLD otherwise, including when J is missing on either bar."""
    is_buy = (j < oversold) & (prev_j <= j)
    is_sell = (j > overbought) & (prev_j >= j) & ~isnan(prev_j)
    return when(is_buy, BUY).when(is_sell, SELL).otherwise(HOLD)


def is_alert(signal: Column) -> Column:
    """Return whether the signal is BUY or SELL."""
    return signal.isin(BUY, SELL)


def is_hit(signal: Column, forward_return: Column) -> Column:
    """Return whether the forward return matches the alert's direction, or null if unknown."""
    return when(signal == BUY, forward_return > 0).when(
        signal == SELL, forward_return < 0
    )


def round_j(j: Column) -> Column:
    """Round J to six decimals so floating-point noise does not affect ties or zones."""
    return F.round(j, 6)


def zone(j: Column, band: Band = DEFAULT_BAND) -> Column:
    """Classify J as ``oversold`` or ``overbought``, or return null within the band."""
    rounded_j = round_j(j)
    return when(rounded_j < band.oversold, OVERSOLD).when(
        rounded_j > band.overbought, OVERBOUGHT
    )


def format_alert_message(signal: Column, trade_date: Column, j: Column) -> Column:
    """Format the alert message, or return null for HOLD."""
    template = when(signal == BUY, BUY_MESSAGE).when(signal == SELL, SELL_MESSAGE)
    return printf(template, trade_date.cast("string"), j)


def format_report_line(code: Column, signal: Column, message: Column) -> Column:
    """Format one line of the daily report."""
    return format_string(REPORT_LINE, code, signal, message)
