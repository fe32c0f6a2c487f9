"""Market conventions and configurable indicator settings."""

from dataclasses import dataclass
from datetime import date, time

# Closing time of both exchanges, backfill start date, and the provider's identifier for
# forward-adjusted prices.
MARKET_CLOSE = time(15, 0)
BACKFILL_START = date(1991, 1, 1)
PRICE_ADJUSTMENT = "qfq"

SHANGHAI, SHENZHEN = "sh", "sz"
BUY, SELL, HOLD = "BUY", "SELL", "HOLD"


@dataclass(frozen=True)
class Periods:
    """KDJ periods: the lookback window is ``n`` bars, and K and D are smoothed with weight 1/m."""

    n: int = 9
    m: int = 3

    def __post_init__(self) -> None:
        if self.n < 1 or self.m < 1:
            raise ValueError(f"n and m must be at least 1, got n={self.n}, m={self.m}")


@dataclass(frozen=True)
class Band:
    """J thresholds below which a stock is oversold and above which it is overbought."""

    oversold: float = 20
    overbought: float = 80

    def __post_init__(self) -> None:
        if not self.oversold < self.overbought:
            raise ValueError(
                f"oversold must be below overbought, got {self.oversold} and {self.overbought}"
            )


DEFAULT_PERIODS = Periods()
DEFAULT_BAND = Band()
