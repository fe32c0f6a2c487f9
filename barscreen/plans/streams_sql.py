"""DuckDB SQL for the final results of :mod:`barscreen.plans.streams`."""

from barscreen.plans.common_sql import finite, with_signal
from barscreen.plans.indicators_sql import BARS_WITH_KDJ
from barscreen.plans.watchlists_sql import rule_signals


def _in_arrival_order(predicate: str) -> str:
    """Build SQL for messages matching ``predicate``; ``newest`` is the symbol's prior max date."""
    return f"""
SELECT symbol, date, received_at, feed_id, {finite("high", "low", "close")},
       max(date) OVER (PARTITION BY symbol ORDER BY received_at, feed_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
FROM (SELECT DISTINCT * FROM bar_feed WHERE symbol IS NOT NULL AND {predicate})"""


_CLOSING_BARS = f"""
SELECT * FROM ({_in_arrival_order("received_at > date + INTERVAL 15 HOUR")})
WHERE newest IS NULL OR date > newest"""

_BOARD_BARS = f"""
SELECT *, count(*) OVER (PARTITION BY symbol) AS updates
FROM ({_in_arrival_order("date <= received_at::DATE")}) WHERE newest IS NULL OR date >= newest
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC, feed_id DESC) = 1"""

STREAM_SIGNALS = (
    f"SELECT symbol, date, k, d, j, signal FROM ({with_signal(_CLOSING_BARS)})"
)

STREAM_MARKET_BREADTH = f"""
SELECT date, count(*) AS symbols, count(*) FILTER (signal = 'BUY') AS buys,
       count(*) FILTER (signal = 'SELL') AS sells, avg(j) AS mean_j
FROM ({STREAM_SIGNALS}) GROUP BY date"""

STREAM_HISTORY_UPSERT = BARS_WITH_KDJ

STREAM_SIGNAL_BOARD = f"""
SELECT symbol, date, close, j, signal, updates FROM ({with_signal(_BOARD_BARS)})
QUALIFY date = max(date) OVER (PARTITION BY symbol)"""

STREAM_WATCH_ALERTS = f"""
SELECT rule_id, date, watcher_id, code, signal, j FROM ({rule_signals(_CLOSING_BARS)})
WHERE signal <> 'HOLD' AND received_at > created_at"""

STREAM_FEED_HEALTH = """
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS deliveries,
       count(DISTINCT feed_id) AS messages,
       count(DISTINCT feed_id) FILTER (symbol IS NULL OR date IS NULL) AS keyless,
       count(DISTINCT feed_id)
           FILTER (symbol IS NOT NULL AND received_at <= date + INTERVAL 15 HOUR) AS unfinished,
       count(DISTINCT feed_id) FILTER (symbol IS NOT NULL AND received_at::DATE > date) AS late
FROM bar_feed GROUP BY 1"""

STREAM_SILENT_SYMBOLS = """
SELECT symbol, received_at AS last_seen,
       lead(received_at) OVER (PARTITION BY symbol ORDER BY received_at) AS resumed_at
FROM (SELECT DISTINCT symbol, received_at FROM bar_feed WHERE symbol IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM bar_feed))
        > last_seen + INTERVAL 240 HOUR"""
