"""DuckDB SQL for the queries in :mod:`barscreen.plans.signals`."""

from barscreen.plans.common_sql import (
    ALERTS,
    MESSAGE,
    SIGNALS,
    UNIVERSE,
    bars,
    finite,
    with_signal,
)
from barscreen.plans.indicators_sql import PERIOD_KDJ

_POLLED_SERIES = f"""
WITH polls AS (
    SELECT DISTINCT feed_id, symbol, date, {finite("high", "low", "close")} FROM bar_feed
    WHERE symbol IS NOT NULL AND received_at <= date + INTERVAL 15 HOUR
)
SELECT *, true AS is_poll FROM polls
UNION ALL
SELECT p.feed_id, b.symbol, b.date, b.high, b.low, b.close, false
FROM polls p JOIN ({bars()}) b ON b.symbol = p.symbol AND b.date < p.date"""

_MONTH_ENDS = [
    f"(last_day(DATE '2025-0{month}-01') + INTERVAL 16 HOUR)" for month in range(1, 7)
]
_BARS_AS_KNOWN = " UNION ALL ".join(
    f"SELECT {as_of} AS as_of, * FROM ({bars(f'received_at <= {as_of} AND date <= {as_of}')})"
    for as_of in _MONTH_ENDS
)

SIGNAL_HISTORY = f"SELECT symbol, date, j, prev_j, signal FROM ({SIGNALS})"

LATEST_SIGNALS = f"""
SELECT symbol, date, j, prev_j, coalesce(signal, 'HOLD') AS signal, {MESSAGE} AS message
FROM (SELECT * FROM ({SIGNALS}) QUALIFY date = max(date) OVER (PARTITION BY symbol))
FULL JOIN ({UNIVERSE}) USING (symbol)"""

INTRADAY_SIGNAL_PREVIEW = f"""
SELECT feed_id, symbol, date, k, d, j, signal
FROM ({with_signal(_POLLED_SERIES, ["feed_id"])}) WHERE is_poll"""

SIGNAL_REPAINTS = f"""
SELECT symbol, date, f.signal AS first_signal, s.signal, f.j AS first_j, s.j
FROM ({with_signal(bars(order="received_at, feed_id"))}) f JOIN ({SIGNALS}) s USING (symbol, date)
WHERE f.signal <> s.signal"""

SCREEN_AS_KNOWN = f"""
SELECT as_of, symbol, date, signal, j FROM ({with_signal(_BARS_AS_KNOWN, ["as_of", "symbol"])})
QUALIFY date = max(date) OVER (PARTITION BY as_of, symbol) AND signal <> 'HOLD'"""

ALERT_COOLDOWN = f"""
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT symbol, signal, date, j, bar_no,
           row_number() OVER (PARTITION BY symbol, signal ORDER BY date) AS alert_no
    FROM ({ALERTS})
), walked AS (
    SELECT *, bar_no AS last_sent FROM alerts WHERE alert_no = 1
    UNION ALL
    SELECT a.*, if(a.bar_no >= last_sent + 5, a.bar_no, last_sent)
    FROM walked w JOIN alerts a
      ON a.symbol = w.symbol AND a.signal = w.signal AND a.alert_no = w.alert_no + 1
)
SELECT symbol, min(date) AS date, signal, arg_min(j, date) AS j, count(*) - 1 AS held_back
FROM walked GROUP BY symbol, signal, last_sent"""

TOP_CANDIDATES = f"""
SELECT date, signal,
       row_number() OVER (PARTITION BY date, signal
                          ORDER BY round(j, 6) * if(signal = 'BUY', 1, -1), symbol)::INT AS rank,
       symbol, j
FROM ({ALERTS}) QUALIFY rank <= 10"""

VOLUME_CONFIRMED_ALERTS = f"""
SELECT symbol, date, signal, j, volume, avg(volume) OVER w AS base_volume, turnover FROM ({SIGNALS})
WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY signal <> 'HOLD' AND count(volume) OVER w = 20
    AND base_volume > 0 AND volume >= 1.5 * base_volume"""

WEEKLY_CONFIRMED_ALERTS = f"""
SELECT a.symbol, a.date, a.signal, w.period_start AS week_start, w.j AS weekly_j,
       coalesce(if(a.signal = 'BUY', w.j < 20, w.j > 80), false) AS confirmed
FROM ({ALERTS}) a ASOF LEFT JOIN (SELECT * FROM ({PERIOD_KDJ}) WHERE period = 'week') w
  ON a.symbol = w.symbol AND date_trunc('week', a.date)::DATE > w.period_start"""

KD_CROSSES = f"""
SELECT symbol, date,
       CASE WHEN lag(gap) OVER w <= 0 AND gap > 0 THEN 'up'
            WHEN lag(gap) OVER w >= 0 AND gap < 0 THEN 'down' END AS direction, k, d
FROM (SELECT *, if(abs(k - d) < 1e-9, 0, k - d) AS gap FROM ({SIGNALS}))
WINDOW w AS (PARTITION BY symbol ORDER BY date) QUALIFY direction IS NOT NULL"""

ALERT_ONSETS = f"""
SELECT * FROM ({SIGNALS})
QUALIFY signal <> 'HOLD' AND signal <> lag(signal) OVER (PARTITION BY symbol ORDER BY date)"""

PRICE_J_DIVERGENCE = f"""
SELECT symbol, date, signal, close, j, lag(date) OVER w AS prior_date,
       lag(close) OVER w AS prior_close, lag(j) OVER w AS prior_j
FROM ({ALERT_ONSETS}) WINDOW w AS (PARTITION BY symbol, signal ORDER BY date)
QUALIFY (signal = 'BUY' AND close < prior_close AND j > prior_j)
     OR (signal = 'SELL' AND close > prior_close AND j < prior_j)"""

ZONE_EPISODES = f"""
WITH zoned AS (
    SELECT *, CASE WHEN round(j, 6) < 20 THEN 'oversold'
                   WHEN round(j, 6) > 80 THEN 'overbought' END AS zone
    FROM ({SIGNALS})
), marked AS (
    SELECT *, zone IS DISTINCT FROM lag(zone) OVER w AS enters, lead(date) OVER w IS NULL AS is_last
    FROM zoned WINDOW w AS (PARTITION BY symbol ORDER BY date)
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, zone, count(*) AS bars,
       if(zone = 'oversold', min(j), max(j)) AS extreme_j,
       min(date) FILTER (signal <> 'HOLD') AS first_alert_date, bool_or(is_last) AS ongoing
FROM (SELECT *, sum(enters::INT) OVER (PARTITION BY symbol ORDER BY date) AS episode FROM marked)
WHERE zone IS NOT NULL GROUP BY symbol, episode, zone"""
