"""DuckDB SQL for the queries of :mod:`barscreen.plans.watchlists`."""

from barscreen.plans.common_sql import UNIVERSE, bars, signal, with_kdj

_RULES = f"""
SELECT r.*, symbol,
       CASE WHEN n < 1 OR m < 1 OR isnan(oversold) OR isnan(overbought) OR oversold >= overbought
            THEN 'INVALID' WHEN symbol IS NULL THEN 'UNKNOWN' END AS fault
FROM (SELECT rule_id, watcher_id, code, created_at, coalesce(n, 9) AS n, coalesce(m, 3) AS m,
             coalesce(oversold, 20) AS oversold, coalesce(overbought, 80) AS overbought
      FROM watch_rules) r
LEFT JOIN ({UNIVERSE}) USING (code)"""

_USABLE_RULES = f"SELECT * FROM ({_RULES}) WHERE fault IS NULL"


def rule_signals(source_sql: str) -> str:
    """Build SQL for each valid rule's signal on every bar of its symbol in ``source_sql``."""
    series_sql = f"""
SELECT * FROM ({source_sql})
JOIN (SELECT DISTINCT symbol, n, m FROM ({_USABLE_RULES})) USING (symbol)"""
    return f"""
SELECT *, {signal("oversold", "overbought")} AS signal
FROM ({_USABLE_RULES}) JOIN ({with_kdj(series_sql, ["symbol", "n", "m"], "n", "m")})
USING (symbol, n, m)"""


WATCHLIST_SIGNALS = f"""
SELECT rule_id, r.watcher_id, r.code, date, j, coalesce(r.fault, signal, 'HOLD') AS signal
FROM ({_RULES}) r LEFT JOIN (
    SELECT * FROM ({rule_signals(bars())}) QUALIFY date = max(date) OVER (PARTITION BY rule_id)
) USING (rule_id)"""

WATCHER_DIGEST = f"""
SELECT watcher_id, count(*) AS rules, count(*) FILTER (signal IN ('BUY', 'SELL')) AS fired,
       coalesce(list(DISTINCT code ORDER BY code) FILTER (signal = 'BUY'), []) AS buy_codes,
       coalesce(list(DISTINCT code ORDER BY code) FILTER (signal = 'SELL'), []) AS sell_codes
FROM ({WATCHLIST_SIGNALS}) GROUP BY watcher_id HAVING fired > 0"""

WATCH_RULE_ACTIVITY = f"""
SELECT rule_id, count(date) AS bars, count(*) FILTER (signal = 'BUY') AS buys,
       count(*) FILTER (signal = 'SELL') AS sells,
       max(date) FILTER (signal <> 'HOLD') AS last_alert_date
FROM ({_USABLE_RULES})
LEFT JOIN (SELECT * FROM ({rule_signals(bars())}) WHERE date > created_at::DATE) USING (rule_id)
GROUP BY rule_id"""
