"""DuckDB SQL for the queries in :mod:`barscreen.plans.refresh`."""

from barscreen.plans.common_sql import (
    AS_OF,
    HISTORY,
    MESSAGE,
    UNIVERSE,
    VALUE_LIST,
    VALUES,
    bars,
    signal,
    with_kdj,
)
from barscreen.plans.market_sql import new_bars

_NO_HISTORY = "SELECT * FROM stored_bars WHERE false"
LISTED_BARS = (
    f"SELECT code, date, {VALUE_LIST} FROM ({bars()}) JOIN ({UNIVERSE}) USING (symbol)"
)


def _recompute_kdj_sql(source_sql: str) -> str:
    prices = f"SELECT code, date, {VALUE_LIST} FROM ({source_sql})"
    return (
        f"SELECT code, date, {VALUE_LIST}, k, d, j FROM ({with_kdj(prices, ['code'])})"
    )


def refresh_history_sql(
    history: str, added_bars: str, codes_to_recompute: str = "SELECT code FROM added"
) -> str:
    """Build SQL to append ``added_bars`` to ``history`` and recompute KDJ for the given codes."""
    series = f"SELECT * FROM saved WHERE code IN ({codes_to_recompute}) UNION ALL BY NAME SELECT * FROM added"
    return f"""
WITH saved AS MATERIALIZED ({history}), added AS MATERIALIZED ({added_bars})
SELECT * FROM saved WHERE code NOT IN ({codes_to_recompute}) UNION ALL {_recompute_kdj_sql(series)}"""


def report(history: str) -> str:
    return f"""
WITH latest AS (
    SELECT code, date, j, lag(j) OVER (PARTITION BY code ORDER BY date) AS prev_j FROM ({history})
    QUALIFY date = max(date) OVER (PARTITION BY code)
)
SELECT code, date, signal, j, prev_j,
       '股票代码：' || code || '，信号类型：' || signal || '，' || {MESSAGE} AS line
FROM (SELECT *, {signal()} AS signal FROM latest) WHERE signal <> 'HOLD'"""


REFRESH_BACKFILL = _recompute_kdj_sql(new_bars(history=_NO_HISTORY))

REFRESH_FROM_STORED_LINES = refresh_history_sql(
    _recompute_kdj_sql(new_bars("TIMESTAMP '2025-05-30 16:00:00'", _NO_HISTORY)),
    new_bars(history="SELECT * FROM saved"),
)

REFRESH_INCREMENTAL = refresh_history_sql(HISTORY, new_bars())

REFRESH_BEFORE_CLOSE = refresh_history_sql(
    HISTORY,
    new_bars("TIMESTAMP '2025-06-30 14:00:00'"),
    f"SELECT code FROM ({UNIVERSE})",
)

REFRESH_RESUME = f"""
SELECT code, count(*) AS bars, min(date) AS first_date, max(date) AS last_date,
       last(k ORDER BY date) AS k, last(d ORDER BY date) AS d, last(j ORDER BY date) AS j
FROM ({REFRESH_INCREMENTAL}) GROUP BY code"""

MARKET_SCREEN = report(REFRESH_INCREMENTAL)

ALERT_REPORT = report(HISTORY)

UPDATE_SYMBOL = refresh_history_sql(
    f"SELECT * FROM ({HISTORY}) WHERE code = '607999'",
    f"""
SELECT '607999' AS code, date, {VALUE_LIST} FROM ({bars(f"received_at <= {AS_OF}")})
WHERE symbol = if(EXISTS (FROM sh_listing WHERE security_code = '607999'), 'sh607999', 'sz607999')
  AND date BETWEEN (SELECT coalesce(max(date) + 1, DATE '1991-01-01') FROM saved)
               AND DATE '2025-06-30'""",
)

UPSERT_BARS = f"""
WITH saved AS ({HISTORY}), changes AS (
    SELECT i.*, if(s.code IS NULL, 'inserted', 'updated') AS action
    FROM ({LISTED_BARS}) i LEFT JOIN saved s USING (code, date)
    WHERE s.code IS NULL OR {" OR ".join(f"i.{name} IS DISTINCT FROM s.{name}" for name in VALUES)}
)
SELECT *, 'kept' AS action FROM saved ANTI JOIN changes USING (code, date)
UNION ALL BY NAME SELECT * FROM changes"""

RESTATED_BACKFILL = _recompute_kdj_sql(f"""
WITH saved AS ({HISTORY}), fed AS ({LISTED_BARS}),
     refetched AS (SELECT * FROM fed WHERE date BETWEEN DATE '1991-01-01' AND DATE '2025-06-30')
SELECT * FROM (SELECT * FROM saved ANTI JOIN refetched USING (code, date)
               UNION ALL BY NAME SELECT * FROM refetched)
WHERE code IN (SELECT code FROM saved JOIN fed USING (code, date) WHERE saved.close <> fed.close)
""")

HISTORY_RECOMPUTE = _recompute_kdj_sql(HISTORY)

HISTORY_COMPACT = """
SELECT code, count(*) AS rows_before, count(*) - count(date) AS undated,
       count(date) - count(DISTINCT date) AS repeats,
       count(*) FILTER (date < newest_so_far) AS out_of_order, count(DISTINCT date) AS rows_after
FROM (SELECT *, max(date) OVER (PARTITION BY code ORDER BY row_id) AS newest_so_far
      FROM stored_bars)
GROUP BY code"""
