"""DuckDB SQL for the queries in :mod:`barscreen.plans.indicators`."""

from barscreen.plans.common_sql import (
    SIGNALS,
    VALUE_LIST,
    bars,
    on_period_grid,
    smoothing_step,
    with_kdj,
)

_PERIOD_BARS = f"""
SELECT symbol, period, date_trunc(period, day)::DATE AS date, count(*) AS bars,
       first(open ORDER BY day) FILTER (open IS NOT NULL) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY day) FILTER (close IS NOT NULL) AS close,
       sum(volume) AS volume
FROM (SELECT * RENAME (date AS day), unnest(['week', 'month']) AS period FROM ({bars()}))
GROUP BY 1, 2, 3"""

ROLLING_RSV = f"""
SELECT symbol, date, lowest, highest, (close - lowest) / nullif(highest - lowest, 0) * 100 AS rsv
FROM (SELECT *, CASE WHEN count(low) OVER w = 9 THEN min(low) OVER w END AS lowest,
             CASE WHEN count(high) OVER w = 9 THEN max(high) OVER w END AS highest
      FROM ({bars()}) WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 8 PRECEDING))"""

SMOOTHED_CLOSE = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS bar_no FROM ({bars()})
), levels AS (
    SELECT symbol, date, close, close AS smoothed, bar_no, 0 AS gap FROM numbered WHERE bar_no = 1
    UNION ALL
    SELECT b.symbol, b.date, b.close, {smoothing_step("smoothed", "b.close", "gap", "(1e0 / 3)")},
           b.bar_no, if(b.close IS NULL, gap + 1, 0)
    FROM levels l JOIN numbered b ON b.symbol = l.symbol AND b.bar_no = l.bar_no + 1
)
SELECT symbol, date, close, smoothed FROM levels"""

KDJ_DAILY = f"SELECT symbol, date, k, d, j FROM ({SIGNALS})"

BARS_WITH_KDJ = f"SELECT symbol, date, {VALUE_LIST}, k, d, j FROM ({SIGNALS})"

KDJ_PARAMETER_GRID = (
    f"SELECT symbol, date, n, m, k, d, j FROM ({on_period_grid(bars())})"
)

PERIOD_KDJ = f"""
SELECT symbol, period, date AS period_start, bars, open, high, low, close, volume, k, d, j
FROM ({with_kdj(_PERIOD_BARS, ["symbol", "period"])})"""

KDJ_FROM_SAVED_STATE = f"""
SELECT symbol, date, k, d, j, signal FROM ({SIGNALS}) WHERE date > DATE '2025-05-31'"""

LATEST_KDJ = (
    f"SELECT * FROM ({KDJ_DAILY}) QUALIFY date = max(date) OVER (PARTITION BY symbol)"
)
