"""DuckDB SQL for the queries in :mod:`barscreen.plans.research`."""

from barscreen.plans.common_sql import (
    ALERTS,
    SIGNALS,
    UNIVERSE,
    bars,
    on_period_grid,
    signal,
    with_outcome,
)
from barscreen.plans.signals_sql import ALERT_ONSETS

_OUTCOMES = " UNION ALL ".join(f"({with_outcome(horizon)})" for horizon in (1, 5, 20))

FORWARD_RETURNS = f"""
SELECT symbol, date, horizon, signal, end_date, forward_return, j, prev_j
FROM ({SIGNALS}) JOIN ({_OUTCOMES}) USING (symbol, date)"""

_BANDS = "unnest([10, 20, 30]) AS oversold, unnest([90, 80, 70]) AS overbought"
_CANDIDATE_ALERTS = f"""
SELECT *, if(signal = 'BUY', forward_return > 0, forward_return < 0) AS hit
FROM (SELECT *, {signal("oversold", "overbought")} AS signal
      FROM (SELECT *, {_BANDS} FROM ({on_period_grid(with_outcome(5))})))
WHERE signal <> 'HOLD'"""

_ALERT_COUNTS = """count(*) FILTER (signal = 'BUY') AS buys,
       count(*) FILTER (signal = 'SELL') AS sells"""

MARKET_BREADTH = f"""
SELECT date, count(*) AS symbols, count(j) AS with_j,
       count(*) FILTER (round(j, 6) < 20) AS oversold,
       count(*) FILTER (round(j, 6) > 80) AS overbought, {_ALERT_COUNTS}, median(j) AS median_j
FROM ({SIGNALS}) GROUP BY date"""

SIGNAL_ROLLUP = f"""
SELECT level, if(level >= 1, strftime(date, '%Y-%m'), 'ALL') AS month,
       if(level >= 2, exchange, 'ALL') AS exchange,
       if(level >= 3, coalesce(industry, 'unknown'), 'ALL') AS industry, count(*) AS bars,
       {_ALERT_COUNTS}, count(DISTINCT symbol) FILTER (signal <> 'HOLD') AS alerting_symbols
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM ({SIGNALS}) JOIN ({UNIVERSE}) USING (symbol))
GROUP BY 1, 2, 3, 4"""

ALERTING_SYMBOLS = f"""
WITH alerts AS MATERIALIZED ({ALERTS})
SELECT d.date, d.signal, d.alerts, count(DISTINCT a.symbol) AS symbols_30d
FROM (SELECT date, signal, count(*) AS alerts FROM alerts GROUP BY ALL) d
JOIN alerts a ON a.signal = d.signal AND a.date BETWEEN d.date - 29 AND d.date GROUP BY ALL"""

SHARED_ALERT_GROUPS = f"""
WITH RECURSIVE runs AS MATERIALIZED (
    SELECT symbol, list(date || signal) OVER w AS run FROM ({ALERT_ONSETS})
    WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 3 PRECEDING) QUALIFY len(run) = 4
), links AS MATERIALIZED (
    SELECT DISTINCT a.symbol, b.symbol AS other FROM runs a JOIN runs b USING (run)
), reached(origin, symbol) AS (
    SELECT DISTINCT symbol, symbol FROM ({bars()})
    UNION SELECT origin, other FROM reached JOIN links USING (symbol)
)
SELECT origin AS symbol, min(symbol) AS group_id, count(*) AS group_size
FROM reached GROUP BY origin"""

ALERT_FORWARD_RETURNS = f"""
SELECT * EXCLUDE (j, prev_j) FROM ({FORWARD_RETURNS}) WHERE signal <> 'HOLD'"""

SIGNAL_HIT_RATES = f"""
SELECT year(date)::INT AS year, signal, horizon, count(*) AS cases,
       count(*) FILTER (forward_return > 0) / count(*) AS up_share,
       count(*) FILTER (forward_return < 0) / count(*) AS down_share,
       avg(forward_return) AS mean_return, median(forward_return) AS median_return
FROM ({FORWARD_RETURNS}) WHERE forward_return IS NOT NULL GROUP BY 1, 2, 3"""

SIGNAL_ROUND_TRIPS = f"""
WITH alerts AS MATERIALIZED ({ALERTS})
SELECT b.symbol, b.date AS entry_date, s.date AS exit_date, b.close AS entry_close,
       s.close AS exit_close, s.bar_no - b.bar_no AS bars_held,
       CASE WHEN b.close > 0 AND s.close > 0 THEN s.close / b.close - 1 END AS trip_return
FROM (FROM alerts WHERE signal = 'BUY') b ASOF LEFT JOIN (FROM alerts WHERE signal = 'SELL') s
  ON b.symbol = s.symbol AND b.date < s.date
QUALIFY b.date = min(b.date) OVER (PARTITION BY b.symbol, s.date)"""

PORTFOLIO_BACKTEST = f"""
WITH bars AS MATERIALIZED ({bars()}), trips AS MATERIALIZED ({SIGNAL_ROUND_TRIPS}), grown AS (
    SELECT b.date, CASE WHEN b.close > 0 THEN b.close / p.close END AS growth,
           EXISTS (FROM trips t WHERE t.symbol = b.symbol AND b.date > t.entry_date
                   AND b.date <= coalesce(t.exit_date, b.date)) AS held
    FROM bars b ASOF LEFT JOIN (FROM bars WHERE close > 0) p
      ON b.symbol = p.symbol AND b.date > p.date
), days AS (
    SELECT date, count(growth) FILTER (held) AS positions,
           coalesce(avg(growth) FILTER (held), 1) AS day_growth,
           product(day_growth) OVER (ORDER BY date) AS equity,
           product(coalesce(avg(growth), 1)) OVER (ORDER BY date) AS market_equity
    FROM grown GROUP BY date
)
SELECT date, positions, day_growth, equity, peak,
       min(equity / peak) OVER (ORDER BY date) AS worst_ratio, market_equity
FROM (SELECT *, greatest(1, max(equity) OVER (ORDER BY date)) AS peak FROM days)"""

PARAMETER_SWEEP = f"""
WITH candidates AS (
    SELECT *, unnest(['BUY', 'SELL']) AS signal FROM (
        SELECT *, {_BANDS} FROM (VALUES (5, 3), (9, 3), (14, 5), (21, 5)) periods(n, m))
)
SELECT n, m, oversold, overbought, signal, count(date) AS alerts, count(hit) AS scored,
       count(*) FILTER (hit) AS hits, avg(forward_return) AS mean_return
FROM candidates LEFT JOIN ({_CANDIDATE_ALERTS}) USING (n, m, oversold, overbought, signal)
GROUP BY ALL"""

WALK_FORWARD_PARAMETERS = f"""
WITH records AS (
    SELECT quarter_start, n, m, oversold, overbought,
           count(hit) FILTER (end_date < quarter_start) AS train_scored,
           count(hit) FILTER (end_date < quarter_start AND hit) AS train_hits,
           count(hit) FILTER (date >= quarter_start) AS test_scored,
           count(hit) FILTER (date >= quarter_start AND hit) AS test_hits
    FROM (SELECT DISTINCT date_trunc('quarter', date)::DATE AS quarter_start FROM ({bars()}))
    JOIN ({_CANDIDATE_ALERTS}) ON date < quarter_start + INTERVAL 3 MONTH
    GROUP BY 1, 2, 3, 4, 5
)
SELECT * FROM records WHERE train_scored >= 30
QUALIFY row_number() OVER (PARTITION BY quarter_start
                           ORDER BY train_hits / train_scored DESC, n, oversold) = 1"""
