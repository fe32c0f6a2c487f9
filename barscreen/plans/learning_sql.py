"""DuckDB SQL for :mod:`barscreen.plans.learning` queries, or their exactly reproducible steps."""

from barscreen.plans.common_sql import SIGNALS, signal
from barscreen.plans.research_sql import FORWARD_RETURNS

J_SHAPES = f"""
SELECT symbol, list(j ORDER BY date) AS shape
FROM (FROM ({SIGNALS}) QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 20)
GROUP BY symbol HAVING count(j) = 20"""

LABELLED_ALERTS = f"""
SELECT symbol, date, signal, j, prev_j,
       if(forward_return IS NOT NULL AND end_date < DATE '2025-04-01', 'train', 'score') AS split,
       if(signal = 'BUY', forward_return > 0, forward_return < 0)::INT AS label
FROM ({FORWARD_RETURNS}) WHERE horizon = 5 AND signal <> 'HOLD'"""

J_RETURN_REGRESSION = f"""
SELECT symbol, cases, if(j_moves, slope, NULL) AS slope, if(j_moves, intercept, NULL) AS intercept,
       if(j_moves AND returns > 1, r * r, NULL) AS r_squared
FROM (SELECT symbol, count(*) AS cases, max(j) - min(j) >= 1e-9 AS j_moves,
             count(DISTINCT forward_return) AS returns, regr_slope(forward_return, j) AS slope,
             regr_intercept(forward_return, j) AS intercept, corr(forward_return, j) AS r
      FROM ({FORWARD_RETURNS}) WHERE horizon = 5 AND j IS NOT NULL AND forward_return IS NOT NULL
      GROUP BY symbol)
WHERE cases >= 30"""

SYMBOL_THRESHOLD_FIT = f"""
WITH marked AS (SELECT *, date = max(date) OVER (PARTITION BY symbol) AS is_last FROM ({SIGNALS})),
bands AS (
    SELECT symbol, count(j) AS cases, quantile_cont(j, 0.1) AS low, quantile_cont(j, 0.9) AS high
    FROM marked WHERE NOT is_last GROUP BY symbol
)
SELECT symbol, coalesce(cases, 0) AS cases, if(cases >= 60, bands.low, 20) AS oversold,
       if(cases >= 60, bands.high, 80) AS overbought, date, j,
       {signal("oversold", "overbought")} AS signal
FROM marked LEFT JOIN bands USING (symbol) WHERE is_last"""
