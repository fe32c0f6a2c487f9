"""DuckDB SQL for the queries in :mod:`barscreen.plans.market`."""

from barscreen.plans.common_sql import (
    AS_OF,
    HISTORY,
    LAST_LISTED,
    UNIVERSE,
    VALUE_LIST,
    VALUES,
    bars,
    finite,
)


def plan(history: str = HISTORY) -> str:
    """Build SQL for each listed code's high-water mark and fetch start date."""
    return f"""
SELECT code, symbol, mark, coalesce(mark + 1, DATE '1991-01-01') AS first_wanted
FROM ({UNIVERSE}) LEFT JOIN (SELECT code, max(date) AS mark FROM ({history}) GROUP BY code)
USING (code)"""


def new_bars(as_of: str = AS_OF, history: str = HISTORY) -> str:
    """Build SQL for the new bars to append to ``history`` at ``as_of``."""
    return f"""
SELECT code, date, {VALUE_LIST}
FROM ({bars(f"received_at <= {as_of}")}) JOIN ({plan(history)}) USING (symbol)
WHERE date BETWEEN first_wanted AND ({as_of})::DATE"""


def _refresh_status_sql(as_of: str, no_new_bars_status: str) -> str:
    return f"""
SELECT {as_of} AS as_of, code, count(date) AS new_bars,
       CASE WHEN count(date) > 0 THEN if(mark IS NULL, 'backfilled', 'appended')
            ELSE if(mark IS NULL, 'no_data', '{no_new_bars_status}') END AS status
FROM ({plan()}) LEFT JOIN ({new_bars(as_of)}) USING (code) GROUP BY code, mark"""


EXCHANGE_LISTINGS = f"SELECT exchange, code, name FROM ({LAST_LISTED})"

SYMBOL_UNIVERSE = f"SELECT code, name, exchange, symbol FROM ({UNIVERSE})"

DAILY_BARS = bars()

MARKET_HISTORY = HISTORY

SYMBOL_HISTORY = f"SELECT * FROM ({HISTORY}) WHERE code = '607999'"

HIGH_WATER_MARKS = f"SELECT code, max(date) AS mark FROM ({HISTORY}) GROUP BY code"

FETCH_PLAN = f"""
SELECT code, symbol, mark, if(mark IS NULL, 'backfill', 'incremental') AS mode,
       strftime(first_wanted, '%Y%m%d') AS start_date, '20250630' AS end_date, 'qfq' AS adjust
FROM ({plan()})"""

INGEST_BARS = new_bars()

PROVIDER_REPLAY = f"""
WITH tried AS (
    FROM provider_answers WHERE adjust = 'qfq'
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY answer_id) <= 3
), sent AS (
    SELECT symbol, generate_subscripts(bars, 1) AS place, unnest(bars, recursive := true) FROM tried
    WHERE answer_id IN (SELECT min(answer_id) FROM tried WHERE error IS NULL GROUP BY symbol)
)
SELECT code, date, {finite(*VALUES)} FROM sent JOIN ({plan()}) USING (symbol)
WHERE date BETWEEN first_wanted AND ({AS_OF})::DATE
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY place DESC) = 1"""

APPEND_BARS = f"""
SELECT *, false AS is_new FROM ({HISTORY})
UNION ALL SELECT *, NULL, NULL, NULL, true FROM ({new_bars()})"""

REFRESH_STATUS = f"""
{_refresh_status_sql("TIMESTAMP '2025-06-30 15:00:00'", "recomputed")}
UNION ALL {_refresh_status_sql(AS_OF, "skipped")}"""
