"""DuckDB SQL fragments shared by the reference queries.

The SQL in these modules is written for readability rather than speed, as the tests use it to
verify the Spark queries. Each input table is registered as a view with the same name.
"""

from collections.abc import Sequence

VALUES = ("open", "high", "low", "close", "volume", "amount", "turnover")
VALUE_LIST = ", ".join(VALUES)
AS_OF = "TIMESTAMP '2025-06-30 16:00:00'"


def finite(*columns: str) -> str:
    """Build a select list that replaces NaN and infinite values in ``columns`` with null."""
    return ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )


def signal(oversold: str = "20", overbought: str = "80") -> str:
    """Build a CASE expression that derives the signal from ``j`` and ``prev_j``."""
    return f"""CASE WHEN j < {oversold} AND prev_j <= j THEN 'BUY'
                    WHEN j > {overbought} AND prev_j >= j THEN 'SELL' ELSE 'HOLD' END"""


def bars(predicate: str = "true", order: str = "received_at DESC, feed_id DESC") -> str:
    """Build a query that deduplicates bars matching ``predicate``, keeping the first by ``order``."""
    return f"""
SELECT symbol, date, {finite(*VALUES)} FROM bar_feed
WHERE symbol IS NOT NULL AND date IS NOT NULL AND {predicate}
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY {order}) = 1"""


def smoothing_step(level: str, value: str, gap: str, alpha: str) -> str:
    """Build an expression that updates a smoothed ``level`` with ``value`` after ``gap`` nulls."""
    weight = f"pow(1 - {alpha}, {gap} + 1)"
    return f"""CASE WHEN {level} IS NULL THEN {value}
                    WHEN {value} IS NULL OR {value} = {level} THEN {level}
                    ELSE ({weight} * {level} + {alpha} * {value}) / ({weight} + {alpha}) END"""


def with_kdj(
    source: str, keys: Sequence[str] = ("symbol",), n: str = "9", m: str = "3"
) -> str:
    """Add ``bar_no``, ``k``, ``d``, ``j`` and ``prev_j`` to ``source`` using a recursive CTE."""
    key_list = ", ".join(keys)
    return f"""
WITH RECURSIVE ranged AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {key_list}) AS series_no,
           row_number() OVER (PARTITION BY {key_list} ORDER BY date) AS bar_no, 1e0 / {m} AS alpha,
           CASE WHEN count(low) OVER w = {n} AND count(high) OVER w = {n}
                THEN (close - min(low) OVER w) / nullif(max(high) OVER w - min(low) OVER w, 0) * 100
           END AS rsv
    FROM ({source})
    WINDOW w AS (PARTITION BY {key_list} ORDER BY date ROWS {n} - 1 PRECEDING)
), lines(series_no, bar_no, gap, k, d) AS (
    SELECT DISTINCT series_no, 0::BIGINT, 0, NULL::DOUBLE, NULL::DOUBLE FROM ranged
    UNION ALL
    SELECT series_no, bar_no, gap, k, {smoothing_step("d", "k", "0", "alpha")}
    FROM (SELECT r.series_no, r.bar_no, r.alpha, l.d,
                 CASE WHEN r.rsv IS NULL THEN l.gap + 1 ELSE 0 END AS gap,
                 {smoothing_step("l.k", "r.rsv", "l.gap", "r.alpha")} AS k
          FROM lines l JOIN ranged r ON r.series_no = l.series_no AND r.bar_no = l.bar_no + 1)
)
SELECT ranged.* EXCLUDE (series_no, alpha, rsv), k, d, 3 * k - 2 * d AS j,
       lag(3 * k - 2 * d) OVER (PARTITION BY series_no ORDER BY bar_no) AS prev_j
FROM ranged JOIN lines USING (series_no, bar_no)"""


def with_signal(source: str, keys: Sequence[str] = ("symbol",)) -> str:
    """Add the :func:`with_kdj` columns and ``signal`` to ``source`` using the default settings."""
    return f"SELECT *, {signal()} AS signal FROM ({with_kdj(source, keys)})"


def with_outcome(horizon: int) -> str:
    """Build a query for daily bars with the end date and forward return over ``horizon`` bars."""
    return f"""
SELECT *, {horizon} AS horizon, lead(date, {horizon}) OVER w AS end_date,
       CASE WHEN close > 0 AND lead(close, {horizon}) OVER w > 0
            THEN lead(close, {horizon}) OVER w / close - 1 END AS forward_return
FROM ({bars()}) WINDOW w AS (PARTITION BY symbol ORDER BY date)"""


def on_period_grid(source: str) -> str:
    """Apply :func:`with_kdj` to ``source`` for each of the four standard pairs of periods."""
    exploded = f"SELECT *, unnest([5, 9, 14, 21]) AS n, unnest([3, 3, 5, 5]) AS m FROM ({source})"
    return with_kdj(exploded, ("symbol", "n", "m"), "n", "m")


SIGNALS = with_signal(bars())
ALERTS = f"SELECT * FROM ({SIGNALS}) WHERE signal <> 'HOLD'"

MESSAGE = """CASE signal WHEN 'BUY' THEN printf('%s J值触底回升：%.2f', date::VARCHAR, j)
                         WHEN 'SELL' THEN printf('%s J值见顶回落：%.2f', date::VARCHAR, j) END"""

LAST_LISTED = """
SELECT * FROM (
    SELECT 'sh' AS exchange, ordinal, security_code AS code, security_name AS name, NULL AS industry
    FROM sh_listing
    UNION ALL SELECT 'sz', ordinal, a_share_code, a_share_name, industry FROM sz_listing)
WHERE code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exchange, code ORDER BY ordinal DESC) = 1"""

UNIVERSE = f"""
WITH sh AS (SELECT * FROM ({LAST_LISTED}) WHERE exchange = 'sh'),
     sz AS (SELECT * FROM ({LAST_LISTED}) WHERE exchange = 'sz')
SELECT code, CASE WHEN sz.code IS NULL THEN sh.name ELSE sz.name END AS name,
       coalesce(sh.exchange, 'sz') AS exchange, coalesce(sh.exchange, 'sz') || code AS symbol,
       sz.industry
FROM sh FULL JOIN sz USING (code)"""

HISTORY = f"""
SELECT code, date, {finite(*VALUES, "k", "d", "j")} FROM stored_bars WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY code, date ORDER BY row_id DESC) = 1"""
