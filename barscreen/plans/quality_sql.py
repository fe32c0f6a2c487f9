"""DuckDB SQL for the queries in :mod:`barscreen.plans.quality`."""

from barscreen.plans.common_sql import (
    HISTORY,
    UNIVERSE,
    VALUE_LIST,
    VALUES,
    bars,
    finite,
)
from barscreen.plans.refresh_sql import LISTED_BARS

_COLUMN_DIFFS = ", ".join(
    f"if(s.{name} IS DISTINCT FROM f.{name}, '{name}', NULL)" for name in VALUES
)

LISTING_CONFLICTS = """
WITH entries AS (
    SELECT 'sh' AS exchange, security_code AS code, security_name AS name FROM sh_listing
    UNION ALL SELECT 'sz', a_share_code, a_share_name FROM sz_listing
), issues AS (
    SELECT code, 'repeated' AS issue FROM entries GROUP BY exchange, code HAVING count(*) > 1
    UNION
    SELECT code, 'renamed' FROM entries GROUP BY exchange, code HAVING count(DISTINCT name) > 1
    UNION
    SELECT code, 'both_exchanges' FROM entries GROUP BY code HAVING count(DISTINCT exchange) > 1
    UNION
    SELECT code, 'malformed' FROM entries WHERE NOT regexp_full_match(code, '[0-9]{6}')
)
SELECT code, issue, count(*) AS listing_rows FROM issues JOIN entries USING (code) GROUP BY ALL"""

BAR_QUARANTINE = """
SELECT feed_id, symbol, date, list(DISTINCT reason ORDER BY reason) AS reasons FROM (
    SELECT *, unnest([
        CASE WHEN date IS NULL OR date NOT IN (FROM trading_days) OR date > received_at::DATE
             THEN 'bad_date' END,
        CASE WHEN priced AND (least(open, close) < low OR greatest(open, close) > high)
             THEN 'bad_range' END,
        CASE WHEN NOT regexp_full_match(coalesce(symbol, ''), 's[hz][0-9]{6}')
             THEN 'bad_symbol' END,
        CASE WHEN NOT priced THEN 'missing_price' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END]) AS reason
    FROM (SELECT *, coalesce(isfinite(open) AND isfinite(high) AND isfinite(low)
                             AND isfinite(close), false) AS priced FROM bar_feed))
WHERE reason IS NOT NULL GROUP BY ALL"""

BAR_REVISION_HISTORY = f"""
WITH messages AS (
    SELECT DISTINCT feed_id, received_at, symbol, date, {finite(*VALUES)} FROM bar_feed
    WHERE symbol IS NOT NULL AND date IS NOT NULL
), changes AS (
    SELECT * FROM messages WINDOW w AS (PARTITION BY symbol, date ORDER BY received_at, feed_id)
    QUALIFY row_number() OVER w = 1
         OR {" OR ".join(f"{name} IS DISTINCT FROM lag({name}) OVER w" for name in VALUES)}
)
SELECT symbol, date, (row_number() OVER v)::INT AS revision, received_at AS valid_from,
       lead(received_at) OVER v AS valid_to, {VALUE_LIST}
FROM changes WINDOW v AS (PARTITION BY symbol, date ORDER BY received_at, feed_id)"""

MISSING_BAR_GAPS = f"""
WITH pairs AS (
    SELECT symbol, date, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
    FROM ({bars()}) WHERE date IN (FROM trading_days)
)
SELECT symbol, min(trade_date) AS gap_start, max(trade_date) AS gap_end, count(*) AS missing_days
FROM pairs JOIN trading_days ON trade_date > date AND trade_date < next_date
GROUP BY symbol, date"""

STORE_COVERAGE = f"""
SELECT code, symbol IS NOT NULL AS listed, coalesce(bars, 0) AS bars, first_date, last_date,
       CASE WHEN last_date IS NOT NULL THEN (
           SELECT count(*) FROM trading_days
           WHERE trade_date > last_date AND trade_date <= DATE '2025-06-30') END AS days_behind
FROM ({UNIVERSE}) FULL JOIN (
    SELECT code, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
    FROM ({HISTORY}) GROUP BY code) USING (code)"""

HISTORY_RECONCILE = f"""
WITH saved AS (SELECT * FROM ({HISTORY}) WHERE code IN (SELECT code FROM ({UNIVERSE}))),
ranges AS (SELECT code, min(date) AS first_date, max(date) AS last_date FROM saved GROUP BY code),
paired AS (
    SELECT code, date, s.close AS stored_close, f.close AS feed_close,
           CASE WHEN s.code IS NULL THEN 'not_stored'
                WHEN f.code IS NULL THEN 'not_in_feed' ELSE 'changed' END AS kind,
           [name FOR name IN [{_COLUMN_DIFFS}] IF name IS NOT NULL] AS differing
    FROM saved s FULL JOIN ({LISTED_BARS}) f USING (code, date)
)
SELECT code, date, kind, if(kind = 'changed', differing, []) AS changed_columns,
       stored_close, feed_close
FROM paired JOIN ranges USING (code)
WHERE date BETWEEN first_date AND last_date AND (kind <> 'changed' OR len(differing) > 0)"""
