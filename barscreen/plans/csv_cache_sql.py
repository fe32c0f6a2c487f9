"""DuckDB reference SQL for the queries in :mod:`barscreen.plans.csv_cache`."""

from barscreen.plans.common_sql import HISTORY, VALUES, finite
from barscreen.plans.market_sql import new_bars
from barscreen.plans.refresh_sql import refresh_history_sql, report

_NUMERIC_COLUMNS = (*VALUES, "k", "d", "j")
_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?"
_PARSED_NUMBERS = ", ".join(
    f"CASE WHEN regexp_full_match(f[{index}], '{_DECIMAL_PATTERN}') THEN try_cast(f[{index}] AS DOUBLE) END"
    f" AS {name}"
    for index, name in enumerate(_NUMERIC_COLUMNS, start=2)
)

_PARSED_LINES = f"""
WITH split AS (
    SELECT file_name, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
    FROM cache_files WHERE ends_with(file_name, '.csv')
), numbered AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
), fields AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS f
    FROM numbered WHERE line_no > 1 AND line <> ''
)
SELECT file_name, line_no, date, {finite(*_NUMERIC_COLUMNS)} FROM (
    SELECT file_name, line_no, {_PARSED_NUMBERS},
           CASE WHEN regexp_full_match(f[1], '{_DATE_PATTERN}') AND f[1] >= '0001'
                THEN try_cast(left(f[1], 10) AS DATE) END AS date
    FROM fields)"""

CSV_CACHE_LOAD = f"""
SELECT left(file_name, -4) AS code, date, {", ".join(_NUMERIC_COLUMNS)} FROM ({_PARSED_LINES})
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name, date ORDER BY line_no DESC) = 1"""

CSV_CACHE_SAVE = HISTORY

CSV_CACHE_REFRESH = refresh_history_sql(
    CSV_CACHE_LOAD, new_bars(history="SELECT * FROM saved")
)

CSV_CACHE_SCREEN = report(CSV_CACHE_REFRESH)

CSV_CACHE_MIGRATE = refresh_history_sql(
    HISTORY, f"SELECT * FROM ({CSV_CACHE_LOAD}) ANTI JOIN saved USING (code, date)"
)

CSV_CACHE_AUDIT = f"""
SELECT file_name,
       CASE WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN bad_lines > 0 OR good_lines > dates THEN 'damaged'
            WHEN good_lines = 0 THEN 'empty' ELSE 'ok' END AS status,
       good_lines, bad_lines, dates, last_date, has_j
FROM (SELECT file_name, count(date) AS good_lines, count(line_no) - count(date) AS bad_lines,
             count(DISTINCT date) AS dates, max(date) AS last_date,
             count(j) FILTER (date IS NOT NULL) > 0 AS has_j
      FROM cache_files LEFT JOIN ({_PARSED_LINES}) USING (file_name) GROUP BY file_name)"""
