"""A small market dataset with data quality issues at a much higher rate than in real data.

All data is synthetic, and the CSV files are intentionally malformed.
"""

import math
import random
from datetime import date, datetime, time, timedelta

from barscreen.operators.skew import ROWS_PER_TASK_SETTING
from barscreen.schemas import BAR_VALUES, KDJ_LINES
from barscreen.sources.csv_cache import HEADER
from tests.builders import listing_rows

# Force small inputs through the code paths used at scale: hot keys, series split across
# Arrow batches, and shuffle joins.
SMALL_TASK_CONFIG = {
    ROWS_PER_TASK_SETTING: 6,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_TODAY = date(2025, 6, 30)
_WEEKDAYS = [
    day
    for days_ago in range(220, -5, -1)
    if (day := _TODAY - timedelta(days=days_ago)).weekday() < 5
]
_NON_FINITE_VALUES = (None, math.nan, math.inf, -math.inf)
_MALFORMED_CODES = (
    "",
    "1",
    " 600001",
    "_600001",
    ".6",
    "a+b c",
    "50%",
    "６００００１",
    "𝟞00001",
)
_SHANGHAI_CODES = [
    "607999",
    "600001",
    "600002",
    "600003",
    "600001",
    "600009",
    None,
    "000002",
]
_SHENZHEN_CODES = ["000001", "000002", "000003", "000004", None, *_MALFORMED_CODES]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    feed = _generate_bar_feed(rng)
    listings = listing_rows(_SHANGHAI_CODES, _SHENZHEN_CODES)
    listings["sh_listing"][4]["security_name"] = None
    listings["sz_listing"][0]["industry"] = "ALL"
    listings["sz_listing"][1] |= {"a_share_name": None, "industry": "C 机械"}
    return {
        "bar_feed": feed,
        "stored_bars": _generate_stored_bars(rng, feed),
        "cache_files": [
            {"file_name": name, "content": text}
            for name, text in _build_cache_files().items()
        ],
        "watch_rules": _rules(rng),
        "trading_days": [{"trade_date": day} for day in _WEEKDAYS if day.day != 2],
        "provider_answers": _generate_provider_responses(rng, feed),
        **listings,
    }


def _random_walk_bars(
    rng: random.Random, days: list[date], flat: range = range(0)
) -> list[dict]:
    bars, close = [], 20.0
    for index, day in enumerate(days):
        open_price = close
        volatility = 0 if index in flat else 1
        close = round(close + volatility * rng.gauss(0, 0.7), 2)
        volume = float(rng.choice([100, 100, 100, 150, 400]))
        high = round(max(open_price, close) + volatility * rng.random(), 2)
        low = round(min(open_price, close) - volatility * rng.random(), 2)
        values = (open_price, high, low, close, volume, volume * close, volume / 1e4)
        bars.append({"date": day, **dict(zip(BAR_VALUES, values))})
    return bars


def _generate_bar_feed(rng: random.Random) -> list[dict]:
    shared_bars = _random_walk_bars(rng, _WEEKDAYS)
    bars_by_symbol = {
        "sh607999": _random_walk_bars(rng, _WEEKDAYS, flat=range(125, 146)),
        "sh600001": shared_bars,
        "sz𝟞00001": shared_bars,
        "sz６００００１": shared_bars,
        "sh600002": _random_walk_bars(
            rng, _WEEKDAYS[:40] + _WEEKDAYS[90:], flat=range(12)
        ),
        "sh600003": _random_walk_bars(
            rng, [date(1990, 12, 20) + timedelta(days=n) for n in range(40)]
        ),
        "sz000001": [
            bar | {name: bar[name] - 21 for name in ("open", "high", "low", "close")}
            for bar in _random_walk_bars(rng, _WEEKDAYS)
        ],
        "sz000002": _random_walk_bars(rng, _WEEKDAYS[-30:]),
        "sh000002": _random_walk_bars(rng, _WEEKDAYS[-14:]),
        "sz000003": _random_walk_bars(rng, [_TODAY]),
        "sz000004": _random_walk_bars(rng, _WEEKDAYS[-50:], flat=range(50)),
        **{
            "sz" + code: _random_walk_bars(rng, _WEEKDAYS[-18:])
            for code in _MALFORMED_CODES[:7]
        },
        **{
            symbol: _random_walk_bars(rng, _WEEKDAYS[5:8])
            for symbol in (None, "SH600001", "sh600001\n")
        },
    }
    poll_times = (
        "02:30",
        "10:00",
        "14:00",
        "15:00",
        "15:00:00.000001",
        "16:00",
        "16:00:00.000001",
    )
    rows = []
    for symbol, bars in bars_by_symbol.items():
        for bar in bars:
            scheduled_at = datetime.combine(min(bar["date"], _TODAY), time(15, 30))
            delay = timedelta(days=rng.choices([0, 3, 10, 40], [90, 5, 3, 2])[0])
            rows.append({**bar, "symbol": symbol, "received_at": scheduled_at + delay})
            num_polls = (
                60
                if (symbol, bar["date"]) == ("sh607999", _TODAY)
                else rng.random() < 0.15
            )
            for _ in range(num_polls):
                polled_at = datetime.combine(
                    bar["date"], time.fromisoformat(rng.choice(poll_times))
                )
                close = bar["close"] + rng.choice([0, 0, 0, 0.3, -4])
                rows.append(
                    {**bar, "symbol": symbol, "received_at": polled_at, "close": close}
                )
    # This timestamp falls in a daylight saving gap in the test session's time zone.
    rows.append({**rows[0], "date": None, "received_at": datetime(2025, 3, 9, 2, 30)})
    rng.shuffle(rows)
    for index, row in enumerate(rows):
        row["feed_id"] = index - 100
        if rng.random() < 0.04:
            row[rng.choice(BAR_VALUES)] = rng.choice(_NON_FINITE_VALUES)
    return rows + rng.choices(rows, k=80) + rows[:1] * 20


def _generate_stored_bars(rng: random.Random, feed: list[dict]) -> list[dict]:
    lag_days = {
        "607999": 5,
        "600001": 0,
        "600003": 0,
        "000001": 60,
        "000004": -3,
        "": 9,
        ".6": 9,
    }
    rows = [
        {**row, "code": code}
        for row in feed
        if (code := (row["symbol"] or "??x")[2:]) in lag_days and rng.random() < 0.95
        if row["date"] is None or row["date"] <= _TODAY - timedelta(days=lag_days[code])
    ]
    for code in ("699999", "a/b", "a:b", "%2F", "%25", "..", "*?[x]"):
        rows += [{**bar, "code": code} for bar in _random_walk_bars(rng, _WEEKDAYS[:3])]
    rows += [
        {"code": "000003", "date": None},
        {"code": "688888", "date": _TODAY, "close": 1e-300},
    ]
    kdj_values = (
        *_NON_FINITE_VALUES,
        -0.001,
        10.0,
        10.0,
        10.0,
        20.0,
        80.0,
        90.0,
        90.0,
        90.0,
        12345.678,
    )
    return [
        row | {"row_id": row_id} | {line: rng.choice(kdj_values) for line in KDJ_LINES}
        for row_id, row in enumerate(rows)
    ]


def _build_cache_files() -> dict[str, str]:
    valid_csv = f"{HEADER}\n2025-06-20,1,2,0.5,1.5,10,15,0.1,1,2,3\n"
    edge_case_lines = [
        " 2025-06-02 , 1e1 ,+2.,.5,-1E-2,1d,0x10,1e999,nan,inf,--",
        '2025-06-03 00:00:00,"1",\t2,1 0,１,e,.,1_0,停牌,Infinity,7,extra,fields',
        "2025-06-04,1,1,1,1,1,1,1,1,1,1",
        "",
        "   ",
        HEADER,
        "2025-02-30,1,1,1,1,1,1,1,1,1,1",
        "2025-6-5,1",
        "2025-06-05 09:30:00,1",
        "0000-01-01,1",
        ",1",
        "2025-06-04,2,2",
        "2025-06-06,1\r2025-06-09,1",
        "2025-06-1",
    ]
    return {
        "600001.csv": "\n".join([HEADER, *edge_case_lines]),
        "000001.csv": "\ufeff" + valid_csv.replace("\n", "\r\n"),
        "600002.csv": "date,open,high,low,close,volume,amount,turnover\n2025-07-09,1,2,1,2,3,4,5",
        "600003.csv": "\n2025-06-20,1,2,0.5,1.5",
        "000002.csv": "",
        "000003.csv": HEADER,
        "000004.csv": "2025-06-20,1,2,0.5,1.5\n",
        **{
            f"{code}.csv": valid_csv
            for code in (*_MALFORMED_CODES, "x.csv", "600001 (1)", "a%20b")
        },
        "600001 12:30.csv": valid_csv,
        **dict.fromkeys(
            ("607999.CSV", "607999.csv.bak", "607999.csv.gz", "notes.txt"), valid_csv
        ),
    }


def _rules(rng: random.Random) -> list[dict]:
    codes = (
        ["607999"] * 6
        + _SHANGHAI_CODES
        + ["000001", "000003", "000004", "sh600001", "699999"]
    )
    return [
        {
            "rule_id": rule_id,
            "watcher_id": rng.choice([1, 1, 1, 2, 3, rule_id]),
            "code": rng.choice(codes),
            "n": rng.choice([None, None, None, 9, 9, 5, 2, 1, 0, -9, 2**31 - 1]),
            "m": rng.choice([None, None, None, 3, 3, 2, 1, 0, 1000]),
            "oversold": rng.choice(
                [None, None, None, 20, 45.5, 80, math.nan, -math.inf]
            ),
            "overbought": rng.choice(
                [None, None, None, 80, 55.5, 20, math.nan, math.inf]
            ),
            "created_at": datetime.combine(rng.choice(_WEEKDAYS), time(15, 30)),
        }
        for rule_id in range(400)
    ]


def _generate_provider_responses(rng: random.Random, feed: list[dict]) -> list[dict]:
    symbols = sorted({row["symbol"] for row in feed}, key=str)
    return [
        {
            "answer_id": response_id,
            "symbol": rng.choice(symbols),
            "adjust": rng.choice(["qfq", "qfq", "qfq", "hfq", "", None]),
            "error": rng.choice([None, "", "timed out"]),
            "bars": rng.choice([None, [], *[[None, *rng.choices(feed, k=200)]] * 5]),
        }
        for response_id in range(5 * len(symbols))
    ]
