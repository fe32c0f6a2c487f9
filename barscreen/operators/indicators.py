"""The KDJ oscillator over a long table of bars.

Price ranges, RSV and J are native window and column expressions. The recursive smoothing of K
and D runs in Python, on Arrow batches, and all of it shares one shuffle and one sort.
"""

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from barscreen.functions.kernel import (
    lag_within_series,
    exponential_smooth,
    compute_rsv,
)
from barscreen.functions.oscillator import j_line, raw_stochastic, rolling
from barscreen.operators.series import SYMBOL_KEYS, series_window, map_series
from barscreen.schemas import KDJ_INPUTS, KDJ_LINES
from barscreen.settings import DEFAULT_PERIODS, Periods

_SMOOTHED_COLUMNS = ("k", "d", "prev_k", "prev_d")
KDJ_COLUMNS = (*_SMOOTHED_COLUMNS, "j", "prev_j")

_RsvFunction = Callable[[pa.Table, np.ndarray, str], np.ndarray]


def with_rsv(
    bars: DataFrame, n: int = DEFAULT_PERIODS.n, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Add the ``lowest`` low and ``highest`` high of the last ``n`` bars, and ``rsv``."""
    series = series_window(keys)
    ranged = bars.withColumns(
        {
            "lowest": rolling(F.min, col("low"), series, n),
            "highest": rolling(F.max, col("high"), series, n),
        }
    )
    return ranged.withColumn(
        "rsv", raw_stochastic(*map(col, ("close", "lowest", "highest")))
    )


def with_smoothed(
    rows: DataFrame,
    column: str,
    m: int = DEFAULT_PERIODS.m,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """Add ``smoothed``: the exponential mean of ``column`` with weight 1/m, carried over nulls."""
    if m < 1:
        raise ValueError(f"m must be at least 1, got {m}")

    def compute(table: pa.Table, starts: np.ndarray) -> dict[str, np.ndarray]:
        return {"smoothed": exponential_smooth(table[column].to_numpy(), starts, m)[0]}

    return map_series(rows, keys, compute, ["smoothed"])


def kdj(
    bars: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    keys: Sequence[str] = SYMBOL_KEYS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Turn ``high``, ``low`` and ``close`` into ``k``, ``d`` and ``j``, null during warm-up.

    Prices named in ``keep`` stay, as do all other columns but stale lines. The previous bar's
    lines come along as ``prev_k``, ``prev_d`` and ``prev_j``, which saves the shuffle that a
    ``lag`` would need afterwards.
    """
    carried = [name for name in bars.columns if name in keep or name not in KDJ_INPUTS]
    ranged = with_rsv(bars, periods.n, keys).select(*dict.fromkeys([*carried, "rsv"]))
    return kdj_from_rsv(ranged, periods.m, keys)


def with_kdj(
    bars: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    keys: Sequence[str] = SYMBOL_KEYS,
) -> DataFrame:
    """:func:`kdj`, added to the whole bars."""
    return kdj(bars, periods, keys, keep=KDJ_INPUTS)


def kdj_from_rsv(
    rows: DataFrame,
    m: int,
    keys: Sequence[str] = SYMBOL_KEYS,
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Turn ``rsv`` into the ``KDJ_COLUMNS``; with ``suffixes``, several of them in one pass."""
    return _with_kdj_columns(
        rows,
        keys,
        dict.fromkeys(suffixes, m),
        lambda table, starts, suffix: table[f"rsv{suffix}"].to_numpy(),
        consumed=[f"rsv{suffix}" for suffix in suffixes],
    )


def kdj_grid(
    bars: DataFrame, grid: Sequence[Periods], keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """:func:`kdj` for each of several settings, told apart by the columns ``n`` and ``m``.

    The settings are computed side by side and become rows last, so bars are shuffled once. The
    price ranges are taken along with the smoothing here: a sliding frame aggregates all of its
    rows anew for every bar, which for several long ranges outweighs the rest of the query.
    """
    settings = {f"_{periods.n}_{periods.m}": periods for periods in grid}

    def rsv(table: pa.Table, starts: np.ndarray, suffix: str) -> np.ndarray:
        prices = (table[name].to_numpy() for name in KDJ_INPUTS)
        return compute_rsv(*prices, starts, settings[suffix].n)

    rows = [
        struct(
            lit(periods.n).alias("n"),
            lit(periods.m).alias("m"),
            *[col(name + suffix).alias(name) for name in KDJ_COLUMNS],
        )
        for suffix, periods in settings.items()
    ]
    smoothing = {suffix: periods.m for suffix, periods in settings.items()}
    wide = _with_kdj_columns(bars, keys, smoothing, rsv, consumed=KDJ_INPUTS)
    return wide.select(
        *bars.drop(*KDJ_INPUTS, *KDJ_COLUMNS).columns, inline(array(*rows))
    )


def attach_indicators(
    bars: DataFrame, indicators: DataFrame, keys: Sequence[str] = SYMBOL_KEYS
) -> DataFrame:
    """Join a separately kept table of K, D and J onto its bars, in place of stale lines."""
    on = [*keys, "date"]
    return bars.drop(*KDJ_LINES).join(indicators.select(*on, *KDJ_LINES), on)


def _with_kdj_columns(
    rows: DataFrame,
    keys: Sequence[str],
    smoothing: Mapping[str, int],
    rsv: _RsvFunction,
    consumed: Sequence[str],
) -> DataFrame:
    """Add the ``KDJ_COLUMNS`` under each suffix of ``smoothing``, which gives its ``m``."""

    def compute(table: pa.Table, starts: np.ndarray) -> dict[str, np.ndarray]:
        columns = {}
        for suffix, m in smoothing.items():
            k, _ = exponential_smooth(rsv(table, starts, suffix), starts, m)
            d, _ = exponential_smooth(k, starts, m)
            lines = (k, d, lag_within_series(k, starts), lag_within_series(d, starts))
            columns |= {
                name + suffix: line for name, line in zip(_SMOOTHED_COLUMNS, lines)
            }
        return columns

    added = [name + suffix for suffix in smoothing for name in _SMOOTHED_COLUMNS]
    j_lines = {
        f"{when}j{suffix}": j_line(col(f"{when}k{suffix}"), col(f"{when}d{suffix}"))
        for suffix in smoothing
        for when in ("", "prev_")
    }
    return map_series(
        rows.drop(*KDJ_COLUMNS), keys, compute, added, consumed
    ).withColumns(j_lines)
