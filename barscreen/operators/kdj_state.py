"""Incremental KDJ that resumes from saved state instead of recomputing the full series.

The state is a struct of the last ``n`` highs and lows, K, D and the count of trailing null RSVs.
Each series is one row with its bars in an array, so ``n`` and ``m`` can be columns.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from barscreen.functions.kernel import resume
from barscreen.functions.oscillator import j_line
from barscreen.operators.dedupe import latest_per_key
from barscreen.operators.indicators import with_rsv
from barscreen.operators.series import series_window
from barscreen.schemas import DATE, DOUBLE, INT, KDJ_LINES, LONG, TEXT, schema_of
from barscreen.session import checkpoint
from barscreen.settings import Periods

_NUMBERS = ArrayType(DOUBLE)
KDJ_STATE = schema_of(highs=_NUMBERS, lows=_NUMBERS, k=DOUBLE, d=DOUBLE, gap=LONG)
SAVED_STATES = schema_of(symbol=TEXT, n=INT, m=INT, last_date=DATE, state=KDJ_STATE)
STATE_KEY = ("symbol", "n", "m")
_RESUMED = schema_of(k=_NUMBERS, d=_NUMBERS, gap=LONG)
_PIECE_BARS = 16
_BLOCK_BARS = 100_000


class Extension(NamedTuple):
    """KDJ values for each new bar, and the updated states of the series that had new bars."""

    lines: DataFrame
    states: DataFrame


def with_periods(series: DataFrame, periods: Periods) -> DataFrame:
    """Add ``n`` and ``m`` from ``periods`` as literal columns."""
    return series.withColumns({"n": lit(periods.n), "m": lit(periods.m)})


def recover_states(
    history: DataFrame, periods: Periods, key: str = "symbol"
) -> DataFrame:
    """Rebuild states from the latest history rows, whose K and D must be valid for ``periods``.

    Each state is taken from the series' last bar with a non-null RSV. Series with no such bar
    in the input are omitted.
    """
    window = series_window([key]).rowsBetween(1 - periods.n, 0)
    prices = [
        collect_list(price).over(window).alias(f"{price}s") for price in ("high", "low")
    ]
    state = struct(*prices, "k", "d", lit(0).cast(LONG).alias("gap"))
    valid_states = (
        with_rsv(history.withColumn("state", state), periods.n, [key])
        .dropna(subset=["rsv", "k", "d"])
        .withColumnRenamed("date", "last_date")
    )
    latest = latest_per_key(valid_states, [key], ["last_date"], ["last_date", "state"])
    return with_periods(latest, periods)


def extend_kdj(
    states: DataFrame,
    series: DataFrame,
    key: str = "symbol",
    last_is_open: bool = False,
) -> Extension:
    """Resume KDJ from ``states`` over ``series``: one ``bars`` array per ``key``, ``n`` and ``m``.

    The output matches a full recomputation and keeps the series' other columns. Bars already
    covered by a state are skipped, and a series with no state starts from its first bar. If
    ``last_is_open``, each state excludes the series' last bar so that it can be reprocessed.
    """
    new_bars = F.filter(
        "bars", lambda bar: isnull("last_date") | (bar.date > col("last_date"))
    )
    pending = series.join(states, [key, "n", "m"], "left").withColumn("bars", new_bars)
    advanced = advance_state(pending, col("bars"), last_is_open=last_is_open)
    advanced = checkpoint(advanced).where(size("bars") > 0)
    closed_bars = F.slice(
        "bars", 1, size("bars") - _open_bar_count(col("bars"), last_is_open)
    )
    aligned_lines = {
        f"{prefix}{line}": F.slice(f"{line}_line", start, size("bars"))
        for prefix, start in (("", 2), ("prev_", 1))
        for line in ("k", "d")
    }
    passthrough_cols = series.drop("bars").columns
    lines = (
        advanced.withColumns(aligned_lines)
        .select(*passthrough_cols, inline(arrays_zip("bars", *aligned_lines)))
        .withColumn("j", j_line(col("k"), col("d")))
        .withColumn("prev_j", j_line(col("prev_k"), col("prev_d")))
        .select(*passthrough_cols, "bars.*", *KDJ_LINES, "prev_j")
    )
    updated = advanced.withColumn(
        "last_date", greatest("last_date", array_max(closed_bars.date))
    )
    return Extension(lines, updated.select(key, "n", "m", "last_date", "state"))


def advance_state(
    series: DataFrame, bars: Column, last: int | None = None, last_is_open: bool = False
) -> DataFrame:
    """Update each row's ``state`` with an array of bars, using the row's ``n`` and ``m``.

    A null or missing state means no prior history. Adds the arrays ``k_line`` and ``d_line``,
    whose element ``i`` is the value after ``i`` bars; see :func:`j_after`. If ``last`` is set,
    only that many trailing values are kept. If ``last_is_open``, the last bar is included in the
    arrays but excluded from the state; in that case ``last``, if set, must be at least 2.
    """
    state = col("state") if "state" in series.columns else lit(None).cast(KDJ_STATE)
    null_padding = F.array(lit(None).cast(DOUBLE))
    highs = concat(coalesce(state.highs, null_padding), bars.high)
    lows = concat(coalesce(state.lows, null_padding), bars.low)
    gap = coalesce(state.gap, lit(0))
    output_size = least(size(bars) + 1, lit(last))
    open_bars = _open_bar_count(bars, last_is_open)
    settings = struct(
        "n", "m", state.k.alias("k"), state.d.alias("d"), gap, output_size, open_bars
    )
    lookback = least(size(highs) - open_bars, col("n"))
    new_state = struct(
        F.slice(highs, -lookback - open_bars, lookback).alias("highs"),
        F.slice(lows, -lookback - open_bars, lookback).alias("lows"),
        element_at("resumed.k", -1 - open_bars).alias("k"),
        element_at("resumed.d", -1 - open_bars).alias("d"),
        col("resumed.gap").alias("gap"),
    )
    return (
        _with_resumed_kdj(series, highs, lows, bars.close, settings)
        .withColumns(
            {"state": new_state, "k_line": col("resumed.k"), "d_line": col("resumed.d")}
        )
        .drop("resumed")
    )


def j_after(bars: Column) -> Column:
    """Return J after the first ``bars`` bars passed to :func:`advance_state`; null out of range."""
    return j_line(get("k_line", bars), get("d_line", bars))


def _open_bar_count(bars: Column, last_is_open: bool) -> Column:
    return least(size(bars), lit(int(last_is_open)))


def _with_resumed_kdj(
    series: DataFrame, highs: Column, lows: Column, closes: Column, settings: Column
) -> DataFrame:
    """Add ``resumed`` by applying :func:`_resume_series` to the prices and ``settings`` fields.

    Spark puts thousands of rows in an Arrow batch regardless of array length, so prices are split
    into small chunks to bound the batch size. The last chunk of each series carries its other
    columns and receives the result, which avoids a shuffle or join.
    """
    prices = {"highs": highs, "lows": lows, "closes": closes}

    def build_chunk(start: Column) -> Column:
        is_last = start + _PIECE_BARS > size("highs")
        return struct(
            *[F.slice(name, start, _PIECE_BARS).alias(name) for name in prices],
            *[when(is_last, col(name)).alias(name) for name in ("settings", "series")],
        )

    chunk_starts = sequence(lit(1), size("highs"), lit(_PIECE_BARS))
    # Results depend on preceding rows, so mark the UDF nondeterministic to block filter pushdown.
    resume_udf = arrow_udf(_resume_chunks, _RESUMED).asNondeterministic()
    return (
        series.withColumns(
            {**prices, "settings": settings, "series": struct(*series.columns)}
        )
        .select(inline(transform(chunk_starts, build_chunk)))
        .withColumn("resumed", resume_udf(struct(*prices, "settings")))
        .where(isnotnull("series"))
        .select("series.*", "resumed")
    )


def _resume_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each series' result on its last chunk and null elsewhere. Series may span batches."""
    buffered = []
    for batch in batches:
        chunks = pa.concat_arrays([*buffered, batch])
        *prices, settings = chunks.flatten()
        is_last = settings.is_valid().to_numpy(zero_copy_only=False)
        bounds = np.append(0, np.flatnonzero(is_last) + 1)
        buffered = [chunks[bounds[-1] :]]
        reassembled = [
            pa.ListArray.from_arrays(arr.offsets.take(bounds), arr.values)
            for arr in prices
        ]
        resumed = _resume_series(*reassembled, *settings.drop_null().flatten())
        result_indices = pa.array(np.cumsum(is_last) - 1, mask=~is_last)
        yield resumed.take(result_indices[len(chunks) - len(batch) :])


def _resume_series(*columns: pa.Array) -> pa.Array:
    """Run :func:`_resume_block` on blocks of complete series, about ``_BLOCK_BARS`` bars each.

    This limits memory use, as the kernel's working arrays are many times the size of its input.
    """
    sizes = columns[0].value_lengths().to_numpy()
    block_ids = (np.cumsum(sizes) - sizes) // _BLOCK_BARS
    bounds = [0, *(np.flatnonzero(np.diff(block_ids)) + 1).tolist(), len(sizes)]
    blocks = (
        [column[start:stop] for column in columns] for start, stop in pairwise(bounds)
    )
    return pa.concat_arrays([_resume_block(*block) for block in blocks])


def _resume_block(
    highs: pa.Array,
    lows: pa.Array,
    closes: pa.Array,
    n: pa.Array,
    m: pa.Array,
    k: pa.Array,
    d: pa.Array,
    gap: pa.Array,
    output_sizes: pa.Array,
    open_bars: pa.Array | None = None,
) -> pa.Array:
    def to_numpy(array: pa.Array) -> np.ndarray:
        return array.to_numpy(zero_copy_only=False)

    num_new_bars = to_numpy(closes.value_lengths())
    *lines, gaps = resume(
        *(to_numpy(prices.flatten()) for prices in (highs, lows, closes)),
        to_numpy(highs.value_lengths()),
        num_new_bars,
        n=to_numpy(n),
        m=to_numpy(m),
        k=to_numpy(k),
        d=to_numpy(d),
        gap=to_numpy(gap),
        open_bars=0 if open_bars is None else to_numpy(open_bars),
    )
    tail_starts = np.repeat(
        np.cumsum(num_new_bars + 1) - to_numpy(output_sizes), num_new_bars + 1
    )
    lines = [line[np.arange(len(line)) >= tail_starts] for line in lines]
    offsets = pa.array(np.append(0, np.cumsum(to_numpy(output_sizes))), pa.int32())
    lists = [
        pa.ListArray.from_arrays(offsets, pa.array(line, from_pandas=True))
        for line in lines
    ]
    return pa.StructArray.from_arrays([*lists, pa.array(gaps)], names=_RESUMED.names)
