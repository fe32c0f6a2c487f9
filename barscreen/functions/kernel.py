"""Recursive smoothing on NumPy arrays, for use on executors.

K and D depend on their own previous output, which a window function cannot read. These functions
take multiple series concatenated into one array, with NaN for missing values.
"""

import numpy as np

_BLOCK = 256
_VECTORISE_FROM = 16 * _BLOCK


def exponential_smooth(
    values: np.ndarray,
    is_start: np.ndarray,
    m: np.ndarray | int,
    trailing_gaps: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Exponentially smooth each series with smoothing factor a = 1/m.

    The level is initialised to the series' first non-missing value. A missing value, or one equal
    to the level, leaves it unchanged. Any other value x, after g missing values, updates it to
    ``(q*level + a*x) / (q + a)`` with ``q = (1 - a)**(g + 1)``, so decay continues across gaps.

    ``is_start`` marks the first row of each series. ``trailing_gaps`` counts missing values that
    follow a row but are omitted from the array, which lets a series resume mid-gap.
    Returns the level and the current gap length at each row.
    """
    is_valid = np.isfinite(values)
    scan_mask = is_valid | is_start
    end_positions = np.cumsum(np.broadcast_to(1 + trailing_gaps, values.shape))
    positions = (end_positions - trailing_gaps)[scan_mask]

    inputs = np.where(is_valid, values, np.nan)[scan_mask]
    alpha = np.broadcast_to(1 / m, values.shape)[scan_mask]
    is_seed = is_start[scan_mask] | np.isnan(np.roll(inputs, 1))
    steps = np.diff(positions, prepend=0)
    decay = np.power(1 - alpha, steps, out=1 - alpha, where=steps > 1)

    scan = _scan_blocks if len(inputs) >= _VECTORISE_FROM else _scan_rows
    levels = scan(is_seed, inputs, decay, alpha * inputs, decay + alpha)
    ffill_idx = np.cumsum(scan_mask) - 1
    return levels[ffill_idx], end_positions - positions[ffill_idx]


def _scan_rows(*terms: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence row by row, which avoids NumPy overhead on small inputs."""
    level, levels = np.nan, []
    for is_seed, value, decay, weighted_value, total_weight in zip(
        *(term.tolist() for term in terms)
    ):
        level = (
            value
            if is_seed or value == level
            else (decay * level + weighted_value) / total_weight
        )
        levels.append(level)
    return np.array(levels)


def _scan_blocks(*terms: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence vectorised across equal-sized blocks.

    Each pass initialises a block with the preceding block's final level from the previous pass.
    Once those levels converge, the result is bit-identical to :func:`_scan_rows`. The effect of
    the initial level decays well within one block, so two passes are usually enough.
    """
    size = len(terms[0])
    blocked_terms = [
        np.pad(term, (0, -size % _BLOCK)).reshape(-1, _BLOCK).T.copy() for term in terms
    ]
    levels = np.empty(blocked_terms[0].shape)
    prev_carry = None
    carry = np.zeros(levels.shape[1])
    with np.errstate(invalid="ignore", over="ignore"):
        while prev_carry is None or not np.array_equal(
            prev_carry, carry, equal_nan=True
        ):
            level = prev_carry = carry
            for step, (
                is_seed,
                value,
                decay,
                weighted_value,
                total_weight,
            ) in enumerate(zip(*blocked_terms)):
                level = np.where(
                    is_seed | (value == level),
                    value,
                    (decay * level + weighted_value) / total_weight,
                )
                levels[step] = level
            carry = np.append(0.0, level[:-1])
    return levels.T.ravel()[:size]


def lag_within_series(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Lag values by one row within each series, with NaN on the first row."""
    return np.where(is_start, np.nan, np.roll(values, 1))


def compute_rsv(
    high: np.ndarray,
    low: np.ndarray,
    close: np.ndarray,
    is_start: np.ndarray,
    n: np.ndarray | int,
) -> np.ndarray:
    """Compute RSV when one window frame cannot: for multiple or per-series ``n``, or streams."""
    row_idx = np.arange(len(close))
    has_full_window = row_idx - np.maximum.accumulate(row_idx * is_start) + 1 >= n
    window_bounds = np.column_stack(
        [np.where(has_full_window, row_idx + 1 - n, row_idx), row_idx + 1]
    ).ravel()
    with np.errstate(all="ignore"):
        lowest = np.minimum.reduceat(np.append(low, np.nan), window_bounds)[::2]
        highest = np.maximum.reduceat(np.append(high, np.nan), window_bounds)[::2]
        rsv = (close - lowest) / (highest - lowest) * 100
    return np.where(has_full_window & np.isfinite(rsv), rsv, np.nan)


def resume(
    high: np.ndarray,
    low: np.ndarray,
    close: np.ndarray,
    sizes: np.ndarray,
    new_bars: np.ndarray,
    *,
    n: np.ndarray | int,
    m: np.ndarray | int,
    k: np.ndarray | float,
    d: np.ndarray | float,
    gap: np.ndarray | int,
    open_bars: np.ndarray | int = 0,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute K and D incrementally from each series' saved state.

    Each series has ``sizes`` highs and lows: at least one historical bar, then its ``new_bars``.
    ``close`` covers only the new bars. ``k``, ``d`` and ``gap`` are the state at the last
    historical bar. Returns K and D from that bar onwards (``new_bars + 1`` values per series) and
    the final gap lengths, which exclude each series' last ``open_bars``.
    """
    end_offsets = np.cumsum(sizes)
    resume_idx = end_offsets - new_bars - 1
    bars_since_resume = np.arange(len(high)) - np.repeat(resume_idx, sizes)
    is_start = np.zeros(len(high), bool)
    is_start[end_offsets - sizes] = True
    padded_close = np.full(len(high), np.nan)
    trailing_gaps = np.zeros(len(high), int)
    padded_close[bars_since_resume > 0] = close
    trailing_gaps[resume_idx] = gap
    periods = np.repeat(m, sizes)

    rsv = compute_rsv(high, low, padded_close, is_start, np.repeat(n, sizes))
    rsv[resume_idx] = k
    k_line, gaps = exponential_smooth(rsv, is_start, periods, trailing_gaps)
    d_inputs = k_line.copy()
    d_inputs[resume_idx] = d
    d_line, _ = exponential_smooth(d_inputs, is_start, periods)
    return (
        k_line[bars_since_resume >= 0],
        d_line[bars_since_resume >= 0],
        gaps[end_offsets - 1 - open_bars],
    )
