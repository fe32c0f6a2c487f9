"""Column expressions for the KDJ oscillator."""

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when

from barscreen.functions.values import finite_or_null


def rolling(
    agg_func: Callable[[Column], Column],
    value: Column,
    window: WindowSpec,
    window_size: int,
    ending: int = 0,
) -> Column:
    """Apply ``agg_func`` over ``window_size`` rows, returning null unless all have a value.

    ``ending`` is the frame's end offset: 0 includes the current row, -1 ends at the previous row.
    """
    frame = window.rowsBetween(ending - window_size + 1, ending)
    return when(count(value).over(frame) == window_size, agg_func(value).over(frame))


def raw_stochastic(close: Column, lowest: Column, highest: Column) -> Column:
    """Compute RSV, the close's percentage position in the price range; null for a zero range.

    Pass named columns, because Spark evaluates a window expression once per occurrence.
    """
    return finite_or_null(try_divide(close - lowest, highest - lowest) * 100)


def smoothing_step(level: Column, value: Column, gap: Column, m: int) -> Column:
    """Update a smoothed ``level`` with one ``value`` that follows ``gap`` missing values.

    This is a single step of :func:`barscreen.functions.kernel.exponential_smooth`.
    """
    alpha = 1 / m
    decay = F.pow(lit(1 - alpha), gap + 1)
    updated_level = when(
        value != level, (decay * level + alpha * value) / (decay + alpha)
    )
    return coalesce(updated_level, level, value)


def j_line(k: Column, d: Column) -> Column:
    """Compute J = 3K - 2D, which can fall outside 0..100."""
    return 3 * k - 2 * d
