"""Time series operations over each symbol's bars in date order.

All functions expect one row per key and date. The length of a series is then bounded by the
calendar (about ten thousand rows), however skewed the raw feed is towards its symbol.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import collect_list, lead, row_number, sort_array, struct
from pyspark.sql.types import StructType

from barscreen.schemas import double_fields, schema_of

SYMBOL_KEYS = ("symbol",)
CODE_KEYS = ("code",)

SeriesFunction = Callable[[pa.Table, np.ndarray], dict[str, np.ndarray]]

_SERIES_START_COLUMN = "_starts_series"
_CHUNK_ROWS = 50_000


def series_window(keys: Sequence[str] = SYMBOL_KEYS) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending date."""
    return Window.partitionBy(*keys).orderBy("date")


def bar_number(keys: Sequence[str] = SYMBOL_KEYS) -> Column:
    """Return a bar's 1-based row number in its series. Days without a bar are not counted."""
    return row_number().over(series_window(keys))


def is_last_bar(keys: Sequence[str] = SYMBOL_KEYS) -> Column:
    """Return whether a bar is the latest in its series."""
    return lead("date").over(series_window(keys)).isNull()


def pack_series(
    bars: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collect ``date`` and ``columns`` into a sorted ``bars`` array, with one row per series."""
    sorted_bars = sort_array(collect_list(struct("date", *columns)))
    return bars.groupBy(*keys).agg(sorted_bars.alias("bars"))


def map_series(
    df: DataFrame,
    keys: Sequence[str],
    func: SeriesFunction,
    output_columns: Sequence[str],
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute ``output_columns`` as doubles over complete series and remove ``drop_columns``.

    ``func`` receives an Arrow table of many complete series in date order, and a mask marking the
    first row of each. This avoids the per-group overhead of ``applyInPandas``, which dominates
    when there are millions of short series. The operation reuses the shuffle and sort of any
    preceding :func:`series_window`. Spark cannot prune columns or push filters through it, so
    select and filter first.
    """

    def add_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches):
            results = func(table, table[_SERIES_START_COLUMN].to_numpy())
            table = table.drop_columns([*drop_columns, _SERIES_START_COLUMN])
            for name in output_columns:
                table = table.append_column(
                    name, pa.array(results[name], from_pandas=True)
                )
            yield from table.to_batches()

    schema = StructType(
        [*df.drop(*drop_columns).schema, *schema_of(**double_fields(*output_columns))]
    )
    flagged = df.withColumn(_SERIES_START_COLUMN, bar_number(keys) == 1)
    return flagged.sortWithinPartitions(*keys, "date").mapInArrow(add_columns, schema)


def _rebatch_by_series(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup a partition's record batches so that no series is split across tables."""
    buffer, row_count = [], 0
    for batch in batches:
        row_count += len(batch)
        start_indices = np.flatnonzero(
            batch[_SERIES_START_COLUMN].to_numpy(zero_copy_only=False)
        )
        if (
            row_count >= _CHUNK_ROWS
            and len(start_indices)
            and (buffer or start_indices[-1])
        ):
            yield pa.Table.from_batches([*buffer, batch[: start_indices[-1]]])
            batch = batch[start_indices[-1] :]
            buffer, row_count = [], len(batch)
        buffer.append(batch)
    if row_count:
        yield pa.Table.from_batches(buffer)
