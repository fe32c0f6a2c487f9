"""Helpers for running Python tasks on size-bounded blocks and checkpointing their output."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from barscreen.llm.arrays import lengths_to_offsets
from barscreen.session import checkpoint

BLOCK_SIZE = 2 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in rows.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def block_slices(column: pa.Array, block_size: int = BLOCK_SIZE) -> Iterator[slice]:
    """Yield row slices of up to ``block_size`` bytes or list elements, or one oversized row."""
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + block_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int = BLOCK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks based on the size of their ``text`` column."""
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_size):
            yield batch[row_slice]
    _release_unused_memory()


def apply_in_blocks(
    function: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``function`` as an Arrow UDF, in blocks sized by the first column."""

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in block_slices(arrays[0]):
                yield function(*(array[row_slice] for array in arrays))
        _release_unused_memory()

    return arrow_udf(apply, return_type)(*columns)


def with_struct_fields(rows: DataFrame, struct: Column, **names: str) -> DataFrame:
    """Add struct fields as columns, mapped as ``field="column"``, replacing any of the same name."""
    temp_col = unique_column_name(rows, "fields")
    fields = {name: col(temp_col)[field] for field, name in names.items()}
    return rows.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[Iterator[dict]]:
    """Yield a row iterator for each group in a partition already sorted by ``keys``."""
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), 256)
        for row in batch.slice(start, 256).to_pylist()
    )
    yield from (group for _, group in groupby(rows, itemgetter(*keys)))
    _release_unused_memory()


def checkpoint_and_free_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory and have Spark delete upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        # Spark reads this setting when a DataFrame is created, so create a new one.
        return checkpoint(rows.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def bounded_sample(rows: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows, ordered by a hash of ``key``, regardless of partitioning."""
    sample_key = uniform(col(key))
    # Pre-filter to keep the number of rows sent to the final top-k near the limit.
    candidates = rows.filter(sample_key < (2 * limit + 100) / max(rows.count(), 1))
    return candidates.orderBy(sample_key, key).limit(limit)


def uniform(*keys: Column) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a size-bounded object with its class, which need not be installed on workers."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def _release_unused_memory() -> None:
    """Return unused memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self.model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
