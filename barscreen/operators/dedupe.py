"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the latest row per key, ordered by ``order_by``.

    Partial aggregation reduces a hot key to one row per task before the shuffle. Ties on
    ``order_by`` are broken deterministically by the values of ``columns``.
    """
    row = struct(*dict.fromkeys([*order_by, *columns]))
    latest = df.groupBy(*keys).agg(F.max(row).alias("latest"))
    return latest.select(*keys, *[f"latest.{name}" for name in columns])
