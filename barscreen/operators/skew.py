"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

ROWS_PER_TASK_SETTING = "spark.barscreen.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_TASK = 100
_LARGE_KEYS_PER_TASK = 5


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core and bounds the number of rows per task."""
    max_task_rows = _LARGE_KEYS_PER_TASK * rows_per_task(spark)
    return max(spark.sparkContext.defaultParallelism, row_count // max_task_rows + 1)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: int = 1
) -> DataFrame | None:
    """Return the keys too large for one task with their ``shards``, or None if there are none.

    Sizes are estimated from a sample, as they only affect partitioning and never the results. The
    list is materialized once and capped at ``MAX_HOT_KEYS`` rows, so it is safe to broadcast. A key
    beyond the cap holds less than ``1 / MAX_HOT_KEYS`` of the rows and is not split.
    ``weight`` is the processing cost of each row relative to an ordinary row.
    """
    rows_per_shard = max(1, rows_per_task(df.sparkSession) // weight)
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_shard)
    hot_keys = (
        df.select(*keys)
        .sample(sample_fraction, seed=0)
        .groupBy(struct(*keys).alias("hot_key"))
        .agg(ceil(count("*") / (sample_fraction * rows_per_shard)).alias("shards"))
        .filter(col("shards") > 1)
        .orderBy(desc("shards"))
        .limit(MAX_HOT_KEYS)
    )
    collected = hot_keys.toArrow()
    return (
        df.sparkSession.createDataFrame(collected, hot_keys.schema)
        if len(collected)
        else None
    )


def with_shard_count(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``shards``, the shard count for each row's key, which is 1 unless the key is hot."""
    joined = df.join(broadcast(hot_keys), struct(*keys) == col("hot_key"), "left")
    return joined.drop("hot_key").fillna({"shards": 1})


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    weight: int = 1,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``skewed_df`` across tasks.

    The salt is a hash of ``salt_columns``, which distinguish rows with the same key, so a retried
    task sends its rows to the same partitions. Only hot keys are replicated in ``lookup_df``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join must be inner or left, got {how!r}")
    hot_keys = find_hot_keys(skewed_df, join_keys, weight)
    if hot_keys is None:
        return skewed_df.join(lookup_df, list(join_keys), how)
    salt = pmod(xxhash64(*salt_columns), "shards")
    all_salts = explode(sequence(lit(0), col("shards") - 1))
    salted = (
        with_shard_count(skewed_df, hot_keys, join_keys)
        .withColumn("shard", salt)
        .drop("shards")
    )
    replicated = (
        with_shard_count(lookup_df, hot_keys, join_keys)
        .withColumn("shard", all_salts)
        .drop("shards")
    )
    return salted.join(replicated, [*join_keys, "shard"], how).drop("shard")
