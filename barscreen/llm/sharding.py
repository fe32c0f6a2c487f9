"""Shuffle a corpus into shards of equal row counts in two passes, using only Spark SQL.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniformly random
permutation of the corpus, which is split into contiguous, equal-sized shards.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    posexplode,
    shuffle,
    struct,
    xxhash64,
)

from barscreen.llm.tasks import unique_column_name, utf8

BUCKET_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 256
_MAX_BROADCAST_BUCKETS = 1_000_000


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive, zero-based ``slot`` within it.

    Shard sizes differ by at most one row. The result depends on the rows, ``seed`` and
    ``bucket_bytes``, not on partitioning or task retries. Identical texts with different ids are
    shuffled independently. Every row gets its own slot, including duplicates and rows with nulls.
    Empty input produces empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, got {num_shards}")
    row_bytes = length(utf8(text)).cast("long") + _ROW_OVERHEAD_BYTES
    total_rows, total_bytes = docs.agg(count("*"), F.sum(row_bytes)).first()
    num_buckets = max(num_shards, math.ceil((total_bytes or 0) / bucket_bytes))

    row_hash = xxhash64(lit(seed), doc_id, text)
    bucketed_df = docs.select(
        pmod(row_hash, num_buckets).cast("int").alias("bucket"),
        struct(row_hash.alias("draw"), struct("*").alias("row")).alias("record"),
    )
    # Spark's shuffle() is Fisher-Yates, seeded per partition. Using one bucket per partition and
    # sorting its records first ensures that a retried task produces the same permutation.
    sorted_records = array_sort(collect_list("record"), _compare_by_draw)
    shuffled_df = (
        bucketed_df.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .agg(sorted_records.alias("records"))
        .withColumn("records", shuffle("records", seed * num_buckets % (1 << 62)))
    )
    exploded_df = shuffled_df.join(
        _compute_bucket_offsets(bucketed_df, num_buckets), "bucket"
    ).select("start", posexplode("records").alias("offset", "record"))

    position_col = unique_column_name(docs, "position")
    position = col(position_col)
    num_rows = max(total_rows, 1)
    shard = _integer_divide(position * num_shards, num_rows)
    slot = position - _integer_divide(shard * num_rows + num_shards - 1, num_shards)
    return (
        exploded_df.select(
            "record.row.*", (col("start") + col("offset")).alias(position_col)
        )
        .withColumns({"shard": shard.cast("int"), "slot": slot})
        .drop(position_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write ``shard=N`` Parquet partitions to a new ``folder`` and read the table back.

    Each bucket is written in slot order by the task that shuffled it.
    """
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder, compression="zstd")
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def _compute_bucket_offsets(bucketed_df: DataFrame, num_buckets: int) -> DataFrame:
    """Return each bucket's start offset: the number of records in all preceding buckets."""
    running_total = F.sum("count").over(Window.orderBy("bucket"))
    counts_df = bucketed_df.groupBy("bucket").count()
    offsets_df = counts_df.select(
        "bucket", (running_total - col("count")).alias("start")
    )
    return (
        broadcast(offsets_df) if num_buckets <= _MAX_BROADCAST_BUCKETS else offsets_df
    )


def _compare_by_draw(left: Column, right: Column) -> Column:
    return (left["draw"] > right["draw"]).cast("int") - (
        left["draw"] < right["draw"]
    ).cast("int")


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
