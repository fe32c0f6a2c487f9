"""Streaming source for the feed: an inbox where Parquet delivery files land in arrival order."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barscreen.functions.clock import epoch_micros
from barscreen.schemas import BAR_FEED
from barscreen.session import new_work_folder
from barscreen.sources.files import HadoopFolder, escape_glob
from barscreen.streaming.job import StreamJob


def read_feed(
    spark: SparkSession, inbox: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read the deliveries in ``inbox`` and its subfolders as a stream.

    With ``batch_bytes``, a backlog is read in micro-batches of about that size, oldest file first.
    """
    reader = spark.readStream.schema(BAR_FEED).option("recursiveFileLookup", True)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(escape_glob(inbox))


def replay(feed: DataFrame, job: StreamJob, num_batches: int = 3) -> DataFrame:
    """Run a new ``job`` over an archived feed in arrival order and return its result.

    The archive is split into ``num_batches`` batches of roughly equal size. The job stops after
    each one and restarts from its checkpoint, as it would under a scheduler.
    """
    folder = new_work_folder(feed.sparkSession, "replay")
    inbox = f"{folder}/inbox"
    for _ in _deliver_batches(feed, f"{folder}/pending", inbox, num_batches):
        job.start(read_feed(feed.sparkSession, inbox)).awaitTermination()
    return job.result()


def _deliver_batches(
    feed: DataFrame, staging: str, inbox: str, num_batches: int
) -> Iterator[None]:
    """Partition the feed by arrival time in one pass, then move batches to the inbox one by one."""
    spark = feed.sparkSession
    arrival = epoch_micros(col("received_at"))
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = feed.select(arrival.alias("arrival")).approxQuantile(
        "arrival", quantiles, 0.01
    )
    batch_index = sum(
        ((arrival > int(bound)).cast("int") for bound in bounds[:-1]), lit(0)
    )
    feed.withColumn("batch", batch_index).write.partitionBy("batch").parquet(staging)
    HadoopFolder(spark, inbox).create()
    for partition in (f"batch={i}" for i in range(num_batches)):
        if (batch_folder := HadoopFolder(spark, f"{staging}/{partition}")).exists():
            batch_folder.move_to(f"{inbox}/{partition}")
            yield
