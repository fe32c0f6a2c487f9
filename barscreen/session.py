"""Spark session setup and the shared folder for intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Spark regenerates the plan description after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Bars are small but compute-heavy, so the default would leave cores idle on small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Avoid repeated overhead: a micro-batch generates more classes than the default codegen cache
    # holds, and an isolated session per stream would start new Python workers.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the package defaults. If omitted, ``master`` is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("barscreen")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(config or {})}).getOrCreate()
    if is_single_machine(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder,
    which lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not is_single_machine(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _temporary_folder())
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under :func:`get_shared_folder` without creating the folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="barscreen-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
