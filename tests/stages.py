"""Test helper for counting the Spark stages and tasks run by a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that, on exit, holds the completed task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stages = map(
        tracker.getStageInfo, sorted({stage for job in jobs for stage in job.stageIds})
    )
    task_counts += [
        stage.numCompletedTasks for stage in stages if stage and stage.numCompletedTasks
    ]
