"""Capture Spark stage metrics for the jobs run in a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated with the block's stage metrics when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(job_tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids))
