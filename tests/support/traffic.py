"""Shuffle and output metrics for the Spark jobs run by a block of code."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def traffic(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with the block's 'shuffled' and 'written' bytes and 'rows_shuffled' count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    # PySpark's status tracker provides the stage IDs, but their I/O metrics are only available from the JVM.
    tracker = sc.statusTracker()
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert stage_ids
    for stage in map(jvm_context.statusStore().lastStageAttempt, stage_ids):
        metrics.update(
            shuffled=stage.shuffleWriteBytes(),
            rows_shuffled=stage.shuffleWriteRecords(),
            written=stage.outputBytes(),
        )
