"""Helpers for measuring query cost from Spark stage metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter, populated on exit, of the rows that the block's stages ``read`` from files and ``shuffled``."""
    jvm_context = spark.sparkContext._jsc.sc()
    row_counts = Counter()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield row_counts
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        row_counts.update(
            read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
        )
