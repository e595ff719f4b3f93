"""Count the records that Spark jobs read and shuffle."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def records_moved(spark):
    """Yield a counter of the block's ``read`` and ``shuffled`` records, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    previous_job_ids = get_job_ids()
    record_counts = Counter()
    yield record_counts
    for stage_id in {
        n
        for job_id in get_job_ids() - previous_job_ids
        for n in tracker.getJobInfo(job_id).stageIds
    }:
        # Long-running sessions evict skipped stages immediately; those processed no records.
        if tracker.getStageInfo(stage_id) is not None:
            stage = context.statusStore().lastStageAttempt(stage_id)
            record_counts.update(
                read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords()
            )
