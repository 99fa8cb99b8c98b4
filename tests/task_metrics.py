"""Helpers for collecting an action's stage metrics, even if its shuffle files were cleaned up."""

import uuid
from collections.abc import Callable
from typing import NamedTuple


class StageMetrics(NamedTuple):
    shuffled_rows: int
    shuffled_bytes: int
    written_bytes: int
    most_fetched_rows: int
    read_rows: int


def run_with_stage_metrics(spark, action: Callable) -> tuple:
    """Run an action and return its result and per-stage metrics.

    The metrics cover shuffle writes, output bytes, max shuffle rows read per task and input rows.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0

    def get_stage_metrics(stage) -> StageMetrics:
        task_summary = store.taskSummary(stage.stageId(), stage.attemptId(), quantiles)
        max_fetched_rows = (
            task_summary.get().shuffleReadMetrics().readRecords().head()
            if task_summary.isDefined()
            else 0
        )
        shuffle_write = stage.shuffleWriteRecords(), stage.shuffleWriteBytes()
        return StageMetrics(
            *shuffle_write,
            stage.outputBytes(),
            int(max_fetched_rows),
            stage.inputRecords()
        )

    return result, [
        get_stage_metrics(store.lastStageAttempt(stage_id)) for stage_id in stage_ids
    ]
