"""Helpers for running jobs under simulated executor loss."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait

from playmart.session import run_concurrently
from tests.helpers import assert_same_rows

# Stay below Spark's limit of four attempts per stage.
NUM_EXECUTOR_LOSSES = 3


def simulate_executor_loss(spark) -> int:
    """Drop all shuffle output and cached blocks, and return the number of registered shuffles."""
    jsc = spark.sparkContext._jsc
    env = jsc.sc().env()
    num_shuffles = env.mapOutputTracker().shuffleStatuses().size()
    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        env.blockManager().master().removeRdd(rdd_id, False)
    return num_shuffles


def assert_recovers_from_executor_loss(
    spark, data_dir: str, jobs: list[Callable]
) -> None:
    def run_job(job: Callable):
        return job(spark, data_dir).toArrow()

    num_losses = 0
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(run_job, job) for job in jobs]
        while num_losses < NUM_EXECUTOR_LOSSES and wait(futures, timeout=1.5).not_done:
            if simulate_executor_loss(spark):
                num_losses += 1

    assert num_losses
    for future, expected in zip(futures, run_concurrently(spark, run_job, jobs)):
        assert_same_rows(future.result(), expected)
