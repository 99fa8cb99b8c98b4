"""Tests that jobs return the same rows when shuffle output and cached blocks are lost mid-run."""

from playmart.registry import JOBS
from tests.lost_work import assert_recovers_from_executor_loss

# Together, these jobs cover split joins, date-partitioned writes, sampled range partitioning,
# sliced windows and iterative algorithms.
JOB_NAMES = [
    "bulk_load_incremental",
    "compact_songplays",
    "lookup_songs",
    "input_file_manifest",
    "song_transition_rank",
]


def test_jobs_recover_from_lost_shuffle_output_and_cached_blocks(
    spark, usual, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_recovers_from_executor_loss(spark, usual, [JOBS[name] for name in JOB_NAMES])
