"""Test that reloading a few quarantined records doesn't shuffle their entire date partitions."""

import pytest

from playmart.operators.keyed import empty_dataframe, union_all
from playmart.plans import bulk, recovery
from playmart.schemas import (
    LOG_RECORDS,
    QUARANTINE,
    RECORD_CORRECTIONS,
    SONG_RECORDS,
    SONGPLAYS,
    TIME,
)
from tests.helpers import NOON_MS
from tests.task_metrics import run_with_stage_metrics

NUM_EVENTS = 20_000


@pytest.fixture
def loaded(spark, warehouse):
    """Load synthetic events. The last two are quarantined; one duplicates the first event's key."""
    logs_df = spark.range(NUM_EVENTS + 1).selectExpr(
        "'a.json' AS file_path",
        "id AS line_no",
        f"{NOON_MS} + id % {NUM_EVENTS} AS ts",
        "'7' AS user_id",
        f"if(id < {NUM_EVENTS - 1}, 'F', 'too long') AS gender",
    )
    logs_df = union_all([empty_dataframe(spark, LOG_RECORDS), logs_df])
    bulk.load_records(warehouse, empty_dataframe(spark, SONG_RECORDS), logs_df)
    return warehouse


def assert_reload_shuffles_few_rows(warehouse, reload_fn) -> None:
    _, stages = run_with_stage_metrics(warehouse.spark, reload_fn)
    counts = [warehouse.read(table).count() for table in (SONGPLAYS, TIME, QUARANTINE)]
    assert counts == [NUM_EVENTS, NUM_EVENTS, 0]
    assert 0 < sum(stage.shuffled_rows for stage in stages) < NUM_EVENTS / 100


def test_reload_corrected_shuffles_only_rows_with_matching_timestamps(spark, loaded):
    rows = [
        (n, "logs", "a.json", n, "gender", "F") for n in (NUM_EVENTS - 1, NUM_EVENTS)
    ]
    corrections_df = spark.createDataFrame(rows, RECORD_CORRECTIONS)
    assert_reload_shuffles_few_rows(
        loaded, lambda: recovery.reload_corrected(loaded, corrections_df)
    )


def test_reload_without_long_text_shuffles_only_rows_with_matching_timestamps(loaded):
    assert_reload_shuffles_few_rows(
        loaded, lambda: recovery.reload_without_long_text(loaded)
    )
