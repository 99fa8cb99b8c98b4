"""Tests that audits detect injected table differences, value drift and missing events."""

import math
from datetime import date

from playmart.quality import comparison, delivery
from playmart.schemas import LOG_RECORDS
from tests.helpers import DAY_MS, NOON_MS, create_df, make_play, collect_sorted_rows


def test_diff_tables_reports_differences_by_key_and_column(spark):
    schema = "id int, text string, number double"
    common_rows = [(1, None, math.nan), (None, "a", 1.0)]
    left_df = spark.createDataFrame(
        [*common_rows, (2, "", 1.0), (3, "a", 1.0), (4, "a", 1.0)], schema
    )
    changed_rows = [
        (2, None, 1.0),
        (3, "a", 1.0),
        (3, "b", 2.0),
        (5, "a", 1.0),
        (6, "a", 1.0),
    ]
    right_df = spark.createDataFrame(
        [*common_rows, *common_rows, *changed_rows], schema
    )
    diff_df = comparison.diff_tables(left_df, right_df, ["id"])
    assert collect_sorted_rows(diff_df) == [
        ("number", 1, 2, 4, 1),
        ("text", 1, 2, 4, 2),
    ]


def test_drift_identifies_value_renamed_upstream(spark):
    schema = "level string, hour int"
    baseline_df = spark.createDataFrame([("free", 1), ("paid", None)], schema)
    renamed_rows = [("free", 1), ("free", 1), ("plus", None), ("gold", None)]
    current_df = spark.createDataFrame(renamed_rows, schema)
    drift = collect_sorted_rows(comparison.compute_value_drift(baseline_df, current_df))
    assert drift == [("hour", 0.0, 0.0, None, 0.0), ("level", 0.5, 0.5, "paid", -0.5)]
    assert comparison.compute_value_drift(baseline_df.limit(0), current_df).isEmpty()


def test_missing_events_are_attributed_to_session_start_date(spark):
    records = [
        make_play(item_in_session=item, ts=NOON_MS + item * DAY_MS)
        for item in (1, 4, 4, -1)
    ]
    records += [
        make_play(item_in_session=2, user_id="", ts=None),
        make_play(item_in_session=None),
    ]
    records += [make_play(session_id=2, item_in_session=item) for item in range(3)]
    result_df = delivery.count_missing_events(create_df(spark, LOG_RECORDS, records))
    assert collect_sorted_rows(result_df) == [
        (date(2020, 11, 1), 1, 0, 3, 0, 0.0),
        (date(2020, 11, 2), 1, 1, 3, 2, 0.4),
    ]
