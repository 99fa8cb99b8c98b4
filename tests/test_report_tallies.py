"""Tests that reports from pre-aggregated counts stay consistent with the fact table."""

from datetime import date

import pytest

from playmart.analytics.reports import build_standard_reports
from playmart.operators.keyed import union_all
from playmart.plans import maintenance
from playmart.plans.report_tallies import REPORT_TALLIES, get_current_reports, refresh
from playmart.schemas import SONGPLAYS, TIME
from playmart.sources.dataset import open_job_warehouse
from playmart.storage.tables import Change
from tests.helpers import (
    DAY_MS,
    NOON_MS,
    Crash,
    assert_same_rows,
    millis_to_datetime,
    create_df,
    collect_sorted_rows,
)
from tests.task_metrics import run_with_stage_metrics

FIRST, SECOND, THIRD = (date(2020, 11, day) for day in (1, 2, 3))


def create_songplays_df(spark, **ts_by_title: int | None):
    """Create a DataFrame with one songplay per title, at the given time in epoch milliseconds."""
    rows = [
        {"song": title, "start_time": ts and millis_to_datetime(ts)}
        for title, ts in ts_by_title.items()
    ]
    return create_df(spark, SONGPLAYS.schema, rows)


def get_report_user_counts(warehouse, report_name: str) -> dict[str, int]:
    return dict(
        collect_sorted_rows(
            get_current_reports(warehouse).filter(f"report = '{report_name}'"),
            "label",
            "users",
        )
    )


def test_refresh_recomputes_only_changed_partitions(spark, warehouse, crash_at):
    warehouse.append(
        SONGPLAYS,
        create_songplays_df(
            spark, kept=NOON_MS, hit=NOON_MS + DAY_MS, gone=NOON_MS + 2 * DAY_MS
        ),
    )
    refresh(warehouse)
    first_day_files = warehouse.read(REPORT_TALLIES, [FIRST]).inputFiles()

    warehouse.append(SONGPLAYS, create_songplays_df(spark, hit=NOON_MS + DAY_MS + 1))
    warehouse.apply(Change(SONGPLAYS, create_songplays_df(spark), replaces=[THIRD]))
    crash_at(warehouse, REPORT_TALLIES.name)
    with pytest.raises(Crash):
        refresh(warehouse)
    assert get_report_user_counts(warehouse, "top_songs") == {"hit": 2, "kept": 1}
    assert warehouse.dates(REPORT_TALLIES) == [FIRST, SECOND]
    assert warehouse.read(REPORT_TALLIES, [FIRST]).inputFiles() == first_day_files

    version = warehouse.version(REPORT_TALLIES)
    refresh(warehouse)
    assert warehouse.version(REPORT_TALLIES) == version


def test_reports_include_late_arriving_time_rows_and_null_timestamp_facts(
    spark, warehouse
):
    warehouse.append(SONGPLAYS, create_songplays_df(spark, hit=NOON_MS))
    refresh(warehouse)
    warehouse.append(
        TIME,
        create_df(
            spark,
            TIME.schema,
            [{"start_time": millis_to_datetime(NOON_MS), "hour": 12}],
        ),
    )
    assert get_report_user_counts(warehouse, "activity_by_hour") == {"12": 1}
    warehouse.append(SONGPLAYS, create_songplays_df(spark, hit=None))
    assert get_report_user_counts(warehouse, "top_songs") == {"hit": 2}


def test_reports_reflect_compaction_of_external_files(spark, awkward):
    warehouse = open_job_warehouse(spark, awkward, None, SONGPLAYS, TIME)
    refresh(warehouse)
    maintenance.compact(warehouse)
    expected_df = build_standard_reports(
        warehouse.read(SONGPLAYS), warehouse.read(TIME)
    )
    assert_same_rows(get_current_reports(warehouse), expected_df)


def test_shuffle_and_storage_bytes_per_aggregate_row_are_bounded(spark, warehouse):
    # The song and artist names are synthetic.
    plays_df = spark.range(100_000).selectExpr(
        "TIMESTAMP_NTZ'2020-11-01' AS start_time",
        "left(md5(string(id)), 16) AS song",
        "md5(string(id % 2000)) AS artist",
    )
    warehouse.append(SONGPLAYS, union_all([create_songplays_df(spark), plays_df]))
    _, stages = run_with_stage_metrics(spark, lambda: refresh(warehouse))
    assert warehouse.read(REPORT_TALLIES).filter("facet = 'song'").count() == 100_000
    assert (
        sum(stage.shuffled_bytes + stage.written_bytes for stage in stages) / 100_000
        < 115
    )
