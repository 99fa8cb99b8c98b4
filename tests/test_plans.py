"""Tests that the physical plans of reports and lookups would scale on a cluster."""

import re

import pytest

from playmart.plans.catalog import build_dimension_lookup
from playmart.registry import JOBS
from playmart.sources.dataset import read_tables
from tests.helpers import get_executed_plan


@pytest.fixture
def plan_of(spark, usual, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    return lambda name: get_executed_plan(JOBS[name](spark, usual))


def get_scanned_columns(plan: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_songs", {"song", "artist"}),
        ("top_locations", {"location"}),
        ("activity_by_hour", {"start_time", "hour"}),
        ("users_by_level", {"user_id", "level"}),
        ("rolling_active_users", {"user_id", "ts"}),
        ("lookup_songs", {"file_path", "line_no", "page", "song", "artist", "length"}),
    ],
)
def test_jobs_prune_unused_columns(plan_of, name, columns):
    lookup_columns = (
        {"song_id", "artist_id", "candidates"} if name == "lookup_songs" else set()
    )
    assert get_scanned_columns(plan_of(name)) == columns | lookup_columns


def test_dimension_lookup_prunes_unused_columns(spark, usual, configure):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_executed_plan(
        build_dimension_lookup(*read_tables(spark, usual, "dim_songs", "dim_artists"))
    )
    assert get_scanned_columns(plan) == {
        "song_id",
        "title",
        "artist_id",
        "duration",
        "name",
    }


def test_parameterized_filters_are_pushed_down(plan_of):
    plan = plan_of("warehouse_bound_query")
    assert (
        "EqualTo(level,paid)" in plan
        and "LessThan(start_time,2020-11-01T00:00)" in plan
    )


@pytest.mark.parametrize("name", ["top_songs", "top_locations", "preview_plays"])
def test_top_n_avoids_global_sort(plan_of, name):
    assert "TakeOrderedAndProject" in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "activity_by_day",
        "activity_cube",
        "check_foreign_keys",
        "concurrent_sessions",
        "fuzzy_song_match",
        "lookup_songs",
        "related_artists",
        "song_skip_rates",
        "visits_by_inactivity",
    ],
)
def test_plans_use_scalable_operators_when_auto_broadcast_is_disabled(
    plan_of, configure, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python|Pandas", plan_of(name)
    )
