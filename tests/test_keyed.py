"""Test deduplication by key, new-key filtering and upserts."""

import pytest

from playmart.operators.arranged import get_new_records_by_date
from playmart.operators.keyed import (
    first_per_key,
    last_per_key,
    filter_new_keys,
    upsert,
)
from tests.helpers import get_executed_plan, collect_sorted_rows


@pytest.fixture
def arrivals(spark):
    rows = [
        ("b", 1, 1, "last"),
        ("a", 10, 1, "second"),
        ("a", 9, 1, None),
        ("c", 1, None, "only"),
    ]
    return spark.createDataFrame(
        rows, "file_path string, line_no long, key int, value string"
    )


def test_first_and_last_per_key_use_arrival_order_and_preserve_nulls(arrivals):
    assert collect_sorted_rows(first_per_key(arrivals, ["key"]), "key", "value") == [
        (None, "only"),
        (1, None),
    ]
    assert collect_sorted_rows(last_per_key(arrivals, ["key"]), "key", "value") == [
        (None, "only"),
        (1, "last"),
    ]


def test_first_per_key_deduplicates_before_shuffle(arrivals):
    _, pre_shuffle_plan = get_executed_plan(first_per_key(arrivals, ["key"])).split(
        "Exchange"
    )
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_filter_new_keys_excludes_existing_keys(spark):
    existing_df = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    assert collect_sorted_rows(
        filter_new_keys(spark.range(3), existing_df, ["id"])
    ) == [(0,), (2,)]


def test_upsert_overwrites_only_specified_columns_even_with_null(spark):
    schema = "id int, name string, level string"
    existing = [
        (1, "kept", "free"),
        (2, None, "paid"),
        (3, "idle", "free"),
        (4, "same", None),
    ]
    updates = [
        (1, "lost", "paid"),
        (2, "lost", None),
        (4, "lost", None),
        (5, "new", "free"),
    ]
    dfs = (spark.createDataFrame(rows, schema) for rows in (existing, updates))
    assert collect_sorted_rows(upsert(*dfs, ["id"], update=["level"])) == [
        (1, "kept", "paid", "updated"),
        (2, None, None, "updated"),
        (3, "idle", "free", "unchanged"),
        (4, "same", None, "unchanged"),
        (5, "new", "free", "inserted"),
    ]


def test_upsert_with_newest_by_ignores_stale_updates(spark):
    schema = "id int, level string, seen int"
    existing_df = spark.createDataFrame(
        [(1, "old", 5), (2, "old", 5), (3, "old", None)], schema
    )
    updates_df = spark.createDataFrame(
        [(1, "new", 4), (2, "new", 5), (3, "new", 1)], schema
    )
    merged_df = upsert(
        existing_df, updates_df, ["id"], ["level", "seen"], newest_by="seen"
    )
    assert collect_sorted_rows(merged_df, "id", "level", "seen") == [
        (1, "old", 5),
        (2, "new", 5),
        (3, "new", 1),
    ]


@pytest.mark.parametrize("is_stored", [False, True])
def test_hot_key_is_deduplicated_before_shuffle_by_date(spark, is_stored):
    events_df = spark.range(200_000).selectExpr(
        "timestampadd(DAY, if(id % 2 = 0, 0, id % 3), TIMESTAMP_NTZ'2020-11-01') AS at",
        "if(id % 2 = 0, 0, id) AS user_id",
        "'a.json' AS file_path",
        "200000 - id AS line_no",
    )
    existing_df = events_df.filter(f"user_id = 1 OR user_id = 0 AND {is_stored}")
    shuffle_inputs = []
    new_df = get_new_records_by_date(
        events_df,
        existing_df,
        ["at", "user_id"],
        lambda df: shuffle_inputs.append(df) or df,
    )
    low_id_rows = collect_sorted_rows(
        new_df.filter("user_id < 4"), "user_id", "line_no"
    )
    assert low_id_rows == [(0, 2), (3, 199_997)][is_stored:]
    assert new_df.count() == 100_000 - is_stored
    assert shuffle_inputs[0].count() < 110_000
