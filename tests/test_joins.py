"""Test that skew-resistant joins match a regular join and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from playmart.operators.joins import (
    get_broadcast_threshold,
    lookup_join,
    prefilter_by_keys,
    skew_join,
)
from tests.helpers import assert_same_rows, get_executed_plan

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def events(spark):
    """Return skewed events: 50% are exact duplicates with key 0 and 10% have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 2 == 0, 0).when(row_id % 10 != 1, row_id % 200)
    return spark.range(0, 20_000, numPartitions=16).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return spark.range(150).select(F.col("id").alias("key"), F.hex("id").alias("label"))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(configure, events, lookup, how):
    configure(BROADCAST_THRESHOLD_KEY, -1)
    assert_same_rows(
        lookup_join(events, lookup, ["key"], how), events.join(lookup, "key", how)
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    configure, events, lookup
):
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(events, lookup, ["key"])
    )
    configure(BROADCAST_THRESHOLD_KEY, "1k")
    assert "BroadcastHashJoin" not in get_executed_plan(
        lookup_join(events, lookup, ["key"])
    )


def test_salting_distributes_exact_duplicates_across_tasks(configure, events, lookup):
    configure(BROADCAST_THRESHOLD_KEY, -1)
    configure("spark.sql.adaptive.enabled", False)
    joined_df = lookup_join(events, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    task_counts_df = joined_df.groupBy("task").agg(F.count("label").alias("rows"))
    assert task_counts_df.agg(F.max("rows")).first()[0] < 6000


def test_aqe_splits_skewed_partitions_when_joining_to_aggregate(configure, events):
    configure(BROADCAST_THRESHOLD_KEY, -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    padded_df = events.withColumn("noise", F.rand(0))
    joined_df = skew_join(padded_df, events.groupBy("key").count(), ["key"])
    assert "skew=true" in get_executed_plan(joined_df)


def test_prefilter_is_skipped_when_it_would_require_shuffle(configure, events, spark):
    keys_df = spark.range(1).toDF("key")
    assert prefilter_by_keys(events, keys_df).count() == 10_000
    configure(BROADCAST_THRESHOLD_KEY, -1)
    assert prefilter_by_keys(events, keys_df).count() == 20_000


@pytest.mark.parametrize(
    ("setting", "size"),
    [("-1", -1), ("300", 300), ("64b", 64), ("2k", 2048), ("10MB", 10 << 20)],
)
def test_get_broadcast_threshold_parses_size_units(spark, configure, setting, size):
    configure(BROADCAST_THRESHOLD_KEY, setting)
    assert get_broadcast_threshold(spark) == size
