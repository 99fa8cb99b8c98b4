"""Tests that running aggregates match the equivalent window functions regardless of group size."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.llm.ordering import (
    sort_globally,
    with_exclusive_running_max,
    with_exclusive_running_sum,
)
from tests.helpers import assert_same_rows, collect_sorted_rows


def skewed_rows(spark):
    """Create a skewed DataFrame in which 50% of rows share a hot key and 10% have a null key."""
    return spark.range(12_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 > 1 THEN string(id % 97) END AS label",
        "xxhash64(id) AS place",
        "nullif(pmod(hash(id), 1000), 0) AS amount",
    )


def test_running_sum_and_max_match_window_functions(spark):
    df, amount = skewed_rows(spark), F.col("amount")
    window = (
        Window.partitionBy("label")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum_df = with_exclusive_running_sum(
        df, "earlier", amount, ["place"], ["label"]
    )
    assert_same_rows(
        running_sum_df,
        df.withColumn("earlier", F.zeroifnull(F.sum(amount).over(window))),
    )
    running_max_df = with_exclusive_running_max(
        df, "earlier", amount, ["place"], ["label"]
    )
    assert_same_rows(
        running_max_df, df.withColumn("earlier", F.max(amount).over(window))
    )


def test_global_sort_splits_hot_key_across_ordered_partitions(spark):
    sorted_df = sort_globally(skewed_rows(spark), ["label", "place"])
    result = sorted_df.select(
        "label", "place", F.spark_partition_id().alias("task")
    ).toArrow()
    partition_ids = [partition_id for *_, partition_id in collect_sorted_rows(result)]
    assert partition_ids == sorted(partition_ids) == result["task"].to_pylist()
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 4
