"""Helpers for sizing partitions and tuning parallelism."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playmart.operators.keyed import empty_dataframe
from playmart.schemas import ARRIVAL_COLUMNS
from playmart.session import clone_session, get_setting_in_bytes

_MAX_REPARTITION_FACTOR = 8
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# AQE coalesces and splits partitions by compressed size, but a sort needs several times that.
_PARTITION_LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 << 20,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 32 << 20,
}


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))


def estimate_partition_count(df: DataFrame, rows_per_task: int) -> int:
    """Return a partition count for `df`, capped at `get_shuffle_partitions`. Triggers a count."""
    return min(df.count() // rows_per_task + 1, get_shuffle_partitions(df))


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], count: int, rows_per_task: int
) -> DataFrame:
    """Repartition about `count` rows by `keys`, exceeding the session's partition count if needed.

    AQE coalesces small partitions, but never splits one that feeds a window. The result uses the
    session from `scale_session_for_rows`, so joins upstream of `df` also get more tasks.
    """
    spark = scale_session_for_rows(df.sparkSession, count, rows_per_task)
    # A union runs in its first DataFrame's session, which moves `df` into the scaled session.
    scaled_df = (
        df if spark is df.sparkSession else empty_dataframe(spark, df.schema).union(df)
    )
    num_partitions = count // rows_per_task + 1
    if num_partitions > get_shuffle_partitions(df):
        return scaled_df.repartition(num_partitions, *keys)
    return scaled_df.repartition(*keys)


def scale_session_for_rows(
    spark: SparkSession, count: int, rows_per_task: int
) -> SparkSession:
    """Return a session tuned to shuffle `count` rows with more tasks rather than larger ones.

    Unlike `repartition`, this lets Spark plan a join's shuffle, so it can still split hot keys.
    The caller's session is not modified, and settings that already give smaller tasks are kept.
    """
    if count <= rows_per_task:
        return spark
    settings = {
        key: min(get_setting_in_bytes(spark, key), limit)
        for key, limit in _PARTITION_LIMITS.items()
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), count // rows_per_task + 1
    )
    return clone_session(spark, {name: str(value) for name, value in settings.items()})


def repartition_if_underparallelized(df: DataFrame) -> DataFrame:
    """Repartition input rows if their scan would leave most cores idle.

    Spark sizes scan tasks by compressed bytes, and logs compress so well that a few tasks can end
    up doing all the parsing. Input with enough parallelism is not shuffled. Call this before any
    join or aggregation, which would otherwise be executed just to get the partition count.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = df.rdd.getNumPartitions()
    if not 0 < num_partitions < num_cores / 2:
        return df
    return df.repartition(
        min(num_partitions * _MAX_REPARTITION_FACTOR, num_cores), *ARRIVAL_COLUMNS
    )
