"""Equi-joins that stay parallel when the large side has skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.partitions import get_shuffle_partitions
from playmart.session import get_setting_in_bytes

_AQE_CONFIG_KEYS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
_MAX_HOT_KEYS = 500
_MAX_SALTS = 1024
_HOT_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20
_FIELD_BYTES = 8
_NESTED_TYPES = ("array", "map", "struct")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sampled: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a large `df` to a `lookup` table with few rows per key.

    `how` is left, inner, left_semi or left_anti. Pass a stored table as `lookup` so that Spark can
    size it from its files: if it fits the broadcast threshold, `df` is not shuffled. Otherwise
    adaptive query execution (AQE) splits hot keys across tasks. If AQE skew handling is disabled,
    hot keys are salted instead. They are detected by sampling `df`, or `sampled`, an optional cheaper
    table with the same keys. See `skew_join` for `spread_by`.
    """
    spark = df.sparkSession
    aqe_enabled = all(
        spark.conf.get(name).lower() == "true" for name in _AQE_CONFIG_KEYS
    )
    if aqe_enabled or will_broadcast(lookup):
        return skew_join(df, lookup, keys, how, spread_by)
    hot_key_hashes = _sample_hot_key_hashes(df if sampled is None else sampled, keys)
    return _salted_join(df, lookup, keys, how, hot_key_hashes)


def skew_join(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join `df` to a per-key `summary_df` in a way that lets AQE split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no
    downstream step relies on the join's partitioning. A plain join to an aggregate fails the first
    condition. Adding the key hash as an extra join key satisfies both without changing the result.

    Rows with a null key never match, but would all land in one partition. If they are common, pass
    `spread_by` columns to distribute them by instead.
    """
    left_hash = key_hash = F.xxhash64(*keys)
    if spread_by:
        has_null_key = reduce(or_, map(F.isnull, keys))
        left_hash = F.when(has_null_key, F.xxhash64(*spread_by)).otherwise(key_hash)
    left_df = df.withColumn("_digest", left_hash)
    right_df = summary_df.withColumn("_digest", key_hash)
    return left_df.join(right_df, ["_digest", *keys], how).drop("_digest")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to the distinct `keys_df` if it can be broadcast; otherwise return `df`.

    This is only an optimization: downstream steps must give the same result either way.
    """
    if not fits_broadcast_threshold(keys_df):
        return df
    return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi").select(
        df.columns
    )


def will_broadcast(lookup: DataFrame) -> bool:
    """Return whether Spark plans to broadcast a stored table, without triggering a job."""
    return _estimate_size_in_bytes(lookup) <= get_broadcast_threshold(
        lookup.sparkSession
    )


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the measured size of `df` is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(df.sparkSession)
    return threshold >= 0 and estimate_size_in_bytes(df) <= threshold


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of `df` by scanning its data."""
    row_size = F.lit(_FIELD_BYTES * (len(df.columns) + 1)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_size += F.zeroifnull(F.octet_length(name))
        elif dtype.startswith(_NESTED_TYPES):
            row_size += F.zeroifnull(F.octet_length(F.to_json(name)))
    return df.agg(F.sum(row_size)).first()[0] or 0


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative means disabled."""
    return get_setting_in_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _estimate_size_in_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _sample_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys in a sample. Sampling doesn't affect join results."""
    sample_df = df.select(F.xxhash64(*keys).alias("digest")).sample(
        _HOT_SAMPLE_FRACTION, seed=0
    )
    hot_keys_df = (
        sample_df.groupBy("digest").count().filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    )
    return [
        row.digest for row in hot_keys_df.orderBy(F.desc("count")).take(_MAX_HOT_KEYS)
    ]


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_key_hashes: list[int],
) -> DataFrame:
    salts_per_hot_key = min(4 * get_shuffle_partitions(df), _MAX_SALTS)
    num_salts = F.when(
        F.xxhash64(*keys).isin(hot_key_hashes), salts_per_hot_key
    ).otherwise(1)
    # Salt by partition ID: unlike a row hash, it spreads exact duplicates, and unlike a random
    # number, it is stable across task retries.
    left_df = df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    right_df = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return left_df.join(right_df, [*keys, "_salt"], how).drop("_salt")
