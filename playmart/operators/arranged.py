"""Deduplicate records, exclude existing keys and partition by date in a single shuffle."""

from collections.abc import Callable, Sequence
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keyed import first_per_key, union_all
from playmart.operators.partitions import repartition_by_row_count
from playmart.schemas import ARRIVAL_COLUMNS, DATE_COLUMN, EVENTS_PER_TASK

_SAMPLE_FRACTION = 0.001
# Buckets are hash-partitioned, so some tasks receive several times the average load.
_SAMPLED_ROWS_PER_BUCKET = EVENTS_PER_TASK / 2 * _SAMPLE_FRACTION
_HOT_KEY_SAMPLE_THRESHOLD = 10
_HOT_KEYS_PER_DATE = 100


def get_new_records_by_date(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the first record to arrive for each key not in `existing_df`, adding `event_date`.

    `keys[0]` must be a timestamp column. Incoming records and existing keys are shuffled into
    per-date buckets, so the result can be written by date without another shuffle. Each task sorts
    all of its buckets, so one partition is allocated per `EVENTS_PER_TASK` rows, even if the session
    is configured with fewer. `enrich` can add columns to the records before the shuffle.

    A single sample tunes the plan without affecting the result. It sizes the buckets and the shuffle,
    and finds an early occurrence of each hot key so that later duplicates are dropped map-side.
    """
    key = F.struct(*keys)
    arrival = F.struct(*ARRIVAL_COLUMNS)

    def with_event_date(input_df: DataFrame) -> DataFrame:
        return input_df.dropna(subset=keys).withColumn(DATE_COLUMN, F.to_date(keys[0]))

    # Existing keys have a null file path, so they sort before all incoming records.
    df = with_event_date(df)
    existing_df = with_event_date(existing_df.select(*keys))
    arrivals_df = union_all(
        [df.select(*existing_df.columns, *ARRIVAL_COLUMNS), existing_df]
    )
    # Safe to collect: the plan has one small row per date.
    bucket_plan_df = _plan_date_buckets(arrivals_df, keys)
    bucket_plan_arrow = bucket_plan_df.toArrow()
    estimated_rows = _estimate_max_rows(sum(bucket_plan_arrow["_sampled"].to_pylist()))
    bucket_plan_df = F.broadcast(
        df.sparkSession.createDataFrame(bucket_plan_arrow, bucket_plan_df.schema)
    )

    def prune_hot_key_duplicates(input_df: DataFrame) -> DataFrame:
        cutoff = F.try_element_at("_early_copies", key)
        may_be_new = cutoff.isNull() | cutoff["file_path"].isNotNull() & (
            arrival <= cutoff
        )
        return input_df.join(bucket_plan_df, DATE_COLUMN, "left").filter(may_be_new)

    combined_df = (
        prune_hot_key_duplicates(
            union_all(
                [enrich(prune_hot_key_duplicates(df).select(df.columns)), existing_df]
            )
        )
        .withColumn(
            "_bucket", F.pmod(F.xxhash64(key), F.coalesce("_buckets", F.lit(1)))
        )
        .drop("_sampled", "_buckets", "_early_copies")
    )
    combined_df = repartition_by_row_count(
        combined_df, [DATE_COLUMN, "_bucket"], estimated_rows, EVENTS_PER_TASK
    )
    deduplicated_df = first_per_key(combined_df, [DATE_COLUMN, "_bucket", *keys])
    return deduplicated_df.dropna(subset="file_path").drop("_bucket")


def _plan_date_buckets(arrivals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each date's sample size, bucket count and earliest sampled arrival per hot key."""
    key_stats_df = (
        arrivals_df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(DATE_COLUMN, F.struct(*keys).alias("key"))
        .agg(
            F.count("*").alias("count"),
            F.min(F.struct(*ARRIVAL_COLUMNS)).alias("arrival"),
        )
    )
    hot_key = F.when(
        F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD, F.struct("count", "key", "arrival")
    )
    top_hot_keys = F.slice(
        F.sort_array(F.collect_list(hot_key), asc=False), 1, _HOT_KEYS_PER_DATE
    )
    return key_stats_df.groupBy(DATE_COLUMN).agg(
        F.sum("count").alias("_sampled"),
        F.ceil(F.sum("count") / _SAMPLED_ROWS_PER_BUCKET).alias("_buckets"),
        F.map_from_arrays(top_hot_keys["key"], top_hot_keys["arrival"]).alias(
            "_early_copies"
        ),
    )


def _estimate_max_rows(sampled: int) -> int:
    """Estimate total rows from a sample count, plus three standard errors to avoid oversized tasks."""
    return int((sampled + 3 * sqrt(sampled)) / _SAMPLE_FRACTION)
