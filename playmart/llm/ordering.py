"""Global sorting and running aggregates without shuffling an entire group into one task.

Rows are range-partitioned by sort key. Each running value combines the aggregate within the row's
range with a prefix aggregate over the preceding ranges. Range bounds are fixed before the shuffle,
so a retried task receives the same rows. Each function reads its input several times, mostly just
the key, so pass a scan or a materialized table. Ranges are roughly balanced by row count or by a
positive `weight`, such as size in bytes. Rows with the same sort key go to the same range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from playmart.llm.expressions import let
from playmart.operators.partitions import get_shuffle_partitions

_MIN_ROWS_PER_RANGE = 1000
_SAMPLES_PER_RANGE = 256
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def count_bounds_below(key: Column, bounds: DataFrame) -> Column:
    """Count the rows of `bounds` that are less than the struct `key`, using binary search.

    `bounds` has a single column of the key's type. It is inlined as a literal, so it must be small.
    """
    (field,) = bounds.schema
    json_expr = F.to_json(F.collect_list(field.name), _MICROSECOND_TIMESTAMP_OPTIONS)
    bounds_json, num_bounds = bounds.agg(json_expr, F.count("*")).first()
    if not num_bounds:
        return F.lit(0)
    sorted_bounds = F.sort_array(
        F.from_json(
            F.lit(bounds_json),
            ArrayType(field.dataType),
            _MICROSECOND_TIMESTAMP_OPTIONS,
        )
    )
    steps = F.lit([1 << bit for bit in reversed(range(num_bounds.bit_length()))])

    def binary_search(sought: Column, ordered: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(ordered, index + step - 1) < sought, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    return let(binary_search, sought=key, ordered=sorted_bounds)


def sort_globally(
    df: DataFrame,
    order_by: Sequence[str],
    ties: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Sort by `order_by` across and within partitions, using `ties` as tiebreaker columns."""
    df_with_ranges, num_ranges = _with_range_ids(df, order_by, weight)
    partitioned = df_with_ranges.repartitionById(num_ranges, "_range")
    return partitioned.sortWithinPartitions(*order_by, *ties).drop("_range")


def with_exclusive_running_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    ties: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Add the sum of `value` over preceding rows in each `within` group, or 0 if there are none."""
    partial_sums = _with_preceding_aggregate(
        df.withColumn(output_col, value),
        output_col,
        F.sum,
        order_by,
        within,
        ties,
        weight,
    )
    running_sum = F.zeroifnull("_carried") + F.zeroifnull(output_col)
    return partial_sums.withColumn(output_col, running_sum).drop("_carried")


def with_exclusive_running_max(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the max `value` over preceding rows in each `within` group, or null if there are none."""
    partial_maxima = _with_preceding_aggregate(
        df.withColumn(output_col, value), output_col, F.max, order_by, within
    )
    return partial_maxima.withColumn(
        output_col, F.greatest("_carried", output_col)
    ).drop("_carried")


def _with_preceding_aggregate(
    df: DataFrame,
    value_col: str,
    agg_func: Callable[[str], Column],
    order_by: Sequence[str],
    within: Sequence[str],
    ties: Sequence[str] = (),
    weight: Column | int = 1,
) -> DataFrame:
    """Aggregate `value_col` over preceding rows in each range; `_carried` covers earlier ranges."""
    df_with_ranges, num_ranges = _with_range_ids(df, [*within, *order_by], weight)

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return agg_func(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    group_cols = ["_range", *within]
    range_aggregates = df_with_ranges.groupBy(group_cols).agg(
        agg_func(value_col).alias(value_col)
    )
    prefix_aggregates = range_aggregates.select(
        F.struct(*group_cols), aggregate_preceding(within, ["_range"])
    ).toDF("_run", "_carried")
    local_aggregates = df_with_ranges.repartitionById(num_ranges, "_range").withColumns(
        {
            value_col: aggregate_preceding(group_cols, [*order_by, *ties]),
            "_run": F.struct(*group_cols),
        }
    )
    # Only a range's first group can start in an earlier range, so this broadcasts at most one row
    # per range.
    broadcast_prefixes = F.broadcast(prefix_aggregates.filter(F.isnotnull("_carried")))
    return local_aggregates.join(broadcast_prefixes, "_run", "left").drop(
        "_run", "_range"
    )


def _with_range_ids(
    df: DataFrame, order_by: Sequence[str], weight: Column | int
) -> tuple[DataFrame, int]:
    """Return `df` with a `_range` id column, along with the number of ranges.

    Range bounds are estimated from a sample with a fixed size per range.
    """
    row_count = df.count()
    sort_key = F.struct(*order_by)
    num_ranges = min(row_count // _MIN_ROWS_PER_RANGE + 1, get_shuffle_partitions(df))
    sample = df.sample(
        min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1)), seed=0
    )
    weight_sum = F.sum("weight")
    cumulative_fraction = weight_sum.over(Window.orderBy("key")) / weight_sum.over(
        Window.partitionBy()
    )
    weighted_sample = sample.select(
        sort_key.alias("key"), F.lit(weight).alias("weight")
    )
    sample_with_ranges = weighted_sample.withColumn(
        "range", F.ceil(cumulative_fraction * num_ranges)
    )
    bounds = (
        sample_with_ranges.filter(F.col("range") < num_ranges)
        .groupBy("range")
        .agg(F.max("key"))
        .drop("range")
    )
    return (
        df.withColumn("_range", count_bounds_below(sort_key, bounds.toDF("key"))),
        num_ranges,
    )
