"""Key-based deduplication and other building blocks for idempotent inserts and upserts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.schemas import ARRIVAL_COLUMNS

SortOrder = Sequence[str | Column]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark applies the limit in each task before the shuffle, so a hot key
    contributes at most `n` shuffled rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return the first row per key, in arrival order by default. Null is treated as a regular key."""
    return top_n_per_key(df, keys, order_by, 1, "_position").drop("_position")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_COLUMNS
) -> DataFrame:
    """Return the last row per key, in arrival order by default."""
    return first_per_key(df, keys, [F.desc(name) for name in order_by])


def filter_new_keys(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose key is not in `existing_df`, deduplicating its keys before the shuffle."""
    return df.join(existing_df.select(*keys).distinct(), list(keys), "left_anti")


def upsert(
    existing_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    newest_by: str | None = None,
) -> DataFrame:
    """Insert new keys into `existing_df` and overwrite only the `update` columns of matched keys.

    Both inputs must have one row per key. Nulls overwrite like any other value. If `newest_by` is
    set, changes older than the existing row by that column are ignored, and all other changes also
    update that column. An added `action` column marks each row as inserted, updated or unchanged.
    """
    value_cols = [name for name in existing_df.columns if name not in keys]
    joined_df = existing_df.select(*keys, F.struct(*value_cols).alias("old")).join(
        changes_df.select(*keys, F.struct(*value_cols).alias("new")), list(keys), "full"
    )
    old, new = F.col("old"), F.col("new")
    original, latest = F.coalesce(old, new), F.coalesce(new, old)
    if newest_by:
        latest = F.when(new[newest_by] < old[newest_by], old).otherwise(latest)
    before, after = (
        F.struct(*(row[c].alias(c) for c in update)) for row in (old, latest)
    )
    action = F.when(old.isNull(), "inserted").when(before != after, "updated")
    return joined_df.select(
        *keys,
        *(
            (latest if c in (*update, newest_by) else original)[c].alias(c)
            for c in value_cols
        ),
        action.otherwise("unchanged").alias("action"),
    )
