"""Checks for the primary key, unique and foreign key constraints that Parquet doesn't enforce."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.keyed import union_all
from playmart.schemas import FOREIGN_KEYS, STAR_TABLES, Table
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse


def value_counts(df: DataFrame) -> DataFrame:
    """Return the total row count and non-null count for each column in a single scan."""
    non_null_counts = [
        F.struct(F.lit(name).alias("column_name"), F.count(name).alias("non_null"))
        for name in df.columns
    ]
    counts = df.agg(
        F.count("*").alias("row_count"), F.array(*non_null_counts).alias("filled")
    )
    per_column = counts.select("row_count", F.inline("filled"))
    return per_column.select("column_name", "row_count", "non_null")


def has_null_key(key: Sequence[str]) -> Column:
    """Return a condition that is true if any key column is null."""
    return F.array_contains(F.array(*map(F.isnull, key)), True)


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return non-null keys that occur more than once. Only key columns are read and shuffled."""
    key_counts = df.select(*key).dropna().groupBy(*key).count()
    return key_counts.filter(F.col("count") > 1).drop("count")


def with_duplicate_flag(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a `repeated` column: true if the row's non-null key is duplicated, otherwise null."""
    duplicate_keys = materialize(find_duplicate_keys(df, key), "repeated-keys")
    return lookup_join(df, duplicate_keys.withColumn("repeated", F.lit(True)), key)


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return rows that violate a primary key as JSON, with reason `null_key` or `repeated_key`."""
    violations = with_duplicate_flag(df, key).filter(
        has_null_key(key) | F.col("repeated")
    )
    json_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    return violations.select(
        F.when(has_null_key(key), "null_key").otherwise("repeated_key").alias("reason"),
        F.to_json(F.struct(*key), json_options).alias("key"),
        F.to_json(F.struct(*df.columns), json_options).alias("record"),
    )


def summarize_key_violations(row_counts: DataFrame, violations: DataFrame) -> DataFrame:
    """Return key violation counts and a `passed` flag for each `table_name` in `row_counts`."""
    duplicate_key = F.when(F.col("reason") == "repeated_key", F.col("key"))
    violation_counts = violations.groupBy("table_name").agg(
        F.count_if(F.col("reason") == "null_key").alias("null_key_rows"),
        F.count_distinct(duplicate_key).alias("repeated_keys"),
        (F.count(duplicate_key) - F.count_distinct(duplicate_key)).alias(
            "surplus_rows"
        ),
    )
    summary = row_counts.join(violation_counts, "table_name", "left").fillna(0)
    return summary.withColumn(
        "passed", F.col("null_key_rows") + F.col("repeated_keys") == 0
    )


def find_unique_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each duplicate combination of `columns` with its total and distinct row counts."""
    versions = (
        with_duplicate_flag(df, columns).filter("repeated").groupBy(*df.columns).count()
    )
    return versions.groupBy(*columns).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )


def find_orphaned_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return foreign key values missing from the parent table, with a row count for each.

    Aggregating before the join avoids skew from hot keys such as popular songs or shared accounts.
    """
    key_counts = (
        child.dropna(subset=column).groupBy(column).agg(F.count("*").alias("row_count"))
    )
    return key_counts.join(parent, column, "left_anti").select(
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("missing_value"),
        "row_count",
    )


def audit(warehouse: Warehouse, dates: Collection[date] | None = None) -> DataFrame:
    """Return (table_name, rule, violations) for every primary and foreign key in the star schema.

    The fact and time dimension keys include the timestamp, so the partitions for `dates` can be
    audited independently.
    """

    def read_rows(table: Table) -> DataFrame:
        return warehouse.read(table, dates if table.dated_by else None)

    def summarize(table: Table, rule: str, counts: DataFrame) -> DataFrame:
        labels = F.lit(table.name).alias("table_name"), F.lit(rule).alias("rule")
        return counts.agg(*labels, F.zeroifnull(F.sum("row_count")).alias("violations"))

    results = []
    for table in STAR_TABLES:
        key_counts = (
            read_rows(table).groupBy(*table.key).agg(F.count("*").alias("row_count"))
        )
        duplicate_keys = key_counts.dropna().filter(F.col("row_count") > 1)
        results.append(
            summarize(
                table, "key is filled", key_counts.filter(has_null_key(table.key))
            )
        )
        results.append(summarize(table, "key is unique", duplicate_keys))
    for child, parent in FOREIGN_KEYS:
        orphaned_keys = find_orphaned_keys(
            read_rows(child), read_rows(parent), *parent.key
        )
        results.append(
            summarize(child, f"{parent.key[0]} is in {parent.name}", orphaned_keys)
        )
    return union_all(results)
