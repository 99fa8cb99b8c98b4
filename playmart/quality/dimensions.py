"""Consistency checks between the dimension tables and the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_where
from playmart.functions.clock import calendar_fields
from playmart.operators.keyed import first_per_key


def check_time_coverage(songplays: DataFrame, time: DataFrame) -> DataFrame:
    """Count facts without a time dimension row, and unused or incorrect time rows, per date.

    Hourly and daily reports omit facts that have no time row. The two load modes also number
    weekdays differently, so a warehouse written by both contains a mix of conventions.
    """
    fact_counts = songplays.dropna(subset="start_time").groupBy("start_time").count()
    time_checks = time.select(
        "start_time",
        _has_valid_calendar_fields(monday_first=False).alias("from_sunday"),
        _has_valid_calendar_fields(monday_first=True).alias("from_monday"),
    )
    return (
        fact_counts.join(time_checks, "start_time", "full")
        .groupBy(F.to_date("start_time").alias("event_date"))
        .agg(
            F.count("from_sunday").alias("time_rows"),
            sum_where(F.isnull("from_sunday")).alias("facts_without_time"),
            F.count_if(F.isnull("count")).alias("rows_without_facts"),
            F.count_if("from_monday").alias("monday_first_rows"),
            F.count_if(~F.col("from_sunday") & ~F.col("from_monday")).alias(
                "wrong_rows"
            ),
        )
    )


def find_stale_levels(songplays: DataFrame, users: DataFrame) -> DataFrame:
    """Return users whose stored level differs from their latest non-null level in the fact table.

    A bulk load keeps each user's first record, so these are the rows an upsert would correct.
    Ties on the latest timestamp resolve to the level that sorts first.
    """
    user_levels = songplays.select("user_id", "start_time", "level").dropna()
    latest_levels = first_per_key(
        user_levels, ["user_id"], [F.desc("start_time"), "level"]
    )
    return (
        users.select("user_id", F.col("level").alias("stored_level"))
        .join(latest_levels.toDF("user_id", "last_seen", "latest_level"), "user_id")
        .filter(~F.col("stored_level").eqNullSafe(F.col("latest_level")))
        .select("user_id", "stored_level", "latest_level", "last_seen")
    )


def _has_valid_calendar_fields(monday_first: bool) -> Column:
    """Return a condition, never null, that is true if all calendar fields match `start_time`."""
    expected = calendar_fields(F.col("start_time"), monday_first)
    return F.array(*expected) == F.array(*expected.values())
