"""Sessionize user activity into visits by inactivity gap, regardless of the app's session ids.

Events are first aggregated into time buckets as wide as the inactivity threshold, since a visit
boundary cannot fall between events in the same bucket. Only the buckets are sorted: at most 48 per
user per day, regardless of event volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import hours_since_epoch
from playmart.operators.joins import skew_join

INACTIVITY_GAP_MINUTES = 30


def time_bucket(timestamp: Column) -> Column:
    """Return the index of the time bucket that contains `timestamp`."""
    return F.floor(
        (hours_since_epoch(timestamp) * 60 + F.minute(timestamp))
        / INACTIVITY_GAP_MINUTES
    )


def with_visit_number(intervals: DataFrame) -> DataFrame:
    """Assign a per-user visit number to each (started, ended) interval. Intervals may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("started", "ended")
    prev_max_end = F.max("ended").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = F.col("started") <= prev_max_end + F.expr(
        f"INTERVAL {INACTIVITY_GAP_MINUTES} MINUTES"
    )
    with_start_flag = intervals.withColumn(
        "visit_no", F.when(is_same_visit, 0).otherwise(1)
    )
    return with_start_flag.withColumn("visit_no", F.sum("visit_no").over(user_window))


def sessionize_visits(songplays: DataFrame) -> DataFrame:
    """Number each user's visits in time order and count distinct timestamps and app sessions."""
    facts = songplays.dropna(subset=["start_time", "user_id"]).select(
        "user_id",
        time_bucket(F.col("start_time")).alias("cell"),
        "start_time",
        "session_id",
    )
    buckets = with_visit_number(
        facts.groupBy("user_id", "cell").agg(
            F.min("start_time").alias("started"),
            F.max("start_time").alias("ended"),
            F.count_distinct("start_time").alias("instants"),
        )
    )
    sessions = skew_join(
        facts.select("user_id", "cell", "session_id").dropna().distinct(),
        buckets.select("user_id", "cell", "visit_no"),
        ["user_id", "cell"],
    )
    return (
        buckets.unionByName(sessions, allowMissingColumns=True)
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("instants").alias("instants"),
            F.count_distinct("session_id").alias("app_sessions"),
        )
    )
