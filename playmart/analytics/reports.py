"""The five standard reports on the star schema, and other aggregations of the fact table.

Each standard report names its count column `users`, although only `users_by_level` counts
users; the others count fact rows. Counts are taken over the label column, so a group with a null
label has a count of 0.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_where
from playmart.operators.joins import lookup_join
from playmart.operators.keyed import union_all
from playmart.storage.scratch import materialize


def top_songs(
    songplays: DataFrame, top_n: int = 15, weight: str | None = None
) -> DataFrame:
    """Return the most played songs by logged title and artist, including uncatalogued songs.

    For pre-aggregated input, `weight` names the column that holds each row's fact count.
    """
    play_counts = songplays.groupBy("artist", "song").agg(_fact_count("song", weight))
    return play_counts.orderBy(_count_desc_order("song", "artist")).limit(top_n)


def top_locations(
    songplays: DataFrame, top_n: int = 20, weight: str | None = None
) -> DataFrame:
    """Return the locations with the most fact rows. For `weight`, see `top_songs`."""
    location_counts = songplays.groupBy("location").agg(_fact_count("location", weight))
    return (
        location_counts.select("users", "location")
        .orderBy(_count_desc_order("location"))
        .limit(top_n)
    )


def count_activity_by(
    songplays: DataFrame, dim_time: DataFrame, group_col: str
) -> DataFrame:
    """Count fact rows by a time dimension column, such as `hour` or `day`."""
    return _sum_counts_by(_count_by_timestamp(songplays, dim_time), group_col)


def users_by_level(songplays: DataFrame) -> DataFrame:
    """Count distinct users per subscription level. A user seen at both levels counts in both."""
    return (
        songplays.select("user_id", "level")
        .distinct()
        .groupBy("level")
        .agg(F.count("level").alias("users"))
        .select("users", "level")
        .orderBy(F.asc_nulls_last("level"))
    )


def build_standard_reports(songplays: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Build all five reports as one table of (report, position, label, detail, users).

    The time dimension join is by far the most expensive step, so the hour and day reports share it.
    """
    hourly_counts = materialize(_count_by_hour(songplays, dim_time), "hours")
    return _union_reports(
        top_songs(songplays),
        hourly_counts,
        top_locations(songplays),
        users_by_level(songplays),
    )


def compute_daily_counts(songplays: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Pre-aggregate the five reports' inputs by date, as a `count` per value of each `facet`.

    Every song and user is kept, since top-N lists and distinct counts are not additive.
    """
    event_date = F.to_date("start_time").alias("event_date")
    counts_by_facet = {
        "song": songplays.groupBy(event_date, "song", "artist").count(),
        "hour": _count_by_hour(songplays, dim_time, event_date),
        "location": songplays.groupBy(event_date, "location").count(),
        "user": songplays.groupBy(event_date, "user_id", "level").count(),
    }
    return union_all(
        df.withColumn("facet", F.lit(name)) for name, df in counts_by_facet.items()
    )


def build_reports_from_daily_counts(daily_counts: DataFrame) -> DataFrame:
    """Build the same table as `build_standard_reports` from `compute_daily_counts` output."""

    def filter_by_facet(name: str) -> DataFrame:
        return daily_counts.filter(F.col("facet") == name)

    return _union_reports(
        top_songs(filter_by_facet("song"), weight="count"),
        filter_by_facet("hour"),
        top_locations(filter_by_facet("location"), weight="count"),
        users_by_level(filter_by_facet("user")),
    )


def activity_cube(
    songplays: DataFrame, dim_users: DataFrame, dim_time: DataFrame
) -> DataFrame:
    """Count facts, plays and users by level, gender, weekday and hour, over all 16 grouping sets.

    `rolled_up` is a bitmask of the rolled-up columns, with level as the most significant bit. The
    cube expands its input 16 times, so fact rows are first pre-aggregated per user.
    """
    facts = songplays.select(
        "start_time", "user_id", "level", F.isnotnull("song").alias("played")
    )
    per_user_counts = (
        lookup_join(
            facts, dim_time.select("start_time", "weekday", "hour"), ["start_time"]
        )
        .groupBy("user_id", "level", "weekday", "hour")
        .agg(F.count("*").alias("facts"), F.count_if("played").alias("plays"))
        .join(dim_users.select("user_id", "gender"), "user_id", "left")
    )
    dimensions = ["level", "gender", "weekday", "hour"]
    cube = per_user_counts.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("facts").alias("facts"),
        F.sum("plays").alias("plays"),
        F.count_distinct("user_id").alias("users"),
    )
    return cube.select("rolled_up", *dimensions, "facts", "plays", "users")


def _count_by_timestamp(songplays: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Join fact counts to the time dimension. Aggregating first avoids skew from hot timestamps."""
    return songplays.groupBy("start_time").count().join(dim_time, "start_time")


def _count_by_hour(
    songplays: DataFrame, dim_time: DataFrame, *keys: Column
) -> DataFrame:
    grouped_by_hour = _count_by_timestamp(songplays, dim_time).groupBy(
        *keys, "day", "hour"
    )
    return grouped_by_hour.agg(F.sum("count").alias("count"))


def _sum_counts_by(counts: DataFrame, group_col: str) -> DataFrame:
    totals = counts.groupBy(group_col).agg(_fact_count(group_col, "count"))
    return totals.select("users", group_col).orderBy(F.asc_nulls_last(group_col))


def _fact_count(label_col: str, weight: str | None) -> Column:
    count_expr = (
        sum_where(F.isnotnull(label_col), weight) if weight else F.count(label_col)
    )
    return count_expr.alias("users")


def _count_desc_order(*label_cols: str) -> list[Column]:
    return [F.desc("users"), *map(F.asc_nulls_last, label_cols)]


def _union_reports(
    top_songs: DataFrame,
    hourly_counts: DataFrame,
    top_locations: DataFrame,
    level_counts: DataFrame,
) -> DataFrame:
    top_songs = top_songs.withColumn("detail", F.col("artist"))
    sections = [
        ("top_songs", top_songs, "song", _count_desc_order("song", "artist")),
        ("activity_by_hour", _sum_counts_by(hourly_counts, "hour"), "hour", None),
        ("activity_by_day", _sum_counts_by(hourly_counts, "day"), "day", None),
        ("top_locations", top_locations, "location", _count_desc_order("location")),
        ("users_by_level", level_counts, "level", None),
    ]
    return union_all(_format_report_section(*section) for section in sections)


def _format_report_section(
    name: str, df: DataFrame, label_col: str, order_by: list[Column] | None
) -> DataFrame:
    report_window = Window.partitionBy("report").orderBy(
        order_by or [F.asc_nulls_last(label_col)]
    )
    detail = F.col("detail") if "detail" in df.columns else F.lit(None).cast("string")
    return df.withColumn("report", F.lit(name)).select(
        "report",
        F.row_number().over(report_window).alias("position"),
        F.col(label_col).cast("string").alias("label"),
        detail.alias("detail"),
        "users",
    )
