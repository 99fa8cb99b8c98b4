"""Base views of the activity log, shared by analyses, streams and models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import (
    HOUR_MS,
    periods_since_epoch,
    valid_millis,
    to_local_timestamp,
)
from playmart.functions.values import id_number, is_known, is_play


def filter_user_records(log_records: DataFrame) -> DataFrame:
    """Cast `user_id` to a number and keep records with a valid ID. User 0 is a placeholder."""
    typed_df = log_records.withColumn("user_id", id_number(F.col("user_id")))
    return typed_df.filter(F.col("user_id") != 0)


def get_user_events(log_records: DataFrame) -> DataFrame:
    """Return records with a valid user ID and timestamp, adding `start_time` in UTC."""
    valid_df = filter_user_records(log_records).filter(
        valid_millis(F.col("ts")).isNotNull()
    )
    return valid_df.withColumn("start_time", to_local_timestamp(F.col("ts")))


def get_level_events(log_records: DataFrame) -> DataFrame:
    """Return user events with a `free` or `paid` subscription level, normalized to lowercase."""
    events = get_user_events(log_records).withColumn("level", F.lower("level"))
    return events.filter(F.col("level").isin("free", "paid"))


def filter_plays_with_song_and_artist(records: DataFrame) -> DataFrame:
    """Keep plays that have both a song title and an artist."""
    return records.filter(
        is_play() & is_known(F.col("song")) & is_known(F.col("artist"))
    )


def filter_user_facts(songplays: DataFrame) -> DataFrame:
    """Keep fact rows with a valid user ID and a non-null `start_time`."""
    return songplays.filter(F.col("start_time").isNotNull() & (F.col("user_id") != 0))


def union_activity(songplays: DataFrame, log_records: DataFrame) -> DataFrame:
    """Union (user_id, start_time) from warehouse facts and incoming logs, keeping duplicates."""
    columns = ["user_id", "start_time"]
    return (
        filter_user_facts(songplays)
        .select(columns)
        .union(get_user_events(log_records).select(columns))
    )


def epoch_hour() -> Column:
    """Return `ts` as hours since the epoch. Each bucket has at most 3.6 million distinct times."""
    return periods_since_epoch(F.col("ts"), HOUR_MS)
