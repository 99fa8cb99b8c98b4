"""Jobs that replay a dataset through a stream and return the resulting table.

Each job writes to the warehouse at `location`, or to a temporary one by default. To run a stream
on files as they arrive, see `runner.start`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.values import is_play
from playmart.operators.joins import lookup_join
from playmart.schemas import ARTISTS, QUARANTINE, SONGPLAYS, SONGS, TIME, USERS, Table
from playmart.sources.dataset import read_table, open_job_warehouse
from playmart.sources.lines import in_json_file
from playmart.streaming import live, loads
from playmart.streaming.runner import Stream, replay


def stream_ingest_log_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse log lines into events, quarantine malformed ones, and reconcile counts per file."""
    warehouse = open_job_warehouse(spark, data_dir, location)
    lines = read_table(spark, data_dir, "log_lines")
    replay(loads.INGEST_LINES, warehouse, lines)

    line_counts = (
        lines.filter(in_json_file())
        .groupBy("file_path")
        .agg(F.count("*").alias("lines"))
    )
    event_counts = (
        warehouse.read(loads.EVENTS)
        .groupBy("file_path")
        .agg(F.count("*").alias("stored"), F.count_if(is_play()).alias("plays"))
    )
    quarantine_counts = (
        warehouse.read(QUARANTINE)
        .groupBy("file_path")
        .agg(F.count("*").alias("quarantined"))
    )
    skipped = F.col("lines") - F.col("stored") - F.col("quarantined")
    return (
        line_counts.join(event_counts, "file_path", "left")
        .join(quarantine_counts, "file_path", "left")
        .fillna(0)
        .select(
            "file_path",
            "lines",
            "stored",
            "quarantined",
            skipped.alias("skipped"),
            "plays",
        )
    )


def stream_load_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append incoming plays to the fact table with their song IDs, and return the new rows."""
    warehouse = open_job_warehouse(spark, data_dir, location, SONGPLAYS, SONGS, ARTISTS)
    start_version = warehouse.version(SONGPLAYS)
    replay(loads.LOAD_SONGPLAYS, warehouse, read_table(spark, data_dir, "log_records"))
    return warehouse.appended_since(SONGPLAYS, start_version)


def stream_load_star(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the time, user and fact tables together, and count plays by weekday, hour and level."""
    warehouse = open_job_warehouse(spark, data_dir, location, SONGS, ARTISTS)
    replay(loads.LOAD_STAR, warehouse, read_table(spark, data_dir, "log_records"))
    return (
        lookup_join(warehouse.read(SONGPLAYS), warehouse.read(TIME), TIME.key, "inner")
        .groupBy("weekday", "hour", "user_id")
        .agg(F.count("*").alias("plays"), F.count("song_id").alias("matched"))
        .join(warehouse.read(USERS), "user_id")
        .groupBy("weekday", "hour", "level")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("listeners"),
            F.sum("matched").alias("matched"),
        )
    )


def stream_load_catalog(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert incoming artists and songs into their dimensions, and return the new songs."""
    warehouse = open_job_warehouse(spark, data_dir, location, SONGS, ARTISTS)
    start_version = warehouse.version(SONGS)
    replay(loads.LOAD_CATALOG, warehouse, read_table(spark, data_dir, "song_records"))
    artists = warehouse.read(ARTISTS).select(
        "artist_id", F.col("name").alias("artist_name")
    )
    new_songs = lookup_join(
        warehouse.appended_since(SONGS, start_version), artists, ["artist_id"]
    )
    return new_songs.select(*SONGS.columns, "artist_name")


def stream_upsert_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each user's level by event time, so a late event never overwrites a newer one."""
    warehouse = open_job_warehouse(spark, data_dir, location, USERS)
    existing_users = warehouse.read(USERS).select(
        "user_id", F.lit(False).alias("added")
    )
    replay(loads.UPSERT_USERS, warehouse, read_table(spark, data_dir, "log_records"))
    levels = warehouse.read(loads.LIVE_USERS).select("user_id", "level", "level_time")
    return levels.join(existing_users, "user_id", "left").fillna(True, "added")


def stream_hourly_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain running counts of activities, plays and users per clock hour."""
    return _run_stream_and_read_table(
        spark, data_dir, location, live.HOURLY_ACTIVITY_STREAM, live.HOURLY_ACTIVITY
    )


def stream_daily_top_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Maintain a ranking of each day's 15 most played songs."""
    return _run_stream_and_read_table(
        spark, data_dir, location, live.TOP_SONGS_STREAM, live.DAILY_TOP_SONGS
    )


def stream_listening_visits(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Sessionize incoming events into visits that end after 30 minutes of inactivity."""
    return _run_stream_and_read_table(
        spark, data_dir, location, live.VISITS_STREAM, live.VISITS
    )


def stream_level_change_alerts(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append an alert as soon as a user's subscription level changes."""
    return _run_stream_and_read_table(
        spark, data_dir, location, live.LEVEL_ALERTS_STREAM, live.LEVEL_ALERTS
    )


def _run_stream_and_read_table(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    stream: Stream,
    table: Table,
) -> DataFrame:
    warehouse = open_job_warehouse(spark, data_dir, location)
    replay(stream, warehouse, read_table(spark, data_dir, "log_records"))
    return warehouse.read(table)
