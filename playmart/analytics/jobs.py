"""Report jobs for a dataset directory. Persisted tables are written to the warehouse `location`."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.analytics import (
    audience,
    charts,
    clients,
    licensing,
    relations,
    reports,
    sessions,
    subscriptions,
    visits,
)
from playmart.functions.clock import to_local_timestamp
from playmart.functions.values import is_play
from playmart.schemas import ARRIVAL_COLUMNS, STAR_TABLES
from playmart.sources.dataset import read_table, read_tables, open_job_warehouse
from playmart.sources.events import union_activity, get_user_events

PLAYS_PER_ARTIST_SQL = """
    WITH played AS (
        SELECT artist_id,
               count(*) AS plays,
               count(DISTINCT user_id) AS listeners,
               count(DISTINCT song_id) AS songs
        FROM songplays
        WHERE level = :level
          AND event_date BETWEEN to_date(:start) AND to_date(:end)
          AND start_time >= to_timestamp_ntz(:start) AND start_time < to_timestamp_ntz(:end)
        GROUP BY artist_id
    )
    SELECT artist_id, name, plays, listeners, songs
    FROM played JOIN artists USING (artist_id)
"""


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most played songs."""
    return reports.top_songs(read_table(spark, data_dir, "fact_songplays"))


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity by hour of day."""
    return reports.count_activity_by(
        *read_tables(spark, data_dir, "fact_songplays", "dim_time"), "hour"
    )


def activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity by day of month."""
    return reports.count_activity_by(
        *read_tables(spark, data_dir, "fact_songplays", "dim_time"), "day"
    )


def top_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 locations with the most activity."""
    return reports.top_locations(read_table(spark, data_dir, "fact_songplays"))


def users_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users seen at each subscription level."""
    return reports.users_by_level(read_table(spark, data_dir, "fact_songplays"))


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by level, gender, weekday and hour, with all subtotals."""
    table_names = ("fact_songplays", "dim_users", "dim_time")
    return reports.activity_cube(*read_tables(spark, data_dir, *table_names))


def warehouse_bound_query(
    spark: SparkSession,
    data_dir: str,
    level: str = "paid",
    start: datetime = datetime(2020, 10, 1),
    end: datetime = datetime(2020, 11, 1),
) -> DataFrame:
    """Count plays per artist for one level and time range, using a parameterized SQL query."""
    warehouse = open_job_warehouse(spark, data_dir, None, *STAR_TABLES)
    # Bind as strings, since Spark would interpret a Python datetime in the system time zone.
    params = {"level": level, "start": start.isoformat(), "end": end.isoformat()}
    return warehouse.sql(PLAYS_PER_ARTIST_SQL, params)


def preview_plays(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first `count` plays of a batch in arrival order, with readable timestamps."""
    start_time = to_local_timestamp(F.col("ts")).alias("start_time")
    return (
        _read_log_records(spark, data_dir)
        .filter(is_play())
        .select(
            *ARRIVAL_COLUMNS, start_time, "user_id", "level", "song", "artist", "length"
        )
        .orderBy(*ARRIVAL_COLUMNS)
        .limit(count)
    )


def client_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute usage and request error rates by app, version and platform."""
    return clients.compute_error_rates(_read_log_records(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each app session's time range, event and play counts, listening time and last page."""
    return sessions.summaries(_read_log_records(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute page-to-page transitions and exits within sessions."""
    return sessions.page_moves(_read_log_records(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared accounts by their number of concurrent sessions."""
    return sessions.concurrency(_read_log_records(spark, data_dir))


def song_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate, inferring skips from the time until the next play."""
    return sessions.skip_rates(_read_log_records(spark, data_dir))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate session length percentiles for the free and paid levels."""
    return sessions.length_quantiles(_read_log_records(spark, data_dir))


def visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's fact rows into visits, splitting on gaps of more than 30 minutes."""
    return visits.sessionize_visits(read_table(spark, data_dir, "fact_songplays"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users per day and over the trailing 7 and 28 days."""
    return audience.compute_rolling_active_users(
        get_user_events(_read_log_records(spark, data_dir))
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention, with cohorts defined by each user's first active week."""
    activity = union_activity(
        *read_tables(spark, data_dir, "fact_songplays", "log_records")
    )
    return audience.compute_cohort_retention(activity)


def weekly_user_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed users per week."""
    activity = union_activity(
        *read_tables(spark, data_dir, "fact_songplays", "log_records")
    )
    return audience.compute_user_growth(activity)


def approx_active_users(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish daily user sketches and estimate active users per day, week, month and overall."""
    activity = union_activity(
        *read_tables(spark, data_dir, "fact_songplays", "log_records")
    )
    warehouse = open_job_warehouse(spark, data_dir, location)
    sketches = warehouse.publish(
        "daily_user_sketches", audience.build_daily_user_sketches(activity)
    )
    return audience.estimate_active_users(sketches)


def user_listening_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's play and artist counts, top artist, peak hour and longest daily streak."""
    return audience.build_listening_profiles(_read_log_records(spark, data_dir))


def user_level_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish each user's subscription level history as an SCD Type 2 table."""
    history = subscriptions.build_level_history(_read_log_records(spark, data_dir))
    return open_job_warehouse(spark, data_dir, location).publish(
        "user_level_history", history
    )


def paying_users_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count end-of-day paid and free users, along with daily upgrades and downgrades."""
    return subscriptions.count_daily_users_by_level(_read_log_records(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each step of the free-to-paid conversion funnel."""
    return subscriptions.upgrade_funnel(_read_log_records(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's 15 most played songs, with listener counts and previous rank."""
    return charts.build_weekly_chart(read_table(spark, data_dir, "fact_songplays"))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three catalogue artists with the most listeners in each location."""
    return charts.get_top_artists_by_location(
        *read_tables(spark, data_dir, "fact_songplays", "dim_artists")
    )


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's pro rata and user-centric share of monthly paid plays."""
    return licensing.compute_royalty_shares(
        read_table(spark, data_dir, "fact_songplays")
    )


def catalog_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the catalogue has been played, by release decade."""
    return licensing.compute_usage_by_decade(
        *read_tables(spark, data_dir, "dim_songs", "fact_songplays")
    )


def approx_frequent_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the songs that account for at least 0.1% of all plays, with estimated counts."""
    return charts.estimate_frequent_songs(_read_log_records(spark, data_dir))


def related_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's ten most similar artists by session co-occurrence."""
    return relations.related_artists(_read_log_records(spark, data_dir))


def approx_similar_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users who play largely the same artists."""
    return relations.find_similar_listeners(_read_log_records(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids linked by shared names, so that each artist is counted once."""
    return relations.resolve_artist_identities(
        *read_tables(spark, data_dir, "song_records", "dim_artists")
    )


def song_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score catalogue songs by PageRank over song-to-song transitions."""
    return relations.compute_song_pagerank(
        read_table(spark, data_dir, "fact_songplays")
    )


def _read_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_records")
