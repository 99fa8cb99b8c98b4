"""Load and maintenance jobs that run against a dataset folder.

Jobs write to the warehouse at `location`, or to a scratch warehouse, and never modify the dataset.
"""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.analytics.reports import build_standard_reports
from playmart.functions.clock import to_local_timestamp
from playmart.functions.values import is_play, nan_to_null
from playmart.operators.keyed import union_all
from playmart.operators.partitions import repartition_if_underparallelized
from playmart.plans import (
    bulk,
    catalog,
    daily_activity,
    erasure,
    export,
    maintenance,
    plays,
    recovery,
    report_tallies,
    song_merging,
    staging,
    star,
)
from playmart.schemas import (
    ARTISTS,
    DIMENSIONS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.sources import delimited
from playmart.sources.dataset import read_table, read_tables, open_job_warehouse
from playmart.sources.json_lines import parse_events, parse_songs
from playmart.storage.scratch import scratch_path
from playmart.storage.tables import Change
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def reset_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Drop and recreate a warehouse; return each table's columns and before/after row counts."""
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    before = _count_table_rows(warehouse, "rows_before")
    star.reset(warehouse)
    tables = warehouse.tables()
    column_lists = [",".join(table.value_columns) for table in tables.values()]
    column_names = F.map_from_arrays(F.lit(list(tables)), F.lit(column_lists))[
        F.col("table_name")
    ]
    return (
        _pivot_row_counts(before, _count_table_rows(warehouse, "rows_after"))
        .dropna(subset="rows_after")
        .select(
            "table_name",
            column_names.alias("column_names"),
            "rows_before",
            "rows_after",
        )
    )


def bulk_load_from_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Bulk-load raw song and log lines into an empty warehouse, and return its facts."""
    warehouse = open_job_warehouse(spark, data_dir, location)
    bulk.load_lines(warehouse, *read_tables(spark, data_dir, "song_lines", "log_lines"))
    return warehouse.read(SONGPLAYS)


def plays_load_from_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load raw song lines and the play events from raw log lines, and return the facts."""
    warehouse = open_job_warehouse(spark, data_dir, location)
    plays.load_lines(
        warehouse, *read_tables(spark, data_dir, "song_lines", "log_lines")
    )
    return warehouse.read(SONGPLAYS)


def bulk_load_incremental(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load a delivery, matching plays to its own songs; return the new facts."""
    return _bulk_load_new_facts(
        spark, data_dir, location, bulk.BulkOptions(match_in="delivery")
    )


def bulk_load_dimension_lookup(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally load a delivery, matching plays to the dimensions; return the new facts."""
    return _bulk_load_new_facts(
        spark, data_dir, location, bulk.BulkOptions(match_in="dimensions")
    )


def bulk_load_delimited(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load pipe-delimited events into the existing warehouse, and return the new facts."""
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    version = warehouse.version(SONGPLAYS)
    bulk.load_delimited(warehouse, read_table(spark, data_dir, "delimited_lines"))
    return warehouse.appended_since(SONGPLAYS, version)


def bulk_load_restart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stop a bulk load after the time table, restart it, and return row counts at each step."""
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    before = _count_table_rows(warehouse, "rows_before", *STAR_TABLES)
    bulk.load_records(warehouse, *_read_delivery(spark, data_dir), stop_after=TIME)
    at_stop = _count_table_rows(warehouse, "rows_at_stop", *STAR_TABLES)

    reopened = Warehouse(spark, warehouse.location)
    bulk.load_star_schema(reopened)
    return _pivot_row_counts(
        before, at_stop, _count_table_rows(reopened, "rows_after", *STAR_TABLES)
    )


def plays_load_resume(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    stop_before: str = "log_data/2020/12",
) -> DataFrame:
    """Stop a plays-only load between two log files, resume it, and return play counts per user."""
    warehouse = open_job_warehouse(spark, data_dir, location)
    delivery = _read_delivery(spark, data_dir)
    plays.load_records(
        warehouse, *delivery, plays.PlaysOptions(stop_before=stop_before)
    )
    version = warehouse.version(SONGPLAYS)
    facts_at_stop = warehouse.read(SONGPLAYS).withColumn("at_stop", F.lit(True))

    reopened = Warehouse(spark, warehouse.location)
    plays.load_records(reopened, *delivery)
    new_facts = reopened.appended_since(SONGPLAYS, version).withColumn(
        "at_stop", F.lit(False)
    )
    play_counts = (
        facts_at_stop.union(new_facts)
        .groupBy("user_id")
        .agg(F.count_if("at_stop").alias("plays_at_stop"), F.count("*").alias("plays"))
    )
    users = reopened.read(USERS).join(play_counts, "user_id", "left")
    return users.fillna(0, ["plays_at_stop", "plays"])


def load_and_report(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Reset a warehouse, bulk-load a delivery and publish the five standard reports."""
    warehouse = open_job_warehouse(spark, data_dir, location)
    star.reset(warehouse)
    bulk.load_records(warehouse, *_read_delivery(spark, data_dir))
    reports = build_standard_reports(warehouse.read(SONGPLAYS), warehouse.read(TIME))
    return warehouse.publish("reports", reports)


def refresh_reports(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load a delivery and refresh the five reports, recomputing only the affected dates."""
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    report_tallies.refresh(warehouse)
    bulk.load_records(warehouse, *_read_delivery(spark, data_dir))
    return warehouse.publish("reports", report_tallies.get_current_reports(warehouse))


def refresh_staging_events(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the event staging table with the valid records parsed from raw log lines."""
    records = parse_events(
        bulk.bulk_lines(
            repartition_if_underparallelized(read_table(spark, data_dir, "log_lines"))
        )
    )
    warehouse = open_job_warehouse(spark, data_dir, location)
    staging.stage(warehouse, logs=bulk.validate_bulk_events(records))
    return warehouse.read(STAGING_EVENTS)


def refresh_staging_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Overwrite the song staging table with the valid records parsed from raw song lines."""
    records = parse_songs(bulk.bulk_lines(read_table(spark, data_dir, "song_lines")))
    warehouse = open_job_warehouse(spark, data_dir, location)
    staging.stage(warehouse, songs=bulk.validate_bulk_songs(records))
    return warehouse.read(STAGING_SONGS)


def quarantine_by_reason(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage a delivery, and return the record count and first record per quarantine reason."""
    warehouse = open_job_warehouse(spark, data_dir, location)
    songs, logs = _read_delivery(spark, data_dir)
    staging.stage(
        warehouse,
        songs=bulk.validate_bulk_songs(songs),
        logs=bulk.validate_bulk_events(logs),
    )
    return staging.summarize_quarantine(warehouse)


def reload_quarantine(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Bulk-load a delivery, then reload and count records quarantined only for oversized text."""
    return _count_recovered_records(
        spark, data_dir, location, recovery.reload_without_long_text
    )


def reload_corrected(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Bulk-load a delivery, then reload and count records fixed by later corrections."""
    corrections = read_table(spark, data_dir, "record_corrections")
    reload = partial(recovery.reload_corrected, corrections=corrections)
    return _count_recovered_records(spark, data_dir, location, reload)


def load_artists(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert a delivery's new artists, and return the dimension with the new rows flagged."""
    return _load_catalog_table(spark, data_dir, location, ARTISTS, star.new_artists)


def load_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert a delivery's new songs, and return the dimension with the new rows flagged."""
    return _load_catalog_table(spark, data_dir, location, SONGS, star.new_songs)


def load_time(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert a delivery's new timestamps into the time dimension, and return the new rows."""
    warehouse = open_job_warehouse(spark, data_dir, location, TIME)
    events = staging.to_staging_events(
        staging.drop_logged_out(read_table(spark, data_dir, "log_records"))
    )
    dates = star.get_overlapping_dates(warehouse, events)
    [inserted] = warehouse.apply(star.new_instants(warehouse, events, dates))
    return inserted.read()


def load_time_local_zone(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    zone: str = "America/New_York",
) -> DataFrame:
    """Build a time table in local time; `instants` is 2 where a DST shift merges two timestamps."""
    records = staging.drop_logged_out(read_table(spark, data_dir, "log_records"))
    time_df = star.build_local_time_rows(records, zone)
    return open_job_warehouse(spark, data_dir, location).publish(
        "local_time", time_df, "start_time"
    )


def load_time_from_plays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build a time table from play events only, with weekdays numbered from Monday."""
    play_events = staging.to_staging_events(
        read_table(spark, data_dir, "log_records").filter(is_play())
    )
    time_df = star.build_time_rows(play_events, monday_first=True)
    return open_job_warehouse(spark, data_dir, location).publish(
        "play_time", time_df, "start_time"
    )


def load_users_first_seen(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert a delivery's new users, and return the dimension with the new rows flagged."""
    warehouse = open_job_warehouse(spark, data_dir, location, USERS)
    events = staging.to_staging_events(read_table(spark, data_dir, "log_records"))
    return _apply_and_flag_new_rows(warehouse, star.new_users(warehouse, events))


def upsert_users_level(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert users, updating `level` for existing ones, and return the outcome for each user."""
    warehouse = open_job_warehouse(spark, data_dir, location, USERS)
    play_events = staging.to_staging_events(
        read_table(spark, data_dir, "log_records").filter(is_play())
    )
    [merged] = warehouse.apply(star.build_user_upserts(warehouse, play_events))
    return merged.read().drop("level_file")


def lookup_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the IDs for each incoming play in the song and artist dimensions."""
    logs, songs, artists = read_tables(
        spark, data_dir, "log_records", "dim_songs", "dim_artists"
    )
    return catalog.resolve_plays(logs.filter(is_play()), songs, artists)


def export_delimited(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export cleaned events as pipe-delimited files to a new `folder`, and read them back."""
    records = staging.drop_logged_out(
        repartition_if_underparallelized(read_table(spark, data_dir, "log_records"))
    )
    timestamped = records.withColumn("start_time", to_local_timestamp(F.col("ts")))
    events = nan_to_null(timestamped.select(STAGING_EVENTS.value_columns))
    folder = folder or scratch_path(spark, "export")
    delimited.write_delimited(events, folder)
    return delimited.read_delimited(spark, folder, events.schema)


def load_delimited(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load pipe-delimited events into staging, and report each line as loaded or rejected."""
    lines = read_table(spark, data_dir, "delimited_lines")
    return staging.stage_delimited(open_job_warehouse(spark, data_dir, location), lines)


def backfill_song_ids(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Backfill IDs on existing plays from late-arriving songs, and return the updated facts."""
    warehouse = open_job_warehouse(spark, data_dir, location, SONGPLAYS, SONGS, ARTISTS)
    songs = staging.to_staging_songs(read_table(spark, data_dir, "song_records"))
    return maintenance.backfill(warehouse, songs)


def compact_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Deduplicate the fact table by key, partition it by date, and reconcile counts per date."""
    return maintenance.compact(open_job_warehouse(spark, data_dir, location, SONGPLAYS))


def complete_dimensions(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert dimension rows for orphaned foreign keys, and return before/after row counts."""
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    before = _count_table_rows(warehouse, "rows_before", *DIMENSIONS)
    maintenance.complete_dimensions(warehouse)
    return _pivot_row_counts(
        before, _count_table_rows(warehouse, "rows_after", *DIMENSIONS)
    )


def refresh_daily_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge a delivery into the daily summary, and return it with the changed dates flagged."""
    warehouse = open_job_warehouse(spark, data_dir, location, SONGPLAYS)
    summary = daily_activity.DAILY_ACTIVITY
    if warehouse.is_unwritten(summary):
        daily_activity.build_summary(warehouse)
    before = warehouse.read(summary).select(
        "event_date", F.col("activities").alias("before")
    )
    daily_activity.refresh_summary(
        warehouse, read_table(spark, data_dir, "log_records")
    )
    return (
        warehouse.read(summary)
        .join(before, "event_date", "left")
        .select(
            "event_date",
            F.zeroifnull("before").alias("activities_before"),
            "activities",
            "users",
            (F.zeroifnull("before") != F.col("activities")).alias("changed"),
        )
    )


def publish_wide_songplays(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Publish the facts and their four dimensions as one denormalized, date-partitioned table."""
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    return warehouse.publish(
        "wide_songplays", maintenance.denormalize_songplays(warehouse), "start_time"
    )


def export_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Export the star schema to Parquet, drop exact duplicate facts, re-export and read it back."""
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    folder = folder or scratch_path(spark, "export")
    export.export_star(warehouse, folder)
    warehouse.replace(SONGPLAYS, warehouse.read(SONGPLAYS).distinct())
    export.export_star(warehouse, folder)
    return union_all(
        export.read_export(spark, folder, name).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("songplays", "time", "users", "songs", "artists")
    )


def erase_users(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    cutoff: datetime = datetime(2020, 12, 1),
) -> DataFrame:
    """Erase users inactive since `cutoff`; return before/after row counts per table and date."""
    tables = SONGPLAYS, TIME, USERS
    warehouse = open_job_warehouse(spark, data_dir, location, *tables)

    def read_snapshot(is_after: bool) -> DataFrame:
        table_dfs = (
            warehouse.read(t).withColumn("table_name", F.lit(t.name)) for t in tables
        )
        return union_all(table_dfs).withColumn("is_after", F.lit(is_after))

    before = read_snapshot(False)
    logs = read_table(spark, data_dir, "log_records")
    for folder in erasure.erase(
        warehouse, erasure.find_inactive_users(warehouse, logs, cutoff)
    ):
        logger.info("Superseded, and may still hold erased rows: %s", folder)
    return (
        before.union(read_snapshot(True))
        .groupBy("table_name", F.to_date("start_time").alias("event_date"))
        .agg(
            F.count_if(~F.col("is_after")).alias("rows_before"),
            F.count_if("is_after").alias("rows_after"),
        )
    )


def merge_duplicate_songs(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge duplicate songs of the same recording, and count the facts remapped per retired ID."""
    warehouse = open_job_warehouse(spark, data_dir, location, SONGPLAYS, SONGS)
    before = (
        warehouse.read(SONGPLAYS)
        .groupBy("song_id")
        .count()
        .toDF("song_id", "facts_moved")
    )
    id_mapping = song_merging.merge_songs(warehouse)
    after = (
        warehouse.read(SONGPLAYS)
        .groupBy("song_id")
        .count()
        .toDF("kept_song_id", "facts_after")
    )
    fact_counts = id_mapping.join(before, "song_id", "left").join(
        after, "kept_song_id", "left"
    )
    return fact_counts.select(*id_mapping.columns, "facts_moved", "facts_after").fillna(
        0
    )


def _read_delivery(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "song_records", "log_records")


def _bulk_load_new_facts(
    spark: SparkSession, data_dir: str, location: str | None, options: bulk.BulkOptions
) -> DataFrame:
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    version = warehouse.version(SONGPLAYS)
    bulk.load_records(warehouse, *_read_delivery(spark, data_dir), options)
    return warehouse.appended_since(SONGPLAYS, version)


def _count_recovered_records(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    reload: Callable[[Warehouse], None],
) -> DataFrame:
    """Run a load, then `reload`; count quarantined and recovered records by source and reason."""
    warehouse = open_job_warehouse(spark, data_dir, location, *STAR_TABLES)
    bulk.load_records(warehouse, *_read_delivery(spark, data_dir))
    before = staging.summarize_quarantine(warehouse).select(
        "source", "reason", "records"
    )
    reload(warehouse)
    after = staging.summarize_quarantine(warehouse).selectExpr(
        "source", "reason", "records AS kept"
    )
    released = (F.col("records") - F.zeroifnull("kept")).alias("released")
    return before.join(after, ["source", "reason"], "left").select(
        *before.columns, released
    )


def _load_catalog_table(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    table: Table,
    new_rows: Callable[[Warehouse, DataFrame], Change],
) -> DataFrame:
    """Load a single catalog dimension, rejecting only records with a missing key."""
    warehouse = open_job_warehouse(spark, data_dir, location, table)
    records = staging.drop_empty_song_ids(read_table(spark, data_dir, "song_records"))
    quarantine_inserts = staging.build_quarantine_inserts(
        warehouse, staging.reject_songs_missing_value(records, *table.key)
    )
    inserts = new_rows(warehouse, staging.to_staging_songs(records))
    return _apply_and_flag_new_rows(warehouse, inserts, quarantine_inserts)


def _apply_and_flag_new_rows(
    warehouse: Warehouse, inserts: Change, *other_changes: Change
) -> DataFrame:
    """Apply all changes; return the target table of `inserts` with new rows flagged as `added`."""
    existing = warehouse.read(inserts.table).withColumn("added", F.lit(False))
    inserted, *_ = warehouse.apply(inserts, *other_changes)
    return existing.union(inserted.read().withColumn("added", F.lit(True)))


def _count_table_rows(warehouse: Warehouse, name: str, *tables: Table) -> DataFrame:
    """Return the current row counts of `tables` (all tables by default) in column `name`."""
    return union_all(
        warehouse.read(table).agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias(name)
        )
        for table in tables or warehouse.tables().values()
    )


def _pivot_row_counts(*count_dfs: DataFrame) -> DataFrame:
    """Pivot `_count_table_rows` results to columns, with null where a table didn't exist."""
    columns = [df.columns[1] for df in count_dfs]
    return (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(*(F.max(c).alias(c) for c in columns))
    )
