"""Data quality jobs for a dataset directory. Persisted tables go to the warehouse at `location`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.keyed import union_all
from playmart.operators.partitions import repartition_if_underparallelized
from playmart.plans import bulk, catalog, plays, star
from playmart.quality import comparison, constraints, delivery, dimensions, matching
from playmart.schemas import ARTISTS, FOREIGN_KEYS, SONGPLAYS, SONGS, STAR_TABLES, Table
from playmart.session import run_concurrently
from playmart.sources.dataset import (
    STORED_NAMES,
    read_table,
    read_tables,
    open_job_warehouse,
)
from playmart.sources.json_lines import infer_fields
from playmart.sources.lines import union_with_source, build_file_manifest, in_json_file
from playmart.storage.warehouse import Warehouse


def input_file_manifest(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """List the input JSON files in load order, with their line and byte counts."""
    songs, logs = read_tables(spark, data_dir, "song_lines", "log_lines")
    manifest = build_file_manifest(union_with_source(songs=songs, logs=logs))
    return open_job_warehouse(spark, data_dir, location).publish(
        "input_files", manifest
    )


def infer_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the fields and types in the raw JSON files, and report how often each is populated."""
    songs, logs = read_tables(spark, data_dir, "song_lines", "log_lines")
    return infer_fields(
        repartition_if_underparallelized(
            union_with_source(songs=songs, logs=logs).filter(in_json_file())
        )
    )


def unreadable_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Quarantine raw lines that a bulk load doesn't parse as records, with the reason."""
    songs, logs = read_tables(spark, data_dir, "song_lines", "log_lines")
    malformed = union_with_source(
        songs=delivery.unreadable_lines(songs), logs=delivery.unreadable_lines(logs)
    )
    return open_job_warehouse(spark, data_dir, location).publish(
        "quarantined_lines", malformed
    )


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each star table and the non-null values in each column."""
    return _for_each_table(
        spark, data_dir, lambda rows, _: constraints.value_counts(rows)
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Check that each star table's primary key is non-null and unique, and persist violations."""
    invalid_rows = _for_each_table(
        spark,
        data_dir,
        lambda rows, table: constraints.find_key_violations(rows, table.key),
    )
    violations = open_job_warehouse(spark, data_dir, location).publish(
        "key_violations", invalid_rows
    )
    row_counts = _for_each_table(
        spark, data_dir, lambda rows, _: rows.agg(F.count("*").alias("row_count"))
    )
    return constraints.summarize_key_violations(row_counts, violations)


def check_unique_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts with the same start time, user and session, and count their distinct versions."""
    songplays = read_table(spark, data_dir, "fact_songplays")
    return constraints.find_unique_violations(songplays, [*SONGPLAYS.key, "session_id"])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned user, song and artist ids in the star schema."""

    def find_orphans(child: Table, parent: Table) -> DataFrame:
        tables = read_tables(
            spark, data_dir, STORED_NAMES[child.name], STORED_NAMES[parent.name]
        )
        return _with_table_name(
            child, constraints.find_orphaned_keys(*tables, parent.key[0])
        )

    return union_all(find_orphans(child, parent) for child, parent in FOREIGN_KEYS)


def check_time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per date, that every fact has a time dimension row with correct calendar fields."""
    return dimensions.check_time_coverage(
        *read_tables(spark, data_dir, "fact_songplays", "dim_time")
    )


def stale_user_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose stored subscription level differs from their latest fact row."""
    return dimensions.find_stale_levels(
        *read_tables(spark, data_dir, "fact_songplays", "dim_users")
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input records that are missing a value required by a star table's key."""
    return delivery.find_missing_values(
        *read_tables(spark, data_dir, "song_records", "log_records")
    )


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find input values that exceed their column's length limit or have the wrong type."""
    return delivery.find_invalid_values(
        *read_tables(spark, data_dir, "song_records", "log_records")
    )


def reconcile_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records per log file that a bulk load adds or skips, by reason."""
    return delivery.reconcile_files(
        *read_tables(spark, data_dir, "log_records", "fact_songplays")
    )


def plays_lost_to_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays a bulk load drops because an earlier page view has the same user and time."""
    return delivery.find_plays_dropped_for_page_views(
        read_table(spark, data_dir, "log_records")
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delay in days and cumulative completeness for each event date."""
    return delivery.count_late_arrivals(read_table(spark, data_dir, "log_records"))


def missing_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing events per date, based on gaps in each session's sequence numbers."""
    return delivery.count_missing_events(read_table(spark, data_dir, "log_records"))


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure a delivery's distribution drift in level, location, user agent, artist and hour."""
    return comparison.compute_delivery_drift(
        *read_tables(spark, data_dir, "fact_songplays", "log_records")
    )


def compare_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the bulk and plays loads on the same delivery and count key and value differences."""
    records = read_tables(spark, data_dir, "song_records", "log_records")

    def run_load(load: Callable) -> Warehouse:
        warehouse = open_job_warehouse(spark, data_dir, None)
        load(warehouse, *records)
        return warehouse

    warehouses = run_concurrently(
        spark, run_load, [bulk.load_records, plays.load_records]
    )
    renames = {"only_first": "only_bulk", "only_second": "only_plays"}
    return comparison.diff_warehouses(*warehouses).withColumnsRenamed(renames)


def song_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily match rate of plays against delivered and stored songs."""
    table_names = ("log_records", "song_records", "dim_songs", "dim_artists")
    return matching.compute_match_rate(*read_tables(spark, data_dir, *table_names))


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why played songs don't match the delivered catalog, with affected play counts."""
    return matching.classify_unmatched_songs(
        *read_tables(spark, data_dir, "log_records", "song_records")
    )


def ambiguous_song_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find match keys shared by multiple delivered songs, with affected play counts."""
    return matching.find_ambiguous_keys(
        *read_tables(spark, data_dir, "song_records", "log_records")
    )


def song_lookup_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before a bulk load, find plays whose song id differs in delivery and dimension lookups."""
    warehouse = open_job_warehouse(spark, data_dir, None, SONGS, ARTISTS)
    staged = bulk.validate_bulk_songs(
        read_table(spark, data_dir, "song_records")
    ).filter("fits")
    updated_dims = (
        warehouse.read(new.table).union(new.rows.select(new.table.columns))
        for new in (
            star.new_songs(warehouse, staged),
            star.new_artists(warehouse, staged),
        )
    )
    lookups = catalog.build_delivery_lookup(staged), catalog.build_dimension_lookup(
        *updated_dims
    )
    return matching.diff_lookups(read_table(spark, data_dir, "log_records"), *lookups)


def artist_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report artist name and location conflicts hidden by keeping only the first record."""
    return matching.find_artist_conflicts(read_table(spark, data_dir, "song_records"))


def fuzzy_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays to delivered songs despite case, padding, typos or small duration differences."""
    return matching.find_fuzzy_matches(
        *read_tables(spark, data_dir, "log_records", "song_records")
    )


def _with_table_name(table: Table, rows: DataFrame) -> DataFrame:
    return rows.select(F.lit(STORED_NAMES[table.name]).alias("table_name"), "*")


def _for_each_table(
    spark: SparkSession, data_dir: str, check: Callable[[DataFrame, Table], DataFrame]
) -> DataFrame:
    def run_check(table: Table) -> DataFrame:
        return _with_table_name(
            table, check(read_table(spark, data_dir, STORED_NAMES[table.name]), table)
        )

    return union_all(run_concurrently(spark, run_check, STAR_TABLES))
