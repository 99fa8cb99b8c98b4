"""Build changes for the five star schema tables from staging rows.

Each `new_*` function compares the rows with the existing table and returns the change to apply, so
loads are idempotent. Rows are deduplicated by key, keeping the first in arrival order.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import first_by_arrival
from playmart.functions.clock import calendar_fields, to_local_timestamp
from playmart.operators.arranged import get_new_records_by_date
from playmart.operators.dates import collect_distinct_dates
from playmart.operators.joins import prefilter_by_keys
from playmart.operators.keyed import first_per_key, union_all, filter_new_keys, upsert
from playmart.operators.partitions import scale_session_for_rows
from playmart.plans.catalog import SONG_LOOKUP, build_dimension_lookup, with_song_ids
from playmart.schemas import (
    ARRIVAL_COLUMNS,
    ARTISTS,
    EVENTS_PER_TASK,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    TEXT,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
    Table,
)
from playmart.storage.tables import Change
from playmart.storage.warehouse import Warehouse

_USERS_WITH_FILES = USERS.with_columns(level_file=TEXT)


def create_tables(warehouse: Warehouse) -> None:
    """Create the two staging and five star schema tables if they don't exist, parents first."""
    for table in WAREHOUSE_TABLES:
        warehouse.create(table)


def drop_tables(warehouse: Warehouse) -> None:
    """Drop the staging and star schema tables if they exist, children first."""
    for table in reversed(WAREHOUSE_TABLES):
        warehouse.drop(table)


def reset(warehouse: Warehouse) -> None:
    """Drop and recreate the database with empty staging and star schema tables."""
    drop_tables(warehouse)
    warehouse.recreate_database()
    create_tables(warehouse)


def scale_session_for_delivery(warehouse: Warehouse) -> Warehouse:
    """Return the warehouse in a session with shuffles sized for the staged rows and song catalog."""
    tables = (STAGING_EVENTS, STAGING_SONGS, SONGS)
    row_count = union_all(warehouse.read(table).select() for table in tables).count()
    spark = scale_session_for_rows(warehouse.spark, row_count, EVENTS_PER_TASK)
    return (
        warehouse if spark is warehouse.spark else Warehouse(spark, warehouse.location)
    )


def new_artists(warehouse: Warehouse, songs: DataFrame) -> Change:
    """Build inserts for new artists, using the first record of each."""
    return _build_first_seen_inserts(ARTISTS, songs, warehouse.read(ARTISTS))


def new_songs(warehouse: Warehouse, songs: DataFrame) -> Change:
    """Build inserts for new songs, using the first record of each."""
    return _build_first_seen_inserts(SONGS, songs, warehouse.read(SONGS))


def new_users(warehouse: Warehouse, events: DataFrame) -> Change:
    """Build inserts for new users from their first event, excluding the placeholder user 0."""
    return _build_first_seen_inserts(
        USERS, events.filter(F.col("user_id") != 0), warehouse.read(USERS)
    )


def new_instants(
    warehouse: Warehouse,
    events: DataFrame,
    dates: list[date] | None = None,
    monday_first: bool = False,
    few_instants: bool = False,
) -> Change:
    """Build time dimension inserts for new timestamps. For `dates`, see `get_overlapping_dates`.

    Set `few_instants` when few distinct timestamps are expected, as in a streaming micro-batch.
    They are then sized and used to prefilter existing rows on those dates, reducing the shuffle.
    """
    existing = _read_existing_rows(warehouse, TIME, events, dates, few_instants)
    return Change(
        TIME, filter_new_keys(build_time_rows(events, monday_first), existing, TIME.key)
    )


def build_songplay_inserts(
    warehouse: Warehouse,
    events: DataFrame,
    lookup: DataFrame,
    dates: list[date] | None = None,
    few_instants: bool = False,
) -> Change:
    """Build a fact row for each new (user, timestamp), with song ids from a persisted `lookup`."""
    existing = _read_existing_rows(warehouse, SONGPLAYS, events, dates, few_instants)
    add_song_ids = partial(
        with_song_ids, lookup=lookup, sampled=events, alike_by=["user_id"]
    )
    return Change(
        SONGPLAYS,
        get_new_records_by_date(events, existing, SONGPLAYS.key, add_song_ids),
        arranged=True,
    )


def build_user_upserts(
    warehouse: Warehouse, plays: DataFrame, last_file: str | None = None
) -> Change:
    """Build an upsert that sets each user's level from their latest play and records the `action`.

    Other columns come from the first play for new users and are unchanged for existing users.
    If `plays` is only part of a delivery ending with `last_file`, a level set by a later file in
    that delivery is also preserved.
    """
    level_file = F.col("level_file")
    existing = warehouse.read(_USERS_WITH_FILES)
    existing = existing.withColumn(
        "level_file", F.when(level_file <= F.lit(last_file), level_file)
    )
    merged = upsert(
        existing,
        derive_users_from_plays(plays),
        USERS.key,
        ["level"],
        newest_by="level_file",
    )
    return Change(USERS, merged, replaces="all", notes=("action", "level_file"))


def derive_users_from_plays(plays: DataFrame) -> DataFrame:
    """Return each user's attributes from their first play, and level and file from their latest."""
    return (
        plays.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            first_by_arrival("first_name", "last_name", "gender").alias("first"),
            F.max_by("level", F.struct(*ARRIVAL_COLUMNS)).alias("level"),
            F.max("file_path").alias("level_file"),
        )
        .select("user_id", "first.*", "level", "level_file")
    )


def build_time_rows(events: DataFrame, monday_first: bool = False) -> DataFrame:
    """Build one time dimension row per distinct event timestamp, without filling gaps."""
    timestamps = events.select("start_time").dropna().distinct()
    return timestamps.withColumns(calendar_fields(F.col("start_time"), monday_first))


def build_local_time_rows(log_records: DataFrame, zone: str) -> DataFrame:
    """Build time rows local to `zone`, with the number of UTC `instants` that map to each."""
    # A local time occurs at most twice (DST overlap), so comparing min and max gives the count.
    instant_count = F.when(F.min("ts") == F.max("ts"), 1).otherwise(2).cast("bigint")
    return (
        log_records.groupBy(to_local_timestamp(F.col("ts"), zone).alias("start_time"))
        .agg(instant_count.alias("instants"))
        .dropna(subset="start_time")
        .withColumns(calendar_fields(F.col("start_time")))
        .select(*TIME.columns, "instants")
    )


def get_overlapping_dates(warehouse: Warehouse, events: DataFrame) -> list[date]:
    """Return the dates on which existing time or fact rows could share a key with `events`."""
    if warehouse.is_unwritten(TIME) and warehouse.is_unwritten(SONGPLAYS):
        return []
    return collect_distinct_dates(events, "start_time")


def stored_lookup(warehouse: Warehouse) -> DataFrame:
    """Return the lookup table of all songs, rebuilding it only if the catalog has changed."""
    version_marker = (
        "catalog",
        f"{warehouse.version(SONGS)} {warehouse.version(ARTISTS)}",
    )
    if not warehouse.has_mark(SONG_LOOKUP, version_marker):
        lookup = build_dimension_lookup(warehouse.read(SONGS), warehouse.read(ARTISTS))
        warehouse.replace(SONG_LOOKUP, lookup, once=version_marker)
    return warehouse.read(SONG_LOOKUP)


def _read_existing_rows(
    warehouse: Warehouse,
    table: Table,
    events: DataFrame,
    dates: list[date] | None,
    prefilter: bool,
) -> DataFrame:
    existing = warehouse.read(table, dates)
    return (
        prefilter_by_keys(existing, events.select("start_time").distinct())
        if prefilter and dates
        else existing
    )


def _build_first_seen_inserts(
    table: Table, incoming: DataFrame, existing: DataFrame
) -> Change:
    deduplicated = first_per_key(incoming.dropna(subset=table.key), table.key)
    return Change(table, filter_new_keys(deduplicated, existing, table.key))
