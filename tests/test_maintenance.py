"""Tests for the output and idempotency of the warehouse maintenance jobs."""

from datetime import date

from pyspark.sql import functions as F

from playmart.plans import daily_activity, jobs, maintenance, staging
from playmart.quality.constraints import find_orphaned_keys
from playmart.schemas import (
    ARTISTS,
    FOREIGN_KEYS,
    LOG_RECORDS,
    SONG_RECORDS,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from tests.helpers import (
    DAY_MS,
    NOON_MS,
    millis_to_datetime,
    create_df,
    add_file_positions,
    make_play,
    collect_sorted_rows,
    make_song,
)

FIRST_DAY = [date(2020, 11, 1)]


def append_songplays(warehouse, *row_overrides: dict) -> None:
    rows = (
        make_play(start_time=millis_to_datetime(NOON_MS), user_id=1) | overrides
        for overrides in row_overrides
    )
    warehouse.append(SONGPLAYS, create_df(warehouse.spark, SONGPLAYS.schema, rows))


def test_compaction_keeps_most_complete_duplicate_and_quarantines_null_keys(warehouse):
    append_songplays(
        warehouse, {}, {"song_id": "S1"}, {}, {"user_id": None}, {"start_time": None}
    )
    assert collect_sorted_rows(maintenance.compact(warehouse)) == [
        (None, 1, 1, 0, 0),
        (*FIRST_DAY, 4, 1, 2, 1),
    ]
    assert collect_sorted_rows(maintenance.compact(warehouse)) == [
        (*FIRST_DAY, 1, 0, 0, 1)
    ]
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "song_id") == [("S1",)]
    assert warehouse.read(maintenance.QUARANTINED_SONGPLAYS).count() == 2


def test_merge_files_preserves_all_rows(warehouse):
    for _ in range(3):
        append_songplays(warehouse, {})
    maintenance.merge_files(warehouse, SONGPLAYS)
    merged_df = warehouse.read(SONGPLAYS)
    assert (merged_df.count(), len(merged_df.inputFiles())) == (3, 1)


def test_backfill_inserts_matched_songs_and_rewrites_only_affected_partitions(
    spark, warehouse
):
    next_day = {"start_time": millis_to_datetime(NOON_MS + DAY_MS)}
    append_songplays(
        warehouse,
        {"song": "Twice"},
        next_day,
        next_day,
        next_day | {"user_id": 2, "song_id": "S0"},
    )
    unplayed_song = make_song(song_id="S4", artist_id="A4", title="Unplayed")
    records = [
        make_song(),
        make_song(song_id="S2", title="Twice"),
        make_song(song_id="S3", title="Twice"),
    ]
    songs_df = staging.to_staging_songs(
        create_df(spark, SONG_RECORDS, add_file_positions([*records, unplayed_song]))
    )
    first_day_files = warehouse.read(SONGPLAYS, FIRST_DAY).inputFiles()

    assert collect_sorted_rows(
        maintenance.backfill(warehouse, songs_df), "song_id"
    ) == [("S1",), ("S1",)]
    assert maintenance.backfill(warehouse, songs_df).isEmpty()
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "song_id") == [
        (None,),
        ("S0",),
        ("S1",),
        ("S1",),
    ]
    assert collect_sorted_rows(warehouse.read(SONGS), "song_id") == [("S1",)]
    assert collect_sorted_rows(warehouse.read(ARTISTS), "artist_id") == [("A1",)]
    assert warehouse.read(SONGPLAYS, FIRST_DAY).inputFiles() == first_day_files

    append_songplays(warehouse, {"start_time": None})
    assert collect_sorted_rows(
        maintenance.backfill(warehouse, songs_df), "start_time"
    ) == [(None,)]
    assert warehouse.read(SONGPLAYS).count() == 5


def test_complete_dimensions_infers_missing_rows_from_earliest_fact(warehouse):
    ids = {"song_id": "S1", "artist_id": "A1"}
    append_songplays(
        warehouse,
        ids
        | {
            "start_time": millis_to_datetime(NOON_MS + 1),
            "song": "Later",
            "level": "paid",
        },
        ids,
    )
    maintenance.complete_dimensions(warehouse)
    assert collect_sorted_rows(warehouse.read(SONGS)) == [
        ("S1", "Title", "A1", None, None)
    ]
    assert collect_sorted_rows(warehouse.read(ARTISTS)) == [
        ("A1", "Band", None, None, None)
    ]
    assert collect_sorted_rows(warehouse.read(USERS)) == [(1, None, None, None, "free")]


def test_complete_dimensions_leaves_no_orphaned_keys(spark, awkward, warehouse):
    jobs.complete_dimensions(spark, awkward, warehouse.location)
    for child, parent in (*FOREIGN_KEYS, (SONGPLAYS, TIME)):
        assert find_orphaned_keys(
            warehouse.read(child), warehouse.read(parent), *parent.key
        ).isEmpty()


def test_daily_summary_handles_duplicate_and_incremental_deliveries(spark, warehouse):
    summary_table = daily_activity.DAILY_ACTIVITY
    append_songplays(
        warehouse, {}, {"start_time": millis_to_datetime(NOON_MS + DAY_MS)}
    )
    daily_activity.build_summary(warehouse)
    first_day_files = warehouse.read(summary_table, FIRST_DAY).inputFiles()
    first_delivery = [
        make_play(ts=NOON_MS + DAY_MS),
        make_play(ts=NOON_MS + DAY_MS, user_id="2"),
    ]
    for records in (
        first_delivery,
        first_delivery,
        [make_play(ts=NOON_MS + DAY_MS + 1)],
    ):
        daily_activity.refresh_summary(
            warehouse, create_df(spark, LOG_RECORDS, records)
        )
    counts_df = warehouse.read(summary_table).select(
        F.day("event_date"), "activities", "users"
    )
    assert collect_sorted_rows(counts_df) == [(1, 1, 1), (2, 3, 2)]
    assert warehouse.read(summary_table, FIRST_DAY).inputFiles() == first_day_files
