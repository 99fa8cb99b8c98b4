"""Tests that corrected records move from quarantine to the star schema exactly once."""

import pytest
from pyspark.sql import functions as F

from playmart.plans import bulk, plays, recovery, staging
from playmart.schemas import (
    LINES,
    LOG_RECORDS,
    QUARANTINE,
    RECORD_CORRECTIONS,
    SONG_RECORDS,
    SONGPLAYS,
    STAR_TABLES,
    TIME,
    USERS,
)
from tests.helpers import (
    Crash,
    snapshot_tables,
    create_df,
    add_file_positions,
    make_play,
    collect_sorted_rows,
    make_song,
    write_json_tree,
)

# The oversized strings and invalid IDs are synthetic test data.
SONGS = [make_song(artist_location="x" * 257), make_song(song_id="S" * 65)]
EVENTS = [
    make_play(),
    make_play(user_id="2", first_name="Bo", last_name="z" * 65),
    make_play(user_id="guest"),
]
OUTPUT_TABLES = (*STAR_TABLES, QUARANTINE)
OTHER_LOADS = (bulk.load_records, plays.load_records)


@pytest.fixture
def loaded(spark, warehouse):
    songs = add_file_positions(SONGS)
    events = add_file_positions(EVENTS)
    input_dfs = create_df(spark, SONG_RECORDS, songs), create_df(
        spark, LOG_RECORDS, events
    )
    bulk.load_records(warehouse, *input_dfs)
    return warehouse


def test_reload_without_long_text_recovers_from_crash(loaded, crash_at):
    crash_at(loaded, SONGPLAYS.name)
    with pytest.raises(Crash):
        recovery.reload_without_long_text(loaded)
    assert loaded.read(QUARANTINE).count() == 4

    recovery.reload_without_long_text(loaded)
    facts = collect_sorted_rows(
        loaded.read(SONGPLAYS), "user_id", "session_id", "song_id"
    )
    assert facts == [(1, 1, None), (2, 1, "S1")]
    assert collect_sorted_rows(loaded.read(USERS).filter("user_id = 2")) == [
        (2, "Bo", None, None, "free")
    ]
    quarantined = collect_sorted_rows(loaded.read(QUARANTINE), "reason")
    assert quarantined == [("mistyped_user_id",), ("too_long_song_id",)]

    snapshot = snapshot_tables(loaded, OUTPUT_TABLES)
    recovery.reload_without_long_text(loaded)
    assert snapshot_tables(loaded, OUTPUT_TABLES) == snapshot


def test_reload_accepts_corrected_records_and_keeps_malformed_lines_quarantined(
    warehouse, tmp_path
):
    logs_dir = write_json_tree(
        tmp_path / "logs", {"a.json": [*EVENTS, '{"userId": "guest"']}
    )
    bulk.load_folders(
        warehouse,
        write_json_tree(tmp_path / "songs", {"a.json": [make_song()]}),
        logs_dir,
    )
    corrected_df = recovery.read_quarantined_events(warehouse).withColumn(
        "user_id", F.lit("9")
    )
    recovery.reload(warehouse, recovery.read_quarantined_songs(warehouse), corrected_df)
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id", "song_id") == [
        (1, "S1"),
        (9, "S1"),
    ]
    quarantined = collect_sorted_rows(warehouse.read(QUARANTINE), "line_no", "reason")
    assert quarantined == [(2, "too_long_last_name"), (4, "malformed")]


def test_applies_latest_usable_correction_per_field(spark, loaded):
    corrections = [
        (3, "user_id", "5"),
        (3, "user_id", "6"),
        (3, "level", None),
        (3, "session_id", "9"),
    ]
    corrections += [(2, "last_name", "Short"), (2, "ts", "-1"), (1, "level", "paid")]
    rows = [
        (i, "logs", "logs/a.json", *correction)
        for i, correction in enumerate(corrections)
    ]
    recovery.reload_corrected(loaded, spark.createDataFrame(rows, RECORD_CORRECTIONS))
    facts = collect_sorted_rows(
        loaded.read(SONGPLAYS), "user_id", "level", "session_id"
    )
    assert facts == [(1, "free", 1), (6, None, 1)]
    assert collect_sorted_rows(
        loaded.read(QUARANTINE).filter("source = 'logs'"), "line_no"
    ) == [(2,)]


def test_reloads_delimited_records_with_custom_column_layout(spark, warehouse):
    raw_lines = [r"FM|7|2020-11-17 08:05:09.25|a\nb", "F|8|soon|x"]
    lines_df = create_df(
        spark, LINES, add_file_positions({"line": line} for line in raw_lines)
    )
    bulk.load_delimited(
        warehouse, lines_df, ["gender", "user_id", "start_time", "location"]
    )
    recovery.reload_without_long_text(warehouse)
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id", "location") == [
        (7, r"a\nb")
    ]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "record") == [
        (raw_lines[1],)
    ]


@pytest.mark.parametrize(
    "intruder",
    [lambda warehouse, *_: recovery.reload_without_long_text(warehouse), *OTHER_LOADS],
    ids=["reload", "bulk load", "plays load"],
)
def test_interrupted_load_is_completed_before_staging_tables_are_reused(
    spark, warehouse, intruder
):
    empty_songs_df = create_df(spark, SONG_RECORDS, [])
    events_df = create_df(spark, LOG_RECORDS, add_file_positions(EVENTS))
    bulk.load_records(warehouse, empty_songs_df, events_df, stop_after=TIME)
    with pytest.raises(RuntimeError, match="finish it first"):
        staging.stage(warehouse, songs=bulk.validate_bulk_songs(empty_songs_df))
    intruder(
        warehouse,
        empty_songs_df,
        create_df(spark, LOG_RECORDS, add_file_positions([make_play(user_id="2")])),
    )
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id") == [(1,), (2,)]
