"""Tests for the bulk and plays-only loads, using a small batch of synthetic files on disk."""

from typing import NamedTuple

import pytest

from playmart.plans import bulk, plays, staging, star
from playmart.schemas import (
    ARTISTS,
    LOG_RECORDS,
    QUARANTINE,
    SONG_RECORDS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
    WAREHOUSE_TABLES,
)
from playmart.sources.dataset import read_tables, open_job_warehouse
from playmart.storage.warehouse import Warehouse
from tests.helpers import (
    DAY_MS,
    HOUR_MS,
    NOON_MS,
    Crash,
    millis_to_datetime,
    snapshot_tables,
    create_df,
    add_file_positions,
    make_play,
    collect_sorted_rows,
    count_shuffles_with_column,
    make_song,
    view,
    write_json_tree,
)

OUTPUT_TABLES = (*STAR_TABLES, QUARANTINE)

SONG_FILES = {
    "A/1.json": [
        make_song(song_id="S2"),
        make_song(song_id="S5", title="Second In File"),
    ],
    "A/2.json": [make_song(song_id="S1", artist_location="Later")],
    "B/C/3.json": [
        make_song(song_id="S3", title="Duet", artist_name="Band feat. Guest")
    ],
    "B/C/4.json": [make_song(song_id="", artist_id="A2", title="No Id")],
    "B/C/5.json": [make_song(song_id=None, artist_id="A3", title="Null Id")],
    "B/C/6.json": [make_song(song_id="S6", title="t" * 257)],
    "B/notes.txt": [make_song(song_id="S7")],
}
LOG_FILES = {
    "2020/11/01.json": [
        view(last_name="First"),
        make_play(last_name="Second"),
        make_play(ts=NOON_MS + 1, level="paid", last_name="Third"),
        make_play(user_id="2", length=200.50001),
        make_play(
            user_id="02",
            ts=NOON_MS + 1,
            song="Duet",
            artist="Band feat. Guest",
            level=None,
        ),
        make_play(user_id="0"),
        view(user_id=""),
        make_play(user_id="guest"),
        '{"page": "NextS',
    ],
    "2020/11/02.json": ["", "{}", make_play(user_id="3", ts=NOON_MS + DAY_MS)],
}


class LoadResult(NamedTuple):
    warehouse: Warehouse
    folders: list[str]

    def rows(self, table, *columns: str) -> list[tuple]:
        return collect_sorted_rows(self.warehouse.read(table), *columns)


def load_json_tree(spark, root, load_fn) -> LoadResult:
    folders = [
        write_json_tree(root / "songs", SONG_FILES),
        write_json_tree(root / "logs", LOG_FILES),
    ]
    warehouse = Warehouse(spark, str(root / "warehouse"))
    load_fn(warehouse, *folders)
    return LoadResult(warehouse, folders)


def create_delivery_dfs(spark, songs: list[dict], events: list[dict]):
    tables = (SONG_RECORDS, songs), (LOG_RECORDS, events)
    return [
        create_df(spark, schema, add_file_positions(records))
        for schema, records in tables
    ]


@pytest.fixture(scope="module")
def in_bulk(spark, tmp_path_factory) -> LoadResult:
    return load_json_tree(spark, tmp_path_factory.mktemp("bulk"), bulk.load_folders)


@pytest.fixture(scope="module")
def plays_only(spark, tmp_path_factory) -> LoadResult:
    return load_json_tree(spark, tmp_path_factory.mktemp("plays"), plays.load_folders)


def test_bulk_facts_keep_first_event_regardless_of_page(in_bulk):
    assert in_bulk.rows(SONGPLAYS, "user_id", "start_time", "song", "song_id") == [
        (1, millis_to_datetime(NOON_MS), None, None),
        (1, millis_to_datetime(NOON_MS + 1), "Title", "S2"),
        (2, millis_to_datetime(NOON_MS), "Title", None),
        (2, millis_to_datetime(NOON_MS + 1), "Duet", "S3"),
    ]


def test_bulk_dimensions_keep_first_record_per_key(in_bulk):
    assert in_bulk.rows(SONGS, "song_id") == [("S1",), ("S2",), ("S3",), ("S5",)]
    assert in_bulk.rows(ARTISTS, "artist_id", "location") == [
        ("A1", None),
        ("A3", None),
    ]
    assert in_bulk.rows(USERS, "user_id", "last_name", "level") == [
        (1, "First", "free"),
        (2, None, "free"),
    ]
    assert in_bulk.rows(TIME)[0] == (
        millis_to_datetime(NOON_MS),
        12,
        1,
        44,
        11,
        2020,
        0,
    )


def test_bulk_load_quarantines_invalid_lines_with_reason(in_bulk):
    assert in_bulk.rows(QUARANTINE, "source", "line_no", "reason") == [
        ("logs", 6, "zero_user_id"),
        ("logs", 8, "mistyped_user_id"),
        ("logs", 9, "malformed"),
        ("songs", 1, "missing_song_id"),
        ("songs", 1, "too_long_title"),
    ]
    assert ('{"page": "NextS',) in in_bulk.rows(QUARANTINE, "record")


def test_bulk_load_is_idempotent(in_bulk):
    before = snapshot_tables(in_bulk.warehouse, OUTPUT_TABLES)
    bulk.load_folders(in_bulk.warehouse, *in_bulk.folders)
    assert snapshot_tables(in_bulk.warehouse, OUTPUT_TABLES) == before


def test_plays_match_lowest_song_id_by_first_seen_artist_name(plays_only):
    assert plays_only.rows(SONGPLAYS, "user_id", "start_time", "song_id") == [
        (0, millis_to_datetime(NOON_MS), "S1"),
        (1, millis_to_datetime(NOON_MS), "S1"),
        (1, millis_to_datetime(NOON_MS + 1), "S1"),
        (2, millis_to_datetime(NOON_MS), None),
        (2, millis_to_datetime(NOON_MS + 1), None),
        (3, millis_to_datetime(NOON_MS + DAY_MS), "S1"),
    ]


def test_plays_only_dimensions_keep_first_record_and_latest_level(plays_only):
    assert plays_only.rows(SONGS, "song_id") == [("",), ("S1",), ("S2",), ("S3",)]
    users = plays_only.rows(USERS, "user_id", "last_name", "level")
    assert users[1:3] == [(1, "Second", "paid"), (2, None, None)]
    assert plays_only.rows(TIME, "day", "weekday") == [(1, 6), (1, 6), (2, 0)]


def test_plays_load_rerun_skips_loaded_files(plays_only):
    versions = [plays_only.warehouse.version(table) for table in OUTPUT_TABLES]
    progress = plays.load_folders(plays_only.warehouse, *plays_only.folders)
    assert progress == {"songs": (6, 6), "logs": (2, 2)}
    assert [plays_only.warehouse.version(table) for table in OUTPUT_TABLES] == versions


def test_only_dimension_lookup_matches_songs_from_earlier_deliveries(spark, warehouse):
    bulk.load_records(warehouse, *create_delivery_dfs(spark, [make_song()], []))
    for user_id, match_in in (("1", "delivery"), ("2", "dimensions")):
        input_dfs = create_delivery_dfs(spark, [], [make_play(user_id=user_id)])
        bulk.load_records(warehouse, *input_dfs, bulk.BulkOptions(match_in))
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id", "song_id") == [
        (1, None),
        (2, "S1"),
    ]
    assert collect_sorted_rows(warehouse.read(STAGING_EVENTS), "user_id") == [(2,)]


def test_local_time_zone_deduplicates_events_in_dst_overlap(spark, warehouse):
    events = [make_play(ts=NOON_MS - 7 * HOUR_MS), make_play(ts=NOON_MS - 6 * HOUR_MS)]
    options = bulk.BulkOptions(zone="America/New_York")
    bulk.load_records(warehouse, *create_delivery_dfs(spark, [], events), options)
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "start_time") == [
        (millis_to_datetime(NOON_MS - 11 * HOUR_MS),)
    ]


def test_raise_on_violation_fails_load_before_any_write(spark, warehouse):
    input_dfs = create_delivery_dfs(
        spark, [make_song()], [make_play(), make_play(ts=None), make_play(gender="FM")]
    )
    with pytest.raises(
        staging.DeliveryError, match="1 missing_ts in logs, 1 too_long_gender"
    ):
        bulk.load_records(warehouse, *input_dfs, bulk.BulkOptions(on_violation="raise"))
    assert all(
        warehouse.is_unwritten(table) for table in (*WAREHOUSE_TABLES, QUARANTINE)
    )


def test_bulk_load_recovers_from_crash_at_every_commit(
    spark, awkward, warehouse, crash_at, tmp_path
):
    input_dfs = read_tables(spark, awkward, "song_records", "log_records")
    baseline = Warehouse(spark, str(tmp_path / "unbroken"))
    bulk.load_records(baseline, *input_dfs)

    star.reset(warehouse)
    for table in (STAGING_EVENTS, *STAR_TABLES):
        crash_at(warehouse, table.name)
    with pytest.raises(Crash):
        bulk.stage(warehouse, *input_dfs)
    with pytest.raises(RuntimeError, match="one whole delivery"):
        bulk.load_star_schema(warehouse)
    bulk.stage(warehouse, *input_dfs)
    for table in STAR_TABLES:
        with pytest.raises(Crash, match=table.name):
            bulk.load_star_schema(Warehouse(spark, warehouse.location))
    bulk.load_star_schema(warehouse)
    assert snapshot_tables(warehouse, OUTPUT_TABLES) == snapshot_tables(
        baseline, OUTPUT_TABLES
    )


def test_batched_plays_load_matches_single_commit_after_crash(
    spark, awkward, warehouse, crash_at, tmp_path
):
    input_dfs = read_tables(spark, awkward, "song_records", "log_records")
    baseline = Warehouse(spark, str(tmp_path / "unbroken"))
    plays.load_records(baseline, *input_dfs)

    star.reset(warehouse)
    crash_at(warehouse, SONGPLAYS.name, skip=1)
    with pytest.raises(Crash):
        plays.load_records(
            warehouse, *input_dfs, plays.PlaysOptions(files_per_commit=2)
        )
    assert warehouse.read(plays.LOADED_FILES).filter("source = 'logs'").count() == 2
    assert plays.load_records(warehouse, *input_dfs)["logs"] == (5, 5)
    assert snapshot_tables(warehouse, OUTPUT_TABLES) == snapshot_tables(
        baseline, OUTPUT_TABLES
    )


def test_late_arriving_files_do_not_reprocess_loaded_file(spark, warehouse):
    songs_df = create_df(spark, SONG_RECORDS, [])
    initial_records = add_file_positions([make_play(level="free")], "b.json")
    late_records = add_file_positions(
        [make_play(level="paid")], "a.json"
    ) + add_file_positions([view()], "c.json")
    for records in (initial_records, initial_records + late_records):
        progress = plays.load_records(
            warehouse, songs_df, create_df(spark, LOG_RECORDS, records)
        )
    assert progress["logs"] == (3, 3)
    assert collect_sorted_rows(warehouse.read(STAGING_EVENTS), "file_path") == [
        ("a.json",)
    ]
    assert collect_sorted_rows(warehouse.read(USERS), "level") == [("free",)]

    other_delivery = add_file_positions(
        [make_play(level="paid")], "another delivery/a.json"
    )
    plays.load_records(
        warehouse, songs_df, create_df(spark, LOG_RECORDS, other_delivery)
    )
    assert collect_sorted_rows(warehouse.read(USERS), "level") == [("paid",)]


def test_loads_all_plays_from_appended_rewritten_and_hidden_files(
    warehouse, configure, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def make_plays(user_ids: str, **overrides) -> list[dict]:
        return [make_play(user_id=user_id, **overrides) for user_id in user_ids]

    songs_dir = write_json_tree(tmp_path / "songs", {})
    initial_files = {
        "grown.json": [*make_plays("1"), "{"],
        "rewritten.json": [*make_plays("23"), "["],
        "same.json": ["?"],
    }
    updated_files = {
        "grown.json": [*make_plays("1"), "{", *make_plays("4")],
        "_x.json": make_plays("5"),
        "_late/y.json": make_plays("6"),
    }
    updated_files["rewritten.json"] = [*make_plays("73", session_id=2), "]"]
    for files in (initial_files, updated_files, {}):
        progress = plays.load_folders(
            warehouse, songs_dir, write_json_tree(tmp_path / "logs", files)
        )
    assert progress["logs"] == (5, 5)
    facts = collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id", "session_id")
    assert facts == [*((user_id, 1) for user_id in range(1, 7)), (7, 2)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "record") == list(
        zip("?[]{")
    )


@pytest.mark.parametrize(("threshold", "shuffles"), [("10MB", 1), ("-1", 2)])
def test_facts_need_second_shuffle_only_without_broadcast_lookup(
    spark, usual, configure, threshold, shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    warehouse = open_job_warehouse(spark, usual, None, *STAR_TABLES)
    events_df = staging.to_staging_events(*read_tables(spark, usual, "log_records"))
    inserts = star.build_songplay_inserts(
        warehouse, events_df, star.stored_lookup(warehouse)
    )
    assert (
        inserts.arranged
        and count_shuffles_with_column(inserts.rows, "user_agent") == shuffles
    )


def test_lookup_is_rebuilt_only_when_catalog_changes(spark, usual):
    warehouse = open_job_warehouse(spark, usual, None, SONGS, ARTISTS)
    initial_files = star.stored_lookup(warehouse).inputFiles()
    assert star.stored_lookup(warehouse).inputFiles() == initial_files
    warehouse.append(SONGS, create_df(spark, SONGS.schema, [make_song()]))
    assert star.stored_lookup(warehouse).inputFiles() != initial_files


@pytest.mark.parametrize(
    ("options", "wrong"),
    [
        (bulk.BulkOptions, {"match_in": "staging"}),
        (bulk.BulkOptions, {"on_violation": "ignore"}),
        (plays.PlaysOptions, {"files_per_commit": 0}),
    ],
)
def test_rejects_invalid_options(options, wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        options(**wrong)
