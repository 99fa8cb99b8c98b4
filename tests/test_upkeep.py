"""Tests that user erasure, song merging and exports are safe to rerun. All records are synthetic."""

from datetime import date

import duckdb
import pyarrow as pa
import pytest

from playmart.plans import bulk, erasure, export, song_merging
from playmart.schemas import (
    LINES,
    QUARANTINE,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAR_TABLES,
    TIME,
    USERS,
)
from playmart.sources.dataset import open_job_warehouse
from playmart.storage.tables import Change
from tests.helpers import (
    DAY_MS,
    NOON_MS,
    Crash,
    assert_same_rows,
    millis_to_datetime,
    create_df,
    add_file_positions,
    to_json_line,
    make_play,
    collect_sorted_rows,
    make_song,
)


def create_lines_df(spark, *records):
    return create_df(
        spark,
        LINES,
        add_file_positions({"line": to_json_line(record)} for record in records),
    )


def test_interrupted_erasure_resumes_without_resubmitting_user_ids(
    spark, warehouse, crash_at
):
    target_user_records = [
        make_play(),
        make_play(ts=NOON_MS + 1),
        make_play(gender="FM"),
        make_play(ts=None),
        '{"userId": 1, "ts',
    ]
    other_user_records = [
        row | {"user_id": "12"}
        for row in (make_play(), make_play(ts=NOON_MS + DAY_MS), make_play(gender="FM"))
    ]
    bulk.load_delimited(
        warehouse, create_lines_df(spark, "soon|01|free", "soon|12|free")
    )
    bulk.load_lines(
        warehouse,
        create_lines_df(spark),
        create_lines_df(spark, *target_user_records, *other_user_records),
    )
    warehouse.publish(
        "scores", spark.sql("SELECT * FROM VALUES ('1'), ('12') AS t(user_id)")
    )
    affected_df, unaffected_df = (
        warehouse.read(SONGPLAYS, [date(2020, 11, day)]) for day in (1, 2)
    )

    crash_at(warehouse, TIME.name)
    with pytest.raises(Crash):
        erasure.erase(warehouse, spark.range(1, 2).toDF("user_id"))
    assert (warehouse.read(SONGPLAYS).count(), warehouse.read(USERS).count()) == (2, 2)
    superseded_folders = erasure.erase(warehouse, spark.range(0).toDF("user_id"))

    for table in (SONGPLAYS, USERS, STAGING_EVENTS, warehouse.tables()["scores"]):
        assert {
            int(user_id)
            for (user_id,) in collect_sorted_rows(warehouse.read(table), "user_id")
        } == {12}
    assert collect_sorted_rows(warehouse.read(TIME), "start_time") == [
        (millis_to_datetime(NOON_MS),),
        (millis_to_datetime(NOON_MS + DAY_MS),),
    ]
    quarantined = collect_sorted_rows(warehouse.read(QUARANTINE), "source", "line_no")
    assert quarantined == [("delimited", 2), ("logs", 8)]
    for df, is_superseded in ((affected_df, True), (unaffected_df, False)):
        assert (
            any(folder in df.inputFiles()[0] for folder in superseded_folders)
            == is_superseded
        )


def test_song_merge_remaps_plays_before_deleting_duplicates(spark, warehouse, crash_at):
    def add_songs(*song_ids: str) -> None:
        warehouse.append(
            SONGS,
            create_df(
                spark,
                SONGS.schema,
                [make_song(song_id=song_id) for song_id in song_ids],
            ),
        )

    add_songs("S2", "S3")
    facts = [
        {"start_time": millis_to_datetime(NOON_MS), "song_id": "S3"},
        {"start_time": millis_to_datetime(NOON_MS + DAY_MS)},
    ]
    warehouse.append(SONGPLAYS, create_df(spark, SONGPLAYS.schema, facts))
    [unaffected_file] = warehouse.read(SONGPLAYS, [date(2020, 11, 2)]).inputFiles()
    crash_at(warehouse, SONGS.name)
    with pytest.raises(Crash):
        song_merging.merge_songs(warehouse)
    assert collect_sorted_rows(warehouse.read(SONGPLAYS), "song_id") == [
        (None,),
        ("S2",),
    ]
    assert collect_sorted_rows(song_merging.merge_songs(warehouse)) == [("S3", "S2")]
    assert song_merging.merge_songs(warehouse).isEmpty()

    add_songs("S1")
    song_merging.merge_songs(warehouse)
    assert collect_sorted_rows(warehouse.read(song_merging.MERGED_SONGS)) == [
        ("S2", "S1"),
        ("S3", "S1"),
    ]
    assert collect_sorted_rows(warehouse.read(SONGS), "song_id") == [("S1",)]
    assert unaffected_file in warehouse.read(SONGPLAYS).inputFiles()


def test_export_read_by_duckdb_matches_current_table_rows(spark, awkward, tmp_path):
    warehouse = open_job_warehouse(spark, awkward, None, *STAR_TABLES)
    assert export.export_star(warehouse, str(tmp_path)) == []
    warehouse.apply(
        Change(SONGPLAYS, warehouse.read(SONGPLAYS).filter("user_id = 7"), "all"),
        Change(TIME, warehouse.read(TIME).limit(0), "all"),
        Change(
            USERS,
            create_df(spark, USERS.schema, [{"user_id": 7, "level": "new"}]),
            "keys",
        ),
    )
    versions = [warehouse.version(table) for table in STAR_TABLES]
    assert len(export.export_star(warehouse, str(tmp_path))) == len(STAR_TABLES)
    assert [warehouse.version(table) for table in STAR_TABLES] == versions
    for table in STAR_TABLES:
        exported = pa.table(duckdb.read_parquet(f"{tmp_path}/{table.name}/*.parquet"))
        assert exported.column_names == table.columns
        assert_same_rows(exported, warehouse.read(table))
