"""Tests that loads avoid redundant scans. All records are synthetic."""

from datetime import datetime

import pytest

from playmart.operators.arranged import get_new_records_by_date
from playmart.plans import plays
from playmart.plans.jobs import plays_load_resume
from playmart.schemas import LOG_RECORDS, SONG_RECORDS, SONGS, STAGING_EVENTS
from tests.helpers import (
    NOON_MS,
    create_df,
    add_file_positions,
    make_play,
    collect_sorted_rows,
    make_song,
    write_dataset,
    write_json_tree,
)
from tests.task_metrics import run_with_stage_metrics


def run_with_rows_read(spark, action) -> tuple:
    result, stages = run_with_stage_metrics(spark, action)
    return result, sum(stage.read_rows for stage in stages)


@pytest.mark.parametrize(
    "day", ["2020-11-01", "0001-01-01", "1582-10-10", "9999-12-31"]
)
def test_incoming_rows_and_existing_keys_are_scanned_only_to_sample_and_shuffle(
    spark, day
):
    # Users 1 and 2 are hot keys, and user 2 is already stored. All other rows have a null key.
    incoming_df = spark.range(120_000).selectExpr(
        f"if(id % 4 = 3, NULL, TIMESTAMP_NTZ'{day} 01:30:00') AS at",
        "nullif(id % 4, 0) AS user_id",
        "'a.json' AS file_path",
        "id AS line_no",
    )
    existing_df = incoming_df.filter("user_id = 2")
    new_rows, rows_read = run_with_rows_read(
        spark,
        lambda: collect_sorted_rows(
            get_new_records_by_date(incoming_df, existing_df, ["at", "user_id"]),
            *incoming_df.columns,
        ),
    )
    assert new_rows == [(datetime.fromisoformat(f"{day} 01:30"), 1, "a.json", 1)]
    assert rows_read == 2 * (120_000 + 120_000)


@pytest.mark.parametrize(
    ("stop_before", "at_stop"), [("a", (0, 0)), ("b", (1, 0)), ("c", (2, 1))]
)
def test_resumed_load_computes_both_counts_in_one_fact_scan(
    spark, tmp_path, stop_before, at_stop
):
    early_records = add_file_positions(
        [make_play(), make_play(), make_play(user_id=None), make_play(user_id="")],
        "a.json",
    )
    late_records = add_file_positions(
        [
            make_play(),
            make_play(ts=NOON_MS + 1),
            make_play(user_id="0"),
            make_play(ts=None),
        ],
        "b.json",
    )
    data_dir = write_dataset(
        tmp_path,
        song_records=add_file_positions([make_song()]),
        log_records=early_records + late_records,
    )
    users = plays_load_resume(spark, data_dir, stop_before=stop_before)
    users, rows_read = run_with_rows_read(spark, users.toArrow)
    counts = collect_sorted_rows(users, "user_id", "plays_at_stop", "plays")
    assert counts == [(0, at_stop[1], 1), (1, at_stop[0], 2)]
    assert rows_read == len(counts) + sum(play_count for *_, play_count in counts)


def test_song_lines_are_numbered_once_for_hashing_and_staging(
    spark, warehouse, tmp_path
):
    lines = ["", make_song(), *[make_song(song_id="S2")] * 98]
    folders = write_json_tree(tmp_path / "songs", {"a.json": lines}), write_json_tree(
        tmp_path / "logs", {}
    )
    _, rows_read = run_with_rows_read(
        spark, lambda: plays.load_folders(warehouse, *folders)
    )
    assert collect_sorted_rows(warehouse.read(SONGS), "song_id") == [("S1",)]
    # Three passes: copy the lines, measure each block and assign line numbers.
    assert rows_read // len(lines) == 3


def test_file_hashing_and_loaded_file_check_share_one_shuffle(
    spark, warehouse, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    songs = [make_song(file_path=f"{i}.json", line_no=1) for i in range(100)]
    input_dfs = create_df(spark, SONG_RECORDS, songs), create_df(spark, LOG_RECORDS, [])
    plays.load_records(warehouse, *input_dfs)
    progress, stages = run_with_stage_metrics(
        spark, lambda: plays.load_records(warehouse, *input_dfs)
    )
    assert progress == {"songs": (100, 100), "logs": (0, 0)}
    assert sum(stage.shuffled_rows for stage in stages) // len(songs) == 2


def test_file_is_skipped_only_when_source_and_rows_match(spark, warehouse):
    songs_df = create_df(
        spark, SONG_RECORDS, add_file_positions([make_song(), make_song()], "same.json")
    )
    unchanged, removed, duplicated = (
        add_file_positions([make_play()], f"{name}.json")
        for name in ("same", "gone", "twice")
    )
    edge_cases = [
        make_play(file_path="unnumbered.json"),
        make_play(line_no=1),
        *add_file_positions([{}], "nulls.json"),
    ]
    for records in (
        unchanged + removed + duplicated + edge_cases,
        unchanged + 2 * duplicated + edge_cases,
    ):
        progress = plays.load_records(
            warehouse, songs_df, create_df(spark, LOG_RECORDS, records)
        )
    assert progress == {"songs": (1, 1), "logs": (5, 5)}
    staged_paths = collect_sorted_rows(warehouse.read(STAGING_EVENTS), "file_path")
    assert staged_paths == [("twice.json",), ("twice.json",), ("unnumbered.json",)]
