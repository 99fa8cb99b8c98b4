"""Tests that streaming output is unaffected by micro-batch boundaries, late events and crashes."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from playmart.analytics import reports
from playmart.schemas import (
    ARTISTS,
    LOG_RECORDS,
    QUARANTINE,
    SONGPLAYS,
    SONGS,
    TIME,
    USERS,
)
from playmart.session import run_concurrently
from playmart.sources.dataset import read_table, open_job_warehouse
from playmart.storage import tables
from playmart.storage.files import Folder
from playmart.storage.warehouse import Warehouse
from playmart.streaming import live, loads, raw_files, runner
from tests.helpers import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    NOON_MS,
    millis_to_datetime,
    snapshot_tables,
    create_df,
    add_file_positions,
    to_json_line,
    make_play,
    collect_sorted_rows,
    make_song,
    write_dataset,
    write_json_tree,
)


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that writes batches to the landing directory, running a stream after each."""
    batch_ids = count()

    def process_batches(stream: runner.Stream, *batches: list[dict]) -> None:
        landing_dir = str(tmp_path / "landing")
        for records, batch_id in zip(batches, batch_ids):
            batch_df = create_df(
                spark, LOG_RECORDS, add_file_positions(records, f"{batch_id}.json")
            )
            batch_df.write.parquet(f"{landing_dir}/{batch_id}")
            runner.start(stream, warehouse, landing_dir).awaitTermination()

    return process_batches


@pytest.mark.parametrize(
    ("stream", "source", "last_table"),
    [
        (loads.INGEST_LINES, "log_lines", "events"),
        (loads.LOAD_CATALOG, "song_records", "songs"),
        (loads.LOAD_SONGPLAYS, "log_records", "songplays"),
        (loads.LOAD_STAR, "log_records", "songplays"),
        (loads.UPSERT_USERS, "log_records", "users"),
        (live.HOURLY_ACTIVITY_STREAM, "log_records", "hourly_activity_seen"),
        (live.TOP_SONGS_STREAM, "log_records", "daily_top_songs_seen"),
        (live.VISITS_STREAM, "log_records", "visits_seen"),
        (live.LEVEL_ALERTS_STREAM, "log_records", "level_alerts_seen"),
    ],
    ids=lambda value: getattr(value, "name", value),
)
def test_multi_batch_output_matches_single_batch_after_crash_recovery(
    spark, awkward, crash_at, stream, source, last_table
):
    source_df = read_table(spark, awkward, source)
    baseline_warehouse, crashed_warehouse = (
        open_job_warehouse(spark, awkward, None, SONGS, ARTISTS) for _ in range(2)
    )
    crash_at(crashed_warehouse, last_table, skip=1)
    runs = [(baseline_warehouse, source_df, 1), (crashed_warehouse, source_df, 3)]
    with pytest.raises(StreamingQueryException, match="Crash"):
        run_concurrently(spark, lambda run: runner.replay(stream, *run), runs)
    runner.replay(stream, crashed_warehouse, source_df, waves=3)

    output_tables = [
        table
        for name, table in baseline_warehouse.tables().items()
        if not name.endswith("_seen")
    ]
    assert snapshot_tables(crashed_warehouse, output_tables) == snapshot_tables(
        baseline_warehouse, output_tables
    )


def test_replay_into_existing_warehouse_is_idempotent(spark, warehouse, tmp_path):
    first_dir, second_dir = (
        write_dataset(
            tmp_path / name,
            log_lines=add_file_positions([{"line": to_json_line(make_play())}], name),
        )
        for name in ("a.json", "b.json")
    )
    for data_dir in (first_dir, first_dir, second_dir):
        runner.replay(
            loads.INGEST_LINES, warehouse, read_table(spark, data_dir, "log_lines")
        )
    assert collect_sorted_rows(warehouse.read(loads.EVENTS), "file_path") == [
        ("a.json",),
        ("b.json",),
    ]


def test_raw_files_are_ingested_once_with_line_numbers(warehouse, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "2k")
    # The second file's first line is deliberately malformed.
    first_batch = [make_play(ts=n) for n in range(1, 61)]
    second_batch = ['{"ts"', "{}", make_play(ts=3)]
    for files in (
        {"11/a.json": first_batch, "notes.txt": first_batch},
        {"12/b.json": second_batch},
    ):
        landing_dir = write_json_tree(tmp_path / "logs", files)
        runner.start(loads.INGEST_FILES, warehouse, landing_dir).awaitTermination()
    events = collect_sorted_rows(warehouse.read(loads.EVENTS), "line_no", "ts")
    assert events == sorted((n, n) for n in (*range(1, 61), 3))
    quarantined = collect_sorted_rows(
        warehouse.read(QUARANTINE), "file_path", "line_no", "record"
    )
    assert quarantined == [(f"file:{landing_dir}/12/b.json", 1, '{"ts"')]


def test_star_schema_load_from_raw_files_recovers_from_crash(
    warehouse, crash_at, tmp_path
):
    songs_dir = write_json_tree(tmp_path / "songs", {"A/a.json": [make_song()]})
    runner.start(
        raw_files.with_json_source(loads.LOAD_CATALOG), warehouse, songs_dir
    ).awaitTermination()

    # The first two lines are deliberately invalid.
    lines = [
        '{"ts"',
        make_play(length="long"),
        "{}",
        make_play(level="paid"),
        make_play(),
        make_play(user_id="2"),
    ]
    logs_dir = write_json_tree(
        tmp_path / "logs", {"a.json": lines, "notes.txt": [make_play(user_id="3")]}
    )
    stream = raw_files.with_json_source(loads.LOAD_SONGPLAYS)
    crash_at(warehouse, SONGPLAYS.name)
    with pytest.raises(StreamingQueryException, match="Crash"):
        runner.start(stream, warehouse, logs_dir).awaitTermination()
    runner.start(stream, warehouse, logs_dir).awaitTermination()

    facts = collect_sorted_rows(
        warehouse.read(SONGPLAYS), "user_id", "level", "song_id"
    )
    assert facts == [(1, "paid", "S1"), (2, "free", "S1")]
    quarantine_df = warehouse.read(raw_files.get_quarantine_table(loads.LOAD_SONGPLAYS))
    assert collect_sorted_rows(quarantine_df, "line_no", "reason") == [
        (1, "malformed"),
        (2, "mistyped_length"),
    ]


@pytest.mark.parametrize(
    ("stream", "table"),
    [
        (live.HOURLY_ACTIVITY_STREAM, live.HOURLY_ACTIVITY),
        (live.TOP_SONGS_STREAM, live.DAILY_TOP_SONGS),
        (live.VISITS_STREAM, live.VISITS),
        (live.LEVEL_ALERTS_STREAM, live.LEVEL_ALERTS),
    ],
    ids=lambda value: value.name,
)
def test_raw_files_and_parsed_records_produce_same_summary(
    spark, warehouse, feed, tmp_path, stream, table
):
    records = [
        make_play(),
        make_play(),
        make_play(ts=NOON_MS + HOUR_MS, level="paid"),
        make_play(user_id=""),
        make_play(ts=None),
    ]
    feed(stream, records)
    json_warehouse = Warehouse(spark, str(tmp_path / "from-raw"))
    landing_dir = write_json_tree(tmp_path / "logs", {"a.json": records})
    runner.start(
        raw_files.with_json_source(stream), json_warehouse, landing_dir
    ).awaitTermination()
    assert (
        collect_sorted_rows(json_warehouse.read(table))
        == collect_sorted_rows(warehouse.read(table))
        != []
    )


def test_raw_file_backlog_is_split_into_micro_batches(warehouse, tmp_path):
    files = {"a.json": [make_play(level="paid")], "b.json": [make_play(ts=NOON_MS - 1)]}
    landing_dir = write_json_tree(tmp_path / "logs", files)
    stream = raw_files.with_json_source(loads.UPSERT_USERS)
    query = runner.start(stream, warehouse, landing_dir, files_per_batch=1)
    query.awaitTermination()
    assert len(query.recentProgress) == 2
    assert collect_sorted_rows(warehouse.read(USERS), "user_id", "level") == [
        (1, "paid")
    ]


def test_late_event_merges_two_visits_across_midnight(warehouse, feed):
    midnight_ms = NOON_MS + 12 * HOUR_MS
    start_ms = midnight_ms - 30 * MINUTE_MS
    end_ms = midnight_ms + 30 * MINUTE_MS
    on_time_events = [
        make_play(ts=start_ms),
        make_play(ts=end_ms),
        make_play(ts=end_ms + 30 * MINUTE_MS + 1),
    ]
    feed(
        live.VISITS_STREAM,
        on_time_events,
        [make_play(ts=midnight_ms), make_play(ts=end_ms)],
    )
    assert collect_sorted_rows(
        warehouse.read(live.VISITS), "started", "ended", "instants"
    ) == [
        (millis_to_datetime(start_ms), millis_to_datetime(end_ms), 3),
        (
            millis_to_datetime(end_ms + 30 * MINUTE_MS + 1),
            millis_to_datetime(end_ms + 30 * MINUTE_MS + 1),
            1,
        ),
    ]


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_page_view_redelivered_as_play_counts_as_one_view_and_one_play(
    warehouse, feed, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    on_time_events = [
        make_play(page="Home"),
        make_play(user_id="2"),
        make_play(ts=NOON_MS + 90 * DAY_MS),
    ]
    feed(
        live.HOURLY_ACTIVITY_STREAM,
        on_time_events,
        [make_play(), make_play(), make_play(ts=NOON_MS + 1, page="Help")],
    )
    assert collect_sorted_rows(warehouse.read(live.HOURLY_ACTIVITY)) == [
        (millis_to_datetime(NOON_MS), 3, 2, 2),
        (millis_to_datetime(NOON_MS + 90 * DAY_MS), 1, 1, 1),
    ]


def test_late_event_does_not_overwrite_user_level_or_name(warehouse, feed):
    newer_event = make_play(level="PAID", last_name="First")
    late_event = make_play(ts=NOON_MS - 1, last_name="Second")
    feed(loads.UPSERT_USERS, [newer_event], [late_event])
    assert collect_sorted_rows(
        warehouse.read(USERS), "user_id", "last_name", "level"
    ) == [(1, "First", "paid")]


@pytest.mark.parametrize(
    "stream",
    [loads.LOAD_STAR, loads.UPSERT_USERS, *live.STREAMS],
    ids=lambda stream: stream.name,
)
def test_late_event_write_amplification_is_bounded(warehouse, feed, stream):
    def count_rows_on_disk() -> int:
        files = Path(warehouse.location).glob("*/[a-z]*/**/*.parquet")
        return sum(pq.read_metadata(path).num_rows for path in files)

    days, user_ids = range(25), map(str, range(1, 61))
    feed(
        stream,
        [
            make_play(user_id=user_id, song=user_id, ts=NOON_MS + n * DAY_MS)
            for user_id in user_ids
            for n in days
        ],
    )
    initial_row_count = count_rows_on_disk()
    feed(stream, [make_play(ts=NOON_MS + MINUTE_MS, level="paid")])
    assert count_rows_on_disk() - initial_row_count <= 3 + (
        live.CHART_SIZE if stream is live.TOP_SONGS_STREAM else 0
    )


def test_streamed_plays_appear_in_hourly_report_and_are_compacted(
    warehouse, feed, monkeypatch
):
    monkeypatch.setattr(tables, "_FOLDERS_PER_MERGE", 2)
    feed(
        loads.LOAD_STAR,
        [make_play(), make_play(user_id="2")],
        [make_play(ts=NOON_MS + HOUR_MS, level="paid")],
    )
    hourly_df = reports.count_activity_by(
        warehouse.read(SONGPLAYS), warehouse.read(TIME), "hour"
    )
    assert collect_sorted_rows(hourly_df, "hour", "users") == [(12, 2), (13, 1)]
    assert collect_sorted_rows(warehouse.read(USERS), "level") == [("free",), ("paid",)]
    assert warehouse.scattered_dates(SONGPLAYS) == warehouse.scattered_dates(TIME) == []


@pytest.mark.parametrize("threshold", ["10MB", "-1"])
def test_star_schema_stream_reads_each_batch_once(
    spark, warehouse, configure, tmp_path, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Synthetic plays: some are duplicates, and every play in the last batch is missing a key.
    missing_key_plays = [
        make_play(ts=None),
        make_play(user_id=None),
        make_play(user_id=""),
        make_play(user_id="NaN"),
    ]
    first_batch = [
        make_play(last_name="First"),
        make_play(),
        make_play(user_id="0", song=None),
        *missing_key_plays,
    ]
    second_batch = [
        make_play(last_name="Second", level=None),
        make_play(user_id="02", ts=NOON_MS + 1, song="NaN"),
    ]
    landing_dir = str(tmp_path / "landing")
    for batch_id, records in enumerate([first_batch, second_batch, missing_key_plays]):
        batch_df = create_df(
            spark, LOG_RECORDS, add_file_positions(records, f"{batch_id}.json")
        )
        batch_df.coalesce(1).write.parquet(f"{landing_dir}/{batch_id}")
        query = runner.start(loads.LOAD_STAR, warehouse, landing_dir)
        query.awaitTermination()
        assert query.lastProgress.numInputRows == len(records)

    assert collect_sorted_rows(warehouse.read(TIME), "start_time") == [
        (millis_to_datetime(NOON_MS),),
        (millis_to_datetime(NOON_MS + 1),),
    ]
    users = collect_sorted_rows(warehouse.read(USERS), "user_id", "last_name", "level")
    assert users == [(0, None, "free"), (1, "First", None), (2, None, "free")]
    facts = collect_sorted_rows(warehouse.read(SONGPLAYS), "user_id", "level", "song")
    assert facts == [(0, "free", None), (1, "free", "Title"), (2, "free", None)]


def test_failed_batch_is_unpersisted(spark, warehouse, feed, crash_at):
    def get_persisted_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    initial_rdd_ids = get_persisted_rdd_ids()
    crash_at(warehouse, SONGPLAYS.name)
    with pytest.raises(StreamingQueryException, match="Crash"):
        feed(loads.LOAD_STAR, [make_play()])
    assert get_persisted_rdd_ids() <= initial_rdd_ids


def test_replay_ignores_partially_written_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    records = add_file_positions([{"line": to_json_line(make_play())}])
    lines_df = read_table(
        spark, write_dataset(tmp_path / "data", log_lines=records), "log_lines"
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Folder, "rename")
        runner.replay(loads.INGEST_LINES, warehouse, lines_df)
    runner.replay(loads.INGEST_LINES, warehouse, lines_df)
    assert warehouse.read(loads.EVENTS).count() == 1


def test_stream_warns_about_skipped_hidden_files(warehouse, tmp_path, caplog):
    landing_dir = write_json_tree(
        tmp_path / "logs", {"_late/a.json": [make_play()], "_SUCCESS": []}
    )
    runner.start(loads.INGEST_FILES, warehouse, landing_dir).awaitTermination()
    [warning] = [record for record in caplog.records if record.name == runner.__name__]
    assert "_late/a.json for its hidden name" in warning.getMessage()
