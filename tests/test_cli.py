"""End-to-end CLI tests, from an empty warehouse through to reports."""

import re

import pytest

from playmart.cli import main
from playmart.registry import JOBS
from playmart.schemas import LOG_RECORDS
from tests.helpers import (
    DAY_MS,
    HOUR_MS,
    NOON_MS,
    Crash,
    create_df,
    make_play,
    make_song,
    write_json_tree,
)


@pytest.fixture
def run_command(warehouse, capsys):
    """Provide a function that runs a command on the test warehouse and returns its output rows."""

    def run(*args: str) -> list[str]:
        main([*args, "--warehouse", warehouse.location])
        output_lines = capsys.readouterr().out.replace(" ", "").splitlines()
        return [
            line.strip("|")
            for line in output_lines
            if line and not line.startswith("+")
        ]

    return run


@pytest.fixture
def folders(tmp_path) -> list[str]:
    # The last line is deliberately malformed.
    events = [make_play(), make_play(ts=NOON_MS + HOUR_MS, level="paid"), "{"]
    songs_dir = write_json_tree(tmp_path / "songs", {"A/a.json": [make_song()]})
    return [
        "--songs",
        songs_dir,
        "--logs",
        write_json_tree(tmp_path / "logs", {"2020/a.json": events}),
    ]


def test_reset_load_report_and_query(run_command, folders):
    run_command("reset")
    run_command("bulk-load", *folders)
    report = run_command("report")
    assert {"top_songs|1|Title|Band|2", "activity_by_hour|2|13|NULL|1"} <= set(report)
    query = (
        "SELECT title FROM songplays JOIN songs USING (song_id) WHERE level = :level"
    )
    assert run_command("sql", query, "--bind", "level=paid") == ["title", "Title"]
    assert run_command("quarantine")[1].startswith("logs|malformed|1|1|")
    audit = run_command("check")
    assert len(audit) > 10 and all(row.endswith("|0") for row in audit[1:])
    run_command("compact")
    assert ["/songplays/batch=" in path for path in run_command("unused")] == [True]


def test_reports_and_maintenance_are_scoped_by_date(run_command, tmp_path):
    songs_dir = write_json_tree(tmp_path / "songs", {})
    for name, timestamps in {
        "first": [NOON_MS, NOON_MS + DAY_MS],
        "second": [NOON_MS + DAY_MS + 1],
    }.items():
        logs_dir = write_json_tree(
            tmp_path / name, {"a.json": [make_play(ts=ts) for ts in timestamps]}
        )
        run_command("bulk-load", "--songs", songs_dir, "--logs", logs_dir)
    assert "top_songs|1|Title|Band|2" in run_command(
        "report", "--dates", "2020-11-02..2020-11-09"
    )
    run_command("merge-files", "songplays")
    # The first load's fact partition for the first date is not rewritten.
    unused_paths = [
        re.sub(r".*/database-0001/|/batch=\w+", "", path)
        for path in run_command("unused")
    ]
    replaced_paths = [
        "songplays",
        "songplays/event_date=2020-11-02",
        "staging_events",
        "staging_songs",
    ]
    assert sorted(unused_paths) == replaced_paths
    assert run_command("compact", "--dates", "2020-11-01")[1:] == ["2020-11-01|1|0|0|1"]
    assert "top_songs|1|Title|Band|3" in run_command("report")


def test_compare_reflects_reloaded_rows(run_command, tmp_path):
    logs_dir = write_json_tree(
        tmp_path / "logs",
        {"a.json": [make_play(), make_play(user_id="2", gender="FM")]},
    )
    run_command(
        "bulk-load",
        "--songs",
        write_json_tree(tmp_path / "songs", {}),
        "--logs",
        logs_dir,
    )
    assert run_command("reload")[1:] == []
    assert "users|level|2|0|0|0" in run_command("compare", str(tmp_path / "nothing"))


def test_merge_songs_erase_users_and_export_star_schema(
    spark, run_command, folders, tmp_path
):
    write_json_tree(tmp_path / "songs", {"_late/b.json": [make_song(song_id="S0")]})
    run_command("bulk-load", *folders)
    assert run_command("merge-songs")[1:] == ["S1|S0"]
    assert run_command(
        "erase", write_json_tree(tmp_path / "requests", {"users.txt": ["1"]})
    )
    run_command("export-star", str(tmp_path / "star"))
    counts = [
        spark.read.parquet(f"{tmp_path}/star/{name}").count()
        for name in ("songs", "time")
    ]
    assert counts == [1, 0]


def test_strict_load_exits_with_violation_reasons(run_command, folders):
    with pytest.raises(SystemExit, match="1 malformed in logs"):
        run_command("plays-load", *folders, "--on-violation", "raise")


def test_check_fails_on_invalid_warehouse(run_command, awkward):
    run_command("run", "publish_wide_songplays", "--data", awkward)
    with pytest.raises(SystemExit, match="breaks"):
        run_command("check")


def test_delimited_files_are_staged_and_exported(run_command, tmp_path):
    input_dir = write_json_tree(tmp_path / "export", {"a.psv": ["7|paid", "x|free"]})
    run_command("stage-delimited", input_dir, "--columns", "user_id", "level")
    assert run_command("sql", "SELECT user_id, level FROM staging_events")[1:] == [
        "7|paid"
    ]
    run_command("export", "staging_events", str(tmp_path / "out"))
    [output_file] = (tmp_path / "out").glob("*.txt")
    assert "|7|paid|" in output_file.read_text()


def test_escaped_delimited_events_load_into_star_schema(run_command, folders, tmp_path):
    run_command("bulk-load", *folders)
    lines = [
        r"2020-11-17 08:05:09|7|Title|Band|200.5|A\174B\134n",
        r"\N|8|Title|Band|200.5|NaN",
    ]
    load_args = [
        "delimited-load",
        write_json_tree(tmp_path / "export", {"a.psv": lines}),
        "--escaped",
    ]
    load_args += [
        "--columns",
        "start_time",
        "user_id",
        "song",
        "artist",
        "length",
        "location",
    ]
    with pytest.raises(SystemExit, match="1 missing_ts in delimited"):
        run_command(*load_args, "--on-violation", "raise")
    run_command(*load_args)
    query = "SELECT song_id, location FROM songplays JOIN users USING (user_id)"
    assert run_command("sql", f"{query} WHERE user_id > 1")[1:] == [r"S1|A|B\n"]


def test_finish_load_reuses_song_matching_mode_of_interrupted_load(
    run_command, folders, warehouse, crash_at, tmp_path
):
    run_command("bulk-load", *folders)
    logs_dir = write_json_tree(tmp_path / "later", {"b.json": [make_play(user_id="2")]})
    second_load_args = [
        "--songs",
        write_json_tree(tmp_path / "none", {}),
        "--logs",
        logs_dir,
    ]
    crash_at(warehouse, "songplays")
    with pytest.raises(Crash):
        run_command("bulk-load", *second_load_args, "--match-in", "dimensions")
    run_command("finish-load")
    assert run_command("sql", "SELECT song_id FROM songplays WHERE user_id = 2")[
        1:
    ] == ["S1"]


def test_stream_processes_landing_directory_backlog(spark, run_command, tmp_path):
    landing_dir = str(tmp_path / "landing")
    create_df(spark, LOG_RECORDS, [make_play(), make_play(user_id="2")]).write.parquet(
        landing_dir
    )
    run_command("stream", "count_hours", "--landing", landing_dir)
    assert run_command("sql", "SELECT users FROM hourly_activity")[1:] == ["2"]


def test_record_stream_reads_raw_json_files(run_command, tmp_path):
    files = {"a.json": [make_play()], "b.json": [make_play(), make_play(user_id="2")]}
    landing_args = ["--landing", write_json_tree(tmp_path / "logs", files), "--json"]
    run_command("stream", "rank_songs", *landing_args, "--files-per-batch", "1")
    assert run_command("sql", "SELECT song, plays FROM daily_top_songs")[1:] == [
        "Title|2"
    ]
    with pytest.raises(SystemExit, match="reads lines, not records"):
        run_command("stream", "ingest_lines", *landing_args)


def test_jobs_command_lists_every_job_with_description(capsys):
    main(["jobs"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(JOBS) and all(
        text.endswith(".") for text in descriptions.values()
    )
