"""Edge cases for each job, using small synthetic datasets with hand-computed expected results.

Auto-broadcast joins are disabled so the jobs use the same query plans as they would on a cluster.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from playmart.registry import JOBS
from tests.helpers import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    NOON_MS,
    millis_to_datetime,
    add_file_positions,
    to_json_line,
    make_play,
    collect_sorted_rows,
    make_song,
    view,
    write_dataset,
)

WEEK_MS = 7 * DAY_MS
SUNDAY = date(2020, 11, 1)
MONDAY = date(2020, 11, 2)
DECEMBER_START_MS = NOON_MS + 29 * DAY_MS + 12 * HOUR_MS


class JobCase(NamedTuple):
    job: str
    columns: list[str]
    expected: list[tuple]
    tables: dict[str, list[dict]]


def make_case(
    job: str, columns: str, expected: list[tuple], **tables: list[dict]
) -> JobCase:
    """Build a test case, using each table's row order as its arrival order."""
    return JobCase(
        job,
        columns.split(),
        expected,
        {name: add_file_positions(rows) for name, rows in tables.items()},
    )


def make_songplay(offset_ms: int = 0, **overrides) -> dict:
    return (
        make_play(user_id=1, start_time=millis_to_datetime(NOON_MS + offset_ms))
        | overrides
    )


def make_time_row(offset_ms: int = 0, **overrides) -> dict:
    defaults = {
        "hour": 12,
        "day": 1,
        "week": 44,
        "month": 11,
        "year": 2020,
        "weekday": 0,
    }
    return (
        {"start_time": millis_to_datetime(NOON_MS + offset_ms)} | defaults | overrides
    )


def make_raw_lines(*records: dict | str) -> list[dict]:
    return [{"line": to_json_line(record)} for record in records]


ARTIST_ROW = {"artist_id": "A1", "name": "Band"}

SESSION_CASES = {
    "a resent event counts once and the highest item ends a session": make_case(
        "session_summary",
        "user_id event_count plays music_seconds last_page",
        [(1, 3, 2, 200.5, "Help"), (2, 1, 0, 0.0, None)],
        log_records=[
            make_play(),
            make_play(length=9.0),
            view("Help", ts=NOON_MS + 1, item_in_session=0),
            make_play(ts=NOON_MS + 1, length=math.nan),
            view(None, user_id="2"),
        ],
    ),
    "logged-out views move too and the last page leads nowhere": make_case(
        "page_transitions",
        "from_page to_page moves share",
        [("Home", None, 1, 0.5), ("Home", "Home", 1, 0.5), ("Login", "Home", 1, 1.0)],
        log_records=[
            view(ts=NOON_MS + DAY_MS),
            view(item_in_session=0),
            view("Login", user_id=""),
        ]
        * 2,
    ),
    "sessions that only touch overlap": make_case(
        "concurrent_sessions",
        "user_id sessions peak_open peak_time",
        [(1, 2, 2, millis_to_datetime(NOON_MS + HOUR_MS))],
        log_records=[
            make_play(user_id=user, session_id=session, ts=NOON_MS + offset_ms)
            for user, gap_ms in (("1", 0), ("2", 1))
            for session, offset_ms in ((1, 0), (1, HOUR_MS), (2, HOUR_MS + gap_ms))
        ],
    ),
    "exactly half is no skip and the last play is not judged": make_case(
        "song_skip_rates",
        "judged skips mean_heard",
        [(4, 1, 0.6875)],
        log_records=[
            make_play(ts=NOON_MS + n * 1000, length=100.0)
            for n in (0, 50, 75, 175, 9000)
        ],
    ),
    "a pause of exactly half an hour continues a visit": make_case(
        "visits_by_inactivity",
        "visit_no ended instants app_sessions",
        [
            (1, millis_to_datetime(NOON_MS + 30 * MINUTE_MS), 2, 2),
            (2, millis_to_datetime(NOON_MS + HOUR_MS + 1), 1, 0),
        ],
        fact_songplays=[
            make_songplay(offset_ms, session_id=session)
            for offset_ms, session in (
                (0, 1),
                (0, 1),
                (30 * MINUTE_MS, 2),
                (HOUR_MS + 1, None),
            )
        ],
    ),
}

AUDIENCE_CASES = {
    "a trailing week has seven days": make_case(
        "rolling_active_users",
        "activity_date daily_users users_7d users_28d",
        [
            (date(2020, 11, day), 1, *counts)
            for day, *counts in ((1, 1, 1), (7, 2, 2), (8, 2, 3), (29, 1, 2))
        ],
        log_records=[
            make_play(user_id=u, ts=NOON_MS + n * DAY_MS)
            for u, n in zip("1233", (0, 6, 7, 28))
        ],
    ),
    "a cohort's week begins on Monday and its silent weeks are absent": make_case(
        "weekly_cohort_retention",
        "cohort_week weeks_since active_users retention",
        [
            (date(2020, 10, 26), 0, 2, 1.0),
            (date(2020, 10, 26), 2, 1, 0.5),
            (MONDAY, 0, 1, 1.0),
        ],
        fact_songplays=[
            make_songplay(),
            make_songplay(user_id=2),
            make_songplay(user_id=0),
        ],
        log_records=[
            make_play(user_id="01", ts=NOON_MS + 2 * WEEK_MS),
            make_play(user_id="3", ts=NOON_MS + DAY_MS),
        ],
    ),
    "ties in a profile go to the lowest artist and hour": make_case(
        "user_listening_profile",
        "plays artists top_artist peak_hour active_days longest_streak",
        [(4, 2, "B", 11, 3, 2)],
        log_records=[
            make_play(artist=artist, ts=NOON_MS + offset_ms)
            for artist, offset_ms in zip(
                ["a", "z", "B", "", "NaN"],
                [0, 0, DAY_MS, DAY_MS - HOUR_MS, 71 * HOUR_MS],
            )
        ],
    ),
    "a late event splits a level's period and the last of one instant counts": make_case(
        "user_level_history",
        "version level valid_from valid_to is_current",
        [
            (
                1,
                "free",
                millis_to_datetime(NOON_MS),
                millis_to_datetime(NOON_MS + 2),
                False,
            ),
            (
                2,
                "paid",
                millis_to_datetime(NOON_MS + 2),
                millis_to_datetime(NOON_MS + DAY_MS),
                False,
            ),
            (3, "free", millis_to_datetime(NOON_MS + DAY_MS), None, True),
        ],
        log_records=[
            make_play(ts=NOON_MS + offset_ms, level=level)
            for offset_ms, level in (
                (0, "paid"),
                (0, "Free"),
                (1, "x"),
                (DAY_MS, "free"),
                (2, "PAID"),
            )
        ],
    ),
    "a level carries through silent days and a first day is no upgrade": make_case(
        "paying_users_by_day",
        "activity_date paid_users free_users upgrades downgrades",
        [(SUNDAY, 1, 1, 0, 0), (date(2020, 11, 8), 2, 0, 1, 0)],
        log_records=[
            make_play(),
            make_play(ts=NOON_MS + 1, level="paid"),
            make_play(user_id="2"),
            make_play(user_id="2", ts=NOON_MS + WEEK_MS, level="paid"),
        ],
    ),
    "each step of the funnel comes strictly after the one before": make_case(
        "upgrade_funnel",
        "step users conversion",
        [(1, 2, None), (2, 1, 0.5), (3, 0, 0.0), (4, 0, None)],
        log_records=[
            *(
                record | {"user_id": user}
                for user in "12"
                for record in (make_play(), view("Upgrade"))
            ),
            view("Upgrade", ts=NOON_MS + 1),
            view("Submit Upgrade", ts=NOON_MS + 1),
            make_play(ts=NOON_MS + 2, level="paid"),
        ],
    ),
    "an agent's parts are trimmed and may each be missing": make_case(
        "client_error_rates",
        "app version platform requests users errors",
        [
            (None, None, None, 2, 0, 0),
            (None, None, "TV", 1, 1, 0),
            ("App", "07", "OS 1", 2, 1, 1),
        ],
        log_records=[
            make_play(user_agent='" App /07.1 ( OS 1; x) B/2"', status=400),
            make_play(user_agent="App/07(OS 1)", status=399, user_id="01"),
            make_play(user_agent="Box (TV"),
            make_play(user_agent="NaN", user_id="0"),
            make_play(user_agent="/ 1 ()", user_id=""),
        ],
    ),
}

REPORT_CASES = {
    "a previous position may lie beyond the chart": make_case(
        "weekly_song_chart",
        "previous_position position song",
        [*((None, n + 1, f"{n:02}") for n in range(15)), (18, 1, "17")],
        fact_songplays=[
            *(make_songplay(song=f"{n:02}") for n in [*range(20), 19]),
            make_songplay(DAY_MS, song="17"),
        ],
    ),
    "a place's artists go by listeners, then plays, then id": make_case(
        "top_artists_by_location",
        "position artist_id listeners plays",
        [(1, "D", 2, 2), (2, "C", 1, 3), (3, "A", 1, 1)],
        fact_songplays=[
            make_songplay(location="Town", artist_id=artist_id, user_id=int(user))
            for artist_id, user in zip("ABCCCDDXXX", "1111101123")
        ],
        dim_artists=[{"artist_id": artist_id} for artist_id in "ABCD"],
    ),
    "the cube tells a real null from a subtotal": make_case(
        "activity_cube",
        "rolled_up level gender hour facts plays users",
        [
            (n, None if n & 8 else "free", None, None if n & 1 else 12, 2, 1, 1)
            for n in range(16)
        ],
        fact_songplays=[make_songplay(), make_songplay(user_id=None, song=None)],
        dim_time=[make_time_row()],
    ),
    "songs of year 0 have no decade": make_case(
        "catalog_usage",
        "decade songs played_songs plays top_song_share",
        [(None, 2, 0, 0, None), (1990, 3, 2, 4, 0.75)],
        dim_songs=[
            make_song(song_id=i, year=y)
            for i, y in zip("abcde", (1990, 1995, 1999, 0, None))
        ],
        fact_songplays=[make_songplay(song_id=song_id) for song_id in "aaabx"],
    ),
    "a preview shows the first five plays as they are": make_case(
        "preview_plays",
        "line_no start_time user_id",
        [
            (2, None, "NaN"),
            *((n, millis_to_datetime(NOON_MS), "1") for n in range(3, 7)),
        ],
        log_records=[view(), make_play(ts=None, user_id="NaN"), *[make_play()] * 9],
    ),
    "the wide table neither loses nor doubles a fact": make_case(
        "publish_wide_songplays",
        "user_id level gender title artist_name hour",
        [
            (None, "free", None, None, None, None),
            *[(1, "free", "F", "Title", "Band", 5)] * 2,
        ],
        fact_songplays=[
            *[make_songplay(song_id="S1", artist_id="A1")] * 2,
            make_songplay(1, user_id=None),
        ],
        dim_users=[{"user_id": 1, "gender": "F", "level": "paid"}],
        dim_songs=[make_song()],
        dim_artists=[ARTIST_ROW],
        dim_time=[make_time_row(hour=5)],
    ),
}

MATCHING_CASES = {
    "a play counts once however many songs match it": make_case(
        "song_match_rate",
        "plays in_delivery in_warehouse in_either",
        [(4, 1, 2, 2)],
        log_records=[
            make_play(),
            make_play(song="Old"),
            make_play(song="title"),
            make_play(length=math.nan),
            view(),
        ],
        song_records=[
            make_song(),
            make_song(song_id="S2"),
            make_song(duration=math.nan),
        ],
        dim_songs=[make_song(), make_song(song_id="S3", title="Old")],
        dim_artists=[ARTIST_ROW],
    ),
    "an unmatched play gets the first reason that fits": make_case(
        "unmatched_play_reasons",
        "reason plays",
        [
            ("incomplete", 1),
            ("length_differs", 2),
            ("other_artist", 3),
            ("spelling", 4),
            ("unknown_title", 5),
        ],
        log_records=[
            make_play(),
            make_play(artist="NaN"),
            *[make_play(length=200.6)] * 2,
            *[make_play(artist="Duo")] * 3,
            *[make_play(artist=" BAND")] * 4,
            *[make_play(song="Unlisted")] * 5,
        ],
        song_records=[make_song(), make_song(song_id="", title="Unlisted")],
    ),
    "a repeated record alone is not ambiguous": make_case(
        "ambiguous_song_keys",
        "title song_ids first_song_id lowest_song_id plays",
        [("Title", 2, "S2", "S1", 1)],
        song_records=[make_song(song_id="S2"), make_song(), make_song(title="Twice")]
        * 2,
        log_records=[make_play(), make_play(song="Twice")],
    ),
    "null and empty text are values of an artist and null loses a tie": make_case(
        "artist_record_conflicts",
        "attribute variants kept_value commonest_value differing_records",
        [("artist_location", 3, None, "Town", 3)],
        song_records=[
            make_song(artist_location=location)
            for location in ("NaN", None, "", "Town", "Town")
        ],
    ),
    "a fuzzy match allows two edits and two seconds": make_case(
        "fuzzy_song_match",
        "song length song_id edits",
        [
            (" TITLE", 202.5, "S1", 0),
            ("Ti", 200.5, None, None),
            ("Tilte", 200.5, "S1", 2),
            ("Title", 198.4, None, None),
        ],
        log_records=[
            make_play(song=" TITLE", length=202.5),
            make_play(song="Ti"),
            make_play(song="Tilte"),
            make_play(length=198.4),
        ],
        song_records=[
            make_song(),
            make_song(song_id="S0", title="Titles", duration=202.5),
        ],
    ),
    "the delivery gives its first id and the dimensions their lowest": make_case(
        "song_lookup_differences",
        "song delivery_song_id dimension_song_id",
        [("Old", None, "S0"), ("Title", "S2", "S1")],
        log_records=[make_play(), make_play(song="Old"), make_play(song="Same")],
        song_records=[
            make_song(song_id="S2"),
            make_song(),
            make_song(song_id="S3", title="Same"),
        ],
        dim_songs=[make_song(song_id="S0", title="Old")],
    ),
}

AUDIT_CASES = {
    "time rows can be missing, idle, from Monday or wrong": make_case(
        "check_time_dimension",
        "time_rows facts_without_time rows_without_facts monday_first_rows wrong_rows",
        [(3, 2, 2, 1, 1)],
        fact_songplays=[make_songplay(), make_songplay(9), make_songplay(9)],
        dim_time=[
            make_time_row(),
            make_time_row(1, weekday=6),
            make_time_row(2, hour=None),
        ],
    ),
    "a level is stale against the latest fact that has one": make_case(
        "stale_user_levels",
        "user_id stored_level latest_level",
        [(1, "free", "paid")],
        fact_songplays=[
            make_songplay(),
            make_songplay(1, level="paid"),
            make_songplay(2, level=None),
            make_songplay(user_id=2),
        ],
        dim_users=[{"user_id": user_id, "level": "free"} for user_id in (1, 2, 3)],
    ),
    "null keys are not repeats": make_case(
        "check_primary_keys",
        "passed row_count null_key_rows repeated_keys surplus_rows",
        [(False, 6, 2, 1, 2), *[(True, 0, 0, 0, 0)] * 3, (True, 2, 0, 0, 0)],
        fact_songplays=[
            make_songplay(),
            make_songplay(),
            make_songplay(level="paid"),
            make_songplay(1),
            *[make_songplay(user_id=None)] * 2,
        ],
        dim_songs=[make_song(), make_song(song_id="s1")],
    ),
    "a null session never conflicts": make_case(
        "check_unique_sessions",
        "session_id row_count versions",
        [(1, 3, 2)],
        fact_songplays=[
            make_songplay(),
            make_songplay(session_id=2),
            *[make_songplay(song=None), make_songplay(session_id=None)] * 2,
        ],
    ),
    "0, spaces and an empty artist id are values": make_case(
        "check_required_values",
        "line_no column_name reason",
        [(1, "song_id", "missing"), (1, "ts", "missing"), (1, "user_id", "nan_text")],
        log_records=[
            view(ts=ts, user_id=u) for ts, u in ((None, "NaN"), (0, " "), (None, ""))
        ],
        song_records=[
            make_song(song_id=None, artist_id=""),
            make_song(song_id="", artist_id=None),
        ],
    ),
    "lengths count code points without trailing spaces": make_case(
        "check_column_types",
        "column_name reason value",
        [("gender", "too_long", " F"), ("user_id", "not_integer", "1" * 19)],
        log_records=[
            make_play(gender=" F", user_id="1" * 19),
            make_play(gender="😀  ", user_id="1" * 18),
        ],
        song_records=[make_song(song_id="é" * 64)],
    ),
    "each record counts under the first reason that fits": make_case(
        "reconcile_log_files",
        "records logged_out rejected already_stored duplicate added",
        [(8, 1, 3, 2, 1, 1)],
        log_records=[
            make_play(user_id="", ts=None),
            *(
                make_play(user_id="0"),
                make_play(ts=None),
                make_play(ts=NOON_MS + 1, gender="FM"),
            ),
            *[make_play(), view(ts=NOON_MS + 1)] * 2,
        ],
        fact_songplays=[make_songplay(), make_songplay()],
    ),
    "only a view that comes first takes a play's place": make_case(
        "plays_lost_to_page_views",
        "user_id kept_page song plays",
        [(1, None, "NaN", 2)],
        log_records=[
            view(None),
            make_play(song="NaN"),
            make_play(),
            make_play(user_id="2"),
            view(user_id="2"),
        ],
    ),
    "an event may arrive before its date": make_case(
        "late_arrival_report",
        "days_late records complete_share",
        [(-1, 1, 0.25), (2, 3, 1.0)],
        log_records=[
            make_play(file_path=f"2020-{day}.json")
            for day in ("10-31", "11-31", *["11-03"] * 3)
        ],
    ),
    "whatever follows an empty object is after the stop": make_case(
        "unreadable_lines",
        "line_no reason",
        list(
            enumerate(
                ["blank", "malformed", "empty_object", "after_stop", "ignored_file"], 2
            )
        ),
        log_lines=[
            *make_raw_lines(make_play(), " \t", "[]", " { } ", "{}"),
            {"file_path": "a.JSON", "line": ""},
        ],
    ),
    "empty text and NaN are filled values": make_case(
        "warehouse_row_counts",
        "row_count non_null",
        [*[(0, 0)] * 27, (2, 0), *[(2, 2)] * 4],
        dim_songs=[make_song(title="", duration=math.nan), make_song(song_id="NaN")],
    ),
}

LOAD_CASES = {
    "a bulk load keeps an instant's first event and the delivery's first song": make_case(
        "bulk_load_from_files",
        "user_id song song_id",
        [(1, None, None), (2, "Title", "S2")],
        song_lines=make_raw_lines(make_song(song_id="S2"), make_song()),
        log_lines=make_raw_lines(
            view(),
            *(make_play(user_id=user) for user in "120"),
            "{}",
            make_play(user_id="3"),
        ),
    ),
    "a plays load skips views, keeps user 0 and reads past an empty object": make_case(
        "plays_load_from_files",
        "user_id song_id",
        [(0, "S2"), (1, "S2"), (3, None)],
        song_lines=make_raw_lines(make_song(song_id="S2"), make_song()),
        log_lines=make_raw_lines(
            view(),
            make_play(),
            make_play(user_id="0"),
            "{}",
            make_play(user_id="3", length=1),
        ),
    ),
    "stored facts stay and only the dimensions know stored songs": make_case(
        "bulk_load_dimension_lookup",
        "user_id level song_id",
        [(2, "paid", "S1")],
        log_records=[
            make_play(),
            make_play(user_id="2", level="paid"),
            make_play(user_id="02"),
        ],
        fact_songplays=[make_songplay(), make_songplay(), make_songplay(user_id=None)],
        dim_songs=[make_song(song_id="S2"), make_song()],
        dim_artists=[ARTIST_ROW],
    ),
    "a lookup gives the lowest id and never matches nulls": make_case(
        "lookup_songs",
        "line_no song_id candidates",
        [(1, "S1", 2), (2, None, 0), (3, None, 0)],
        log_records=[
            make_play(),
            make_play(length=math.nan),
            make_play(song=None),
            view(),
        ],
        dim_songs=[
            make_song(song_id="S2"),
            make_song(),
            make_song(song_id="S3", duration=math.nan),
        ],
        dim_artists=[ARTIST_ROW],
    ),
    "a repeated play adds no fact but sets its user's level": make_case(
        "stream_load_star",
        "weekday hour level plays listeners matched",
        [(6, 12, None, 2, 1, 1), (6, 12, "free", 1, 1, 1)],
        log_records=[
            *(
                make_play(),
                make_play(ts=NOON_MS + 1, song="Other"),
                make_play(user_id="0"),
                view(user_id="2"),
            ),
            make_play(file_path="logs/b.json", level=None, song="Other"),
        ],
        dim_songs=[make_song()],
        dim_artists=[ARTIST_ROW],
    ),
    "erasure keeps shared and idle instants, and users active at the cutoff": make_case(
        "erase_users",
        "table_name rows_before rows_after",
        [("songplays", 5, 2), ("time", 3, 2), ("users", 3, 1)],
        fact_songplays=[
            make_songplay(n, user_id=u)
            for n, u in ((0, 1), (1, 1), (1, 2), (3, 0), (3, None))
        ],
        dim_time=[make_time_row(), make_time_row(1), make_time_row(2)],
        dim_users=[{"user_id": user_id} for user_id in (1, 2, 3)],
        log_records=[
            make_play(ts=DECEMBER_START_MS - 1),
            view(ts=DECEMBER_START_MS, user_id="02"),
        ],
    ),
    "only songs that are exactly equal and complete are merged": make_case(
        "merge_duplicate_songs",
        "song_id kept_song_id facts_moved facts_after",
        [("S2", "S1", 2, 3), ("s0", "S1", 0, 3)],
        dim_songs=[
            *(make_song(song_id=song_id) for song_id in ("S2", "S1", "s0")),
            *(make_song(song_id=song_id, duration=math.nan) for song_id in "ab"),
            *(make_song(song_id=song_id, title="NaN") for song_id in "cd"),
            make_song(song_id="e", title="title"),
        ],
        fact_songplays=[
            make_songplay(song_id="S1"),
            *[make_songplay(song_id="S2", user_id=None)] * 2,
            make_songplay(),
        ],
    ),
}

CASES = (
    SESSION_CASES
    | AUDIENCE_CASES
    | REPORT_CASES
    | MATCHING_CASES
    | AUDIT_CASES
    | LOAD_CASES
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected cases concurrently and yield their futures, keyed by rule."""
    items = [item for item in request.session.items if "outcomes" in item.fixturenames]
    rules = [item.callspec.params["rule"] for item in items]

    def run_case(rule: str, data_dir) -> list[tuple]:
        job, columns, _, tables = CASES[rule]
        return collect_sorted_rows(
            JOBS[job](spark, write_dataset(data_dir, **tables)), *columns
        )

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with ThreadPoolExecutor(6) as pool:
        yield {
            rule: pool.submit(run_case, rule, tmp_path_factory.mktemp("case"))
            for rule in rules
        }
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("rule", CASES)
def test_job_returns_expected_rows(outcomes, rule):
    assert outcomes[rule].result() == CASES[rule].expected
