"""A small dataset sampled from edge-case values, so ties, nulls and boundary values often coincide.

All names, IDs and malformed lines are synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tests.helpers import (
    DAY_MS,
    HOUR_MS,
    JSON_KEYS,
    MINUTE_MS,
    NOON_MS,
    millis_to_datetime,
)

USER_IDS = ["7"] * 8 + ["1", "2", "3", "42", "0042", "999999999999999999"] * 2
EDGE_CASE_USER_IDS = [
    "",
    "0",
    "000",
    None,
    "NaN",
    "guest",
    "-5",
    " 7",
    "7\n",
    "٤٢",
    "1" * 19,
]
LEVELS = ["free", "paid"] * 6 + [
    "PAID",
    "Free",
    None,
    "NaN",
    "",
    "x" * 33,
    "y" * 32 + "  ",
]
NAMES = ["Ana", "Bo", "Cy"] * 3 + [None, "", "NaN", "😀" * 64, "z" * 65]
GENDERS = ["F", "M"] * 6 + [None, "", "NaN", "F  ", "FM"]
PAGES = ["NextSong"] * 12 + ["Home", "Upgrade", "Submit Upgrade", "nextsong", None]
LOCATIONS = ["Town, AA", "town, AA", "Ｚ, BB", "😀, CC", "", None, "NaN"]
USER_AGENTS = [
    '"A|B"',
    "back\\slash\\",
    "two\nlines\r\n",
    "\\N",
    "\\174",
    " pad\t",
    "",
    None,
    "\\n\0",
]
TITLES = ["Hit"] * 4 + [
    " hit ",
    "Hat",
    "Long Song",
    "Lnog Song",
    "Ré😀",
    "Re",
    "",
    None,
    "NaN",
]
ARTISTS = ["Band"] * 4 + [
    "BAND ",
    "Duo",
    "Trio",
    "Solo",
    "Ｚed",
    "😀",
    "",
    " ",
    None,
    "NaN",
    "nan",
]
LENGTHS = [200.5] * 6 + [
    202.5,
    198.49,
    0.1 + 0.2,
    0.0,
    -1.0,
    1e300,
    math.inf,
    math.nan,
    None,
]
SONG_IDS = [f"S{n}" for n in range(40)] + ["", None, "NaN", "s1", "S" * 65] * 2
ARTIST_IDS = [f"A{n}" for n in range(14)] + ["", None, "NaN"]

# Near a month boundary, the end of DST, a year boundary in ISO week 53 and the start of DST.
BASE_TIMESTAMPS = [
    NOON_MS - 14 * HOUR_MS,
    NOON_MS - 7 * HOUR_MS,
    NOON_MS + DAY_MS,
    1_609_457_400_000,
    1_615_686_600_000,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    -1,
    0,
    253_402_300_800_000,
    -62_135_596_800_001,
    2**63 - 1,
    -(2**63),
]
LOG_FILES = [
    "log_data/2020/11/2020-11-01-events.json",
    "log_data/2020/11/2020-11-03-events.json",
    "log_data/2020/11/2020-11-31-events.json",
    "log_data/2020/12/2020-12-31-events.json",
    "log_data/undated.json",
]

MALFORMED_LINES = [
    "",
    " \t",
    "plain text",
    '{"ts":1',
    "[]",
    '[{"ts":1}]',
    "null",
    "7",
    '{"a":1} x',
]
MALFORMED_LINES += [
    '{"a":1}{"a":2}',
    '{"a":1},{"a":2}',
    "{'a':1}",
    '{"other":{"ts":[1]}}',
]
WRONG_TYPE_VALUES = [
    "soon",
    "12",
    "NaN",
    "",
    1.5,
    2.0,
    10**19,
    2**31,
    True,
    [1],
    {"a": 1},
    None,
    7,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    draw = random.Random(seed)
    log_records = _assign_file_positions(
        draw, [_generate_event(draw) for _ in range(1500)], LOG_FILES
    )
    song_files = [f"song_data/{n % 3}/{n}.json" for n in range(120)]
    ignored_files = ["notes.txt", "upper.JSON", "part.json.tmp"]
    facts = [_generate_songplay(draw) for _ in range(150)]
    start_times = sorted({fact["start_time"] for fact in facts[10:]} - {None})
    tables = {
        "log_records": log_records,
        "song_records": _assign_file_positions(
            draw, [_generate_song(draw) for _ in range(160)], song_files
        ),
        "log_lines": _generate_raw_lines(
            draw,
            [_generate_event(draw) for _ in range(700)],
            LOG_FILES * 5 + ignored_files,
        ),
        "song_lines": _generate_raw_lines(
            draw, [_generate_song(draw) for _ in range(250)], song_files + ignored_files
        ),
        "delimited_lines": _assign_file_positions(
            draw, [_generate_delimited_line(draw) for _ in range(300)], ["a", "b"]
        ),
        "fact_songplays": facts
        + facts[:20]
        + [fact | {"level": "x"} for fact in facts[10:30]],
        "dim_time": [
            _generate_time_row(draw, start_time) for start_time in start_times
        ],
        "dim_users": [_generate_user(draw, user_id) for user_id in (1, 7, 42, 500)],
        "dim_songs": [
            _generate_song(draw) | {"song_id": f"S{n}"} for n in range(20, 60)
        ],
        "dim_artists": [
            {"artist_id": f"A{n}", "name": draw.choice(ARTISTS)} for n in range(7, 20)
        ],
    }
    return tables | {
        "record_corrections": [
            _generate_correction(draw, n, tables) for n in range(4000)
        ]
    }


def _generate_correction(
    draw: random.Random, correction_id: int, tables: dict[str, list[dict]]
) -> dict:
    source, table, generate_record = draw.choice(
        [
            ("songs", "song_records", _generate_song),
            *[("logs", "log_records", _generate_event)] * 5,
        ]
    )
    record, (column_name, value) = draw.choice(tables[table]), draw.choice(
        list(generate_record(draw).items())
    )
    return record | {
        "correction_id": correction_id,
        "source": draw.choice([source] * 9 + [None]),
        "column_name": draw.choice([column_name] * 9 + ["file_path", None]),
        "new_value": None if value is None else str(value),
    }


def _generate_timestamp(draw: random.Random) -> int:
    offset_ms = draw.choice([0, 30, 60, 90, 150, 151, 400]) * MINUTE_MS + draw.choice(
        [0, 0, 1, 100_250]
    )
    return draw.choice(BASE_TIMESTAMPS) + offset_ms


def _generate_event(draw: random.Random) -> dict:
    return {
        "user_id": draw.choice(USER_IDS * 3 + EDGE_CASE_USER_IDS),
        "ts": (
            draw.choice(EDGE_CASE_TIMESTAMPS)
            if draw.random() < 0.05
            else _generate_timestamp(draw)
        ),
        "session_id": draw.choice([1, 1, 2, 3, 2**40, None]),
        "item_in_session": draw.choice([0, 1, None]),
        "page": draw.choice(PAGES),
        "level": draw.choice(LEVELS),
        "first_name": draw.choice(NAMES),
        "last_name": draw.choice(NAMES),
        "gender": draw.choice(GENDERS),
        "location": draw.choice(LOCATIONS),
        "user_agent": draw.choice(USER_AGENTS),
        "song": draw.choice(TITLES),
        "artist": draw.choice(ARTISTS),
        "length": draw.choice(LENGTHS),
    }


def _generate_song(draw: random.Random) -> dict:
    return {
        "song_id": draw.choice(SONG_IDS),
        "title": draw.choice(TITLES + ["t" * 257]),
        "artist_id": draw.choice(ARTIST_IDS),
        "artist_name": draw.choice(ARTISTS),
        "artist_location": draw.choice(LOCATIONS),
        "artist_latitude": draw.choice([None, math.nan, -12.34567, 5.0]),
        "duration": draw.choice(LENGTHS),
        "year": draw.choice([0, 1999, None]),
    }


def _generate_songplay(draw: random.Random) -> dict:
    start_time = millis_to_datetime(_generate_timestamp(draw))
    return _generate_event(draw) | {
        "start_time": draw.choice(
            [start_time] * 12 + [start_time + timedelta.resolution, None]
        ),
        "user_id": draw.choice([7, 7, 7, 1, 42, 600, 0, None]),
        "song_id": draw.choice([None, None, None, "S1", "S21", "S22", "S23", ""]),
        "artist_id": draw.choice(ARTIST_IDS),
    }


def _generate_time_row(draw: random.Random, start_time: datetime) -> dict:
    fields = {
        "hour": start_time.hour,
        "day": start_time.day,
        "weekday": start_time.isoweekday() % 7,
    }
    return {"start_time": start_time} | (fields if draw.random() < 0.9 else {})


def _generate_user(draw: random.Random, user_id: int) -> dict:
    return _generate_event(draw) | {"user_id": user_id}


def _assign_file_positions(
    draw: random.Random, rows: list[dict], files: list[str]
) -> list[dict]:
    """Assign each row a file path and line number, and return the rows in random order."""
    positioned_rows = [
        r | {"file_path": draw.choice(files), "line_no": n}
        for n, r in enumerate(rows, 1)
    ]
    return draw.sample(positioned_rows, len(positioned_rows))


def _generate_raw_lines(
    draw: random.Random, records: list[dict], files: list[str]
) -> list[dict]:
    lines = []
    for record in records:
        fields = {
            JSON_KEYS.get(name, name): _to_json_value(value)
            for name, value in record.items()
        }
        if draw.random() < 0.4:
            fields[draw.choice(list(fields))] = draw.choice(WRONG_TYPE_VALUES)
        if draw.random() < 0.1:
            del fields[draw.choice(list(fields))]
            fields |= {
                "Page": "NextSong",
                "flag": True,
                "rate": draw.choice([1, 0.5]),
                "no": None,
            }
        json_line = json.dumps(fields, ensure_ascii=draw.random() < 0.5)
        lines.append(
            draw.choice(MALFORMED_LINES) if draw.random() < 0.08 else json_line
        )
    for index in (-100, -60, -20):
        lines.insert(index, draw.choice(["{}", " {\t} "]))
    return _assign_file_positions(draw, [{"line": line} for line in lines], files)


def _to_json_value(value):
    return "NaN" if isinstance(value, float) and not math.isfinite(value) else value


def _generate_delimited_line(draw: random.Random) -> dict:
    timestamps = [
        "2020-11-17 08:05:09",
        "2021-03-14 02:30:00.25",
        "2020-02-29 23:59:59.999999",
        "\\N",
    ]
    invalid_timestamps = [
        "2021-02-29 00:00:00",
        "2020-11-17",
        "2020-11-17T08:05:09",
        "2020-11-17 24:00:00",
    ]
    invalid_timestamps += [
        "2020-11-17 08:05:60",
        "2020-11-17 08:05:09.1234567",
        "0000-01-01 00:00:00",
        "",
    ]
    ids = ["7", "0042", "0", "\\N"] * 6 + ["", "-1", " 7", "1" * 19, "1.0"]
    lengths = ["200.5", "-1", "+.5e1", "3.", "\\N"] * 4
    lengths += ["", "NaN", "Infinity", "1d", "3:41", " 1"]
    texts = ["text", "", "\\N", "NaN", '"quoted', " \\n ", "x" * 70] * 20 + ["a|b"]
    fields = [
        draw.choice(timestamps * 6 + invalid_timestamps),
        draw.choice(ids),
        "free",
        draw.choice(ids),
    ]
    fields += [
        *draw.choices(texts, k=draw.choice([7] * 15 + [6])),
        draw.choice(lengths),
    ]
    return {"line": "|".join(fields)}
