"""Tests for reading directory trees, JSON Lines and delimited text. Malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from playmart.schemas import LINES, STAGING_EVENTS
from playmart.sources import delimited, json_lines, lines
from tests.helpers import (
    create_df,
    add_file_positions,
    collect_sorted_rows,
    make_song,
    write_json_tree,
)


def create_lines_df(spark, raw_lines):
    return create_df(
        spark, LINES, add_file_positions({"line": line} for line in raw_lines)
    )


def test_line_numbers_are_preserved_across_file_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "1k")
    files = {
        "a/b/large.json": [f"line {n}" if n % 7 else "" for n in range(900)],
        "odd name+%20é.json": ["only"],
        "a/skipped.JSON": ["never"],
    }
    lines_df = lines.read_lines(spark, write_json_tree(tmp_path, files), "*.json")
    assert collect_sorted_rows(lines_df) == [
        (f"file:{tmp_path}/{name}", line_no, text)
        for name in list(files)[:2]
        for line_no, text in enumerate(files[name], start=1)
    ]


def test_hidden_files_are_read_once_with_standard_line_splitting(spark, tmp_path):
    data_files = [
        "a",
        "_b +%20é",
        "_late/c",
        "x/.d",
        ".e/f",
        "_g=1/h",
        "_metadata_i",
        "_metadata/j",
    ]
    ignored_files = ["_SUCCESS", "_temporary/0/k", "x/.d.txt.crc"]
    root = write_json_tree(
        tmp_path / "_root",
        dict.fromkeys(data_files + ignored_files, ["\ufeff1\r\n\r2\x0b3"]),
    )
    assert collect_sorted_rows(lines.read_lines(spark, root)) == [
        (f"file:{root}/{name}", *line)
        for name in sorted(data_files)
        for line in enumerate(["1", "", "2\x0b3"], start=1)
    ]


def test_folder_manifest_lists_only_json_files(spark, tmp_path, monkeypatch):
    materialize_calls = []
    monkeypatch.setattr(
        lines,
        "materialize",
        lambda rows, label: materialize_calls.append(label) or rows,
    )
    files = {
        "_B/b.json": ["é"],
        "A/A/a.json": ["1", ""],
        "c.txt": ["left out"],
        "_d.txt": ["too"],
    }
    songs_dir = write_json_tree(tmp_path / "songs", files)
    manifest_df = lines.build_folder_manifest(
        spark, songs=songs_dir, logs=write_json_tree(tmp_path / "logs", {})
    )
    assert collect_sorted_rows(manifest_df) == [
        ("songs", f"file:{songs_dir}/A/A/a.json", 1, 2, 2, 3),
        ("songs", f"file:{songs_dir}/_B/b.json", 2, 2, 1, 3),
    ]
    assert not materialize_calls


def test_reads_json_with_inferred_schema(spark, tmp_path):
    files = {
        "x/a.json": [make_song(year=1999)],
        "y/z/b.json": [make_song(mood="calm")],
        "c.txt": ["no"],
    }
    songs_df = json_lines.read_json_inferred(spark, write_json_tree(tmp_path, files))
    expected = [(None, "calm", 200.5), (1999, None, 200.5)]
    assert collect_sorted_rows(songs_df, "year", "mood", "duration") == expected


def test_distinguishes_malformed_lines_and_type_mismatches_from_missing_values(spark):
    null_fields = (None, None, None)
    cases = {
        '{"ts":5,"length":2,"userId":"7"}': (5, 2.0, "7", None),
        ' {"userId":7,"other":{"ts":[]}} ': (None, None, "7", None),
        '{"ts":"NaN","length":"NaN","userId":"\\u0037"}': (None, None, "7", None),
        '{"ts":1,"ts":2,"status":"ok"}': (2, None, None, None),
        '{"ts":"5","length":0.1}': (None, 0.1, None, "mistyped_ts"),
        '{"ts":{"length":[9]},"length":1,"userId":"7"}': (
            None,
            1.0,
            "7",
            "mistyped_ts",
        ),
        '{"ts":5.0}': (*null_fields, "mistyped_ts"),
        '{"ts":9223372036854775808}': (*null_fields, "mistyped_ts"),
        '{"length":""}': (*null_fields, "mistyped_length"),
        '{"length":"Infinity"}': (*null_fields, "mistyped_length"),
    }
    malformed_lines = [
        '{"ts":5',
        '{"ts":5} x',
        '{"ts":5},{"ts":6}',
        '[{"ts":5}]',
        "null",
        "7",
        "{'ts':5}",
    ]
    malformed_lines += ['{"ts":5},{"line_seal":"0"}]}', '{"length":NaN}', '""']
    malformed_lines += [
        '{"userId":"1"}],"items":[{"userId":"2","ts":5}',
        '{}],"items":[{},{"ts":5}',
    ]
    cases |= dict.fromkeys(malformed_lines, (*null_fields, "malformed"))
    parsed_df = json_lines.parse_events(create_lines_df(spark, cases))
    actual = collect_sorted_rows(parsed_df, "line", "ts", "length", "user_id", "damage")
    assert {row[0]: row[1:] for row in actual} == cases


def test_type_inference_uses_all_values_of_a_field(spark):
    raw_lines = [
        '{"n":1,"x":1,"m":1,"a":[],"v":null}',
        '{"n":"1","n":2,"x":1e0,"m":"1","s":{}}',
        "{",
    ]
    fields_df = json_lines.infer_fields(
        create_lines_df(spark, raw_lines).withColumn("source", F.lit("logs"))
    )
    assert collect_sorted_rows(fields_df, "field", "inferred_type", "filled") == [
        ("a", "array", 1),
        ("m", "string", 2),
        ("n", "bigint", 2),
        ("s", "struct", 1),
        ("v", "string", 0),
        ("x", "double", 2),
    ]


def test_delimited_round_trip_preserves_edge_case_values(spark, tmp_path):
    values = [
        "a|b",
        '"quoted"',
        "back\\",
        "two\nlines\r\n",
        "\\174",
        "\\n",
        " pad\t",
        "",
        None,
        "😀",
    ]
    timestamp = datetime(2021, 3, 14, 2, 30, 0, 1000)
    rows = [(value, timestamp, 0.1 + 0.2, value) for value in values]
    source_df = spark.createDataFrame(
        rows, "a string, at timestamp_ntz, length double, z string"
    )
    export_dir = str(tmp_path / "export")
    delimited.write_delimited(source_df, export_dir)
    assert collect_sorted_rows(
        delimited.read_delimited(spark, export_dir, source_df.schema)
    ) == collect_sorted_rows(source_df)


def test_parses_delimited_fields_with_explicit_column_list(spark):
    raw_lines = ["Title|0042", "\\N|\\N", "Title|x", "Title|1|2"]
    schema = STAGING_EVENTS.schema
    columns = ["song", "user_id"]
    parsed_df = delimited.parse_delimited(
        create_lines_df(spark, raw_lines), schema, columns
    )
    assert collect_sorted_rows(
        parsed_df, "line_no", "user_id", "song", "artist", "reason"
    ) == [
        (1, 42, "Title", None, None),
        (2, None, None, None, None),
        (3, None, None, None, "bad_value"),
        (4, None, None, None, "field_count"),
    ]


@pytest.mark.parametrize("columns", [["song", "song"], ["tune"]])
def test_rejects_duplicate_or_unknown_columns(spark, columns):
    with pytest.raises(ValueError, match="distinct and among"):
        delimited.parse_delimited(
            create_lines_df(spark, []), STAGING_EVENTS.schema, columns
        )
