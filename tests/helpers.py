"""Helpers for building test tables and comparing results."""

import io
import json
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.schemas import Table
from playmart.session import run_concurrently
from playmart.sources.dataset import TABLE_SCHEMAS
from playmart.storage.warehouse import Warehouse

# 2020-11-01 12:00 UTC, a Sunday.
NOON_MS = 1_604_232_000_000
MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

JSON_KEYS = {
    "first_name": "firstName",
    "last_name": "lastName",
    "item_in_session": "itemInSession",
    "session_id": "sessionId",
    "user_agent": "userAgent",
    "user_id": "userId",
}

# DuckDB subquery for log records with a nonzero numeric user ID. Out-of-range `ts` becomes null.
USER_RECORDS_SQL = """(
    SELECT * REPLACE (
        try_cast(user_id AS BIGINT) AS user_id,
        if(ts BETWEEN -62135596800000 AND 253402300799999, ts, NULL) AS ts
    )
    FROM log_records
    WHERE regexp_full_match(user_id, '[0-9]{1,18}') AND try_cast(user_id AS BIGINT) <> 0
)"""


class Crash(Exception):
    """Raised to simulate an application crash."""


def make_play(**overrides) -> dict:
    """Build a log record of user 1 playing the default `make_song()` song, applying `overrides`."""
    play_fields = {
        "page": "NextSong",
        "song": "Title",
        "artist": "Band",
        "length": 200.5,
    }
    return (
        {"user_id": "1", "ts": NOON_MS, "level": "free", "session_id": 1}
        | play_fields
        | overrides
    )


def view(page: str = "Home", **overrides) -> dict:
    return make_play(page=page, song=None, artist=None, length=None) | overrides


def make_song(**overrides) -> dict:
    ids = {"song_id": "S1", "artist_id": "A1"}
    return (
        ids | {"title": "Title", "artist_name": "Band", "duration": 200.5} | overrides
    )


def add_file_positions(
    records: Iterable[dict], path: str = "logs/a.json"
) -> list[dict]:
    return [
        {"file_path": path, "line_no": n} | row
        for n, row in enumerate(records, start=1)
    ]


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from dicts, filling missing columns with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a dataset as Parquet files. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def write_json_tree(folder: Path, files: dict[str, list[dict | str]]) -> str:
    """Write a directory tree of JSON Lines files. Dicts are serialized; strings are written as is."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{to_json_line(record)}\n" for record in records)
        )
    return str(folder)


def to_json_line(record: dict | str) -> str:
    if isinstance(record, str):
        return record
    return json.dumps(
        {JSON_KEYS.get(name, name): value for name, value in record.items()}
    )


def millis_to_datetime(ts: int) -> datetime:
    """Convert epoch milliseconds to a naive UTC datetime."""
    return datetime(1970, 1, 1) + timedelta(milliseconds=ts)


def snapshot_tables(
    warehouse: Warehouse, tables: Sequence[Table]
) -> dict[str, list[str]]:
    """Return sorted rows keyed by table name, as strings so that NaN values compare equal."""
    table_rows = run_concurrently(
        warehouse.spark,
        lambda table: collect_sorted_rows(warehouse.read(table)),
        tables,
    )
    return {
        table.name: list(map(repr, rows)) for table, rows in zip(tables, table_rows)
    }


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted row tuples, nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*column_values), key=lambda row: [_sort_key(value) for value in row]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match in any order, tolerating floating-point error from summation order."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )
    assert len(actual_rows) == len(expected_rows)


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles_with_column(df: DataFrame, column_name: str) -> int:
    """Count the shuffles in the query plan whose input includes the given column."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column_name}#", plan.getvalue()))


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, value)
    return (1, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-12, nan_ok=True)
        if isinstance(value, float)
        else value
    )
