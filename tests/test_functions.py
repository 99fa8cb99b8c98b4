"""Tests for the timestamp, calendar and value-cleaning functions."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from playmart.functions import clock, values
from tests.helpers import NOON_MS


def evaluate(spark, *columns) -> tuple:
    return tuple(spark.sql("SELECT 1").select(*columns).first())


def timestamp_literal(text: str):
    return F.lit(text).cast("timestamp_ntz")


def test_local_timestamp_defaults_to_utc_regardless_of_session_timezone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") != "UTC"
    assert evaluate(
        spark,
        clock.to_local_timestamp(F.lit(NOON_MS + 796)),
        clock.to_local_timestamp(F.lit(-1)),
    ) == (
        datetime(2020, 11, 1, 12, 0, 0, 796_000),
        datetime(1969, 12, 31, 23, 59, 59, 999_000),
    )


def test_dst_overlap_maps_two_instants_to_same_local_time(spark):
    instants = (1_541_309_400_000, 1_541_313_000_000)
    local_times = [
        clock.to_local_timestamp(F.lit(ts), "America/New_York") for ts in instants
    ]
    assert evaluate(spark, *local_times) == (datetime(2018, 11, 4, 1, 30),) * 2


def test_timestamps_outside_years_1_to_9999_are_null(spark):
    boundaries = (
        -62_135_596_800_001,
        -62_135_596_800_000,
        253_402_300_799_999,
        253_402_300_800_000,
    )
    years = [F.year(clock.to_local_timestamp(F.lit(ts))) for ts in boundaries]
    assert evaluate(spark, *years) == (None, 1, 9999, None)
    assert evaluate(
        spark, clock.to_local_timestamp(F.lit(boundaries[1]), "America/New_York")
    ) == (None,)


@pytest.mark.parametrize(
    ("text", "monday_first", "expected"),
    [
        ("2018-11-25 05:00:00", False, (5, 25, 47, 11, 2018, 0)),
        ("2018-11-25 05:00:00", True, (5, 25, 47, 11, 2018, 6)),
        ("2018-12-31 23:59:59", False, (23, 31, 1, 12, 2018, 1)),
        ("2021-01-01 00:00:00", False, (0, 1, 53, 1, 2021, 5)),
    ],
)
def test_calendar_fields(spark, text, monday_first, expected):
    assert (
        evaluate(
            spark,
            *clock.calendar_fields(timestamp_literal(text), monday_first).values(),
        )
        == expected
    )


def test_period_starts_are_correct_in_session_timezone_dst_gap(spark):
    dst_gap_ts = timestamp_literal("2021-03-14 02:30:00")
    assert evaluate(
        spark, clock.hour_start(dst_gap_ts), clock.week_start(dst_gap_ts)
    ) == (
        datetime(2021, 3, 14, 2),
        date(2021, 3, 8),
    )


def test_id_number_accepts_only_1_to_18_ascii_digits(spark):
    cases = {"0042": 42, "0": 0, "9" * 18: 10**18 - 1}
    cases |= dict.fromkeys(["", "1" * 19, "-5", "+5", " 7", "7\n", "1.0", "٤٢", "NaN"])
    assert evaluate(spark, *(values.id_number(F.lit(text)) for text in cases)) == tuple(
        cases.values()
    )


def test_max_length_counts_code_points_and_ignores_trailing_spaces(spark):
    cases = {"😀😀": False, "ab   ": False, " ab": True, "ab\t": True, "NaN": False}
    length_checks = [values.exceeds_max_length(F.lit(text), 2) for text in cases]
    assert evaluate(spark, *length_checks) == tuple(cases.values())


def test_nan_to_null_preserves_empty_strings_and_zero(spark):
    df = spark.createDataFrame([("NaN", math.nan), ("", 0.0), ("nan", math.inf)])
    assert values.nan_to_null(df).collect() == [
        (None, None),
        ("", 0.0),
        ("nan", math.inf),
    ]
