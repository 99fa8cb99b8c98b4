"""Tests that sketch-based jobs match exact results within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from playmart.analytics import audience, charts, jobs
from tests.helpers import USER_RECORDS_SQL, collect_sorted_rows, run_sql

KNOWN_ARTIST_FILTER = "page = 'NextSong' AND artist NOT IN ('', 'NaN')"


@pytest.fixture(params=["usual", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_users_per_period(spark, data_dir):
    activity_sql = f"""
        SELECT user_id, start_time::DATE FROM fact_songplays
        WHERE user_id <> 0 AND start_time IS NOT NULL
        UNION SELECT user_id, epoch_ms(ts)::DATE FROM {USER_RECORDS_SQL} WHERE ts IS NOT NULL
    """
    users_by_period = defaultdict(set)
    for user_id, day in collect_sorted_rows(run_sql(data_dir, activity_sql)):
        monday = day - timedelta(day.weekday())
        for period in (
            ("day", day),
            ("week", monday),
            ("month", day.replace(day=1)),
            ("all", None),
        ):
            users_by_period[period].add(user_id)
    actual = {
        row[:2]: row[2]
        for row in collect_sorted_rows(jobs.approx_active_users(spark, data_dir))
    }
    assert actual == pytest.approx(
        {period: len(ids) for period, ids in users_by_period.items()}, rel=0.05
    )


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    activity_df = spark.range(600_000).selectExpr(
        "id % 400000 AS user_id",
        "date_add(DATE'2020-11-02', int(id / 300000)) AS start_time",
    )
    sketches_df = audience.build_daily_user_sketches(activity_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 300_000
    estimates = [
        users
        for _, _, users in collect_sorted_rows(
            audience.estimate_active_users(sketches_df)
        )
    ]
    assert estimates == pytest.approx(
        [400_000, 300_000, 300_000, 400_000, 400_000], rel=0.03
    )


def test_session_length_quantiles(spark, data_dir):
    sessions_sql = f"""
        SELECT if(bool_or(level = 'paid'), 'paid', 'free'), (max(ts) - min(ts)) / 1000
        FROM {USER_RECORDS_SQL} WHERE ts IS NOT NULL AND session_id IS NOT NULL
        GROUP BY user_id, session_id
    """
    lengths = defaultdict(list)
    for level, seconds in collect_sorted_rows(run_sql(data_dir, sessions_sql)):
        lengths[level].append(seconds)
    actual = collect_sorted_rows(jobs.approx_session_length_quantiles(spark, data_dir))
    expected = [
        (tier, percentile, len(lengths[tier]))
        for tier in lengths
        for percentile in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in actual] == expected
    for level, percentile, count, seconds in actual:
        min_rank = max(math.floor((percentile / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * count), count)
        assert lengths[level][min_rank - 1] <= seconds <= lengths[level][max_rank - 1]


def assert_heavy_hitters(estimates_df, exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported = {row[:2]: row[2:] for row in collect_sorted_rows(estimates_df)}
    assert {
        pair for pair in exact_counts if exact_counts[pair] >= 0.001 * total
    } <= set(reported)
    for pair, (plays, total_plays) in reported.items():
        assert exact_counts[pair] >= 0.0005 * total >= abs(plays - exact_counts[pair])
        assert total_plays == total


def test_frequent_songs(spark, data_dir):
    plays_sql = f"SELECT song, artist FROM log_records WHERE {KNOWN_ARTIST_FILTER} AND song NOT IN ('', 'NaN')"
    exact_counts = Counter(collect_sorted_rows(run_sql(data_dir, plays_sql)))
    assert_heavy_hitters(jobs.approx_frequent_songs(spark, data_dir), exact_counts)


def test_frequent_songs_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "string(if(id % 5 = 0, -int(sqrt(pmod(hash(id), 40000))), id))"
    plays_df = spark.range(300_000).selectExpr(
        f"{title_expr} song", "'Band' artist", "'NextSong' page"
    )
    assert_heavy_hitters(
        charts.estimate_frequent_songs(plays_df),
        Counter(collect_sorted_rows(plays_df, "song", "artist")),
    )


def test_similar_listeners(spark, data_dir):
    user_artists_sql = (
        f"SELECT user_id, artist FROM {USER_RECORDS_SQL} WHERE {KNOWN_ARTIST_FILTER}"
    )
    artists_by_user = defaultdict(set)
    for user_id, artist in collect_sorted_rows(run_sql(data_dir, user_artists_sql)):
        artists_by_user[user_id].add(artist)
    eligible_users = [
        (user_id, artists)
        for user_id, artists in artists_by_user.items()
        if len(artists) >= 5
    ]
    jaccard_scores = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_users, 2)
    )
    expected = {pair for pair in jaccard_scores if pair[2] >= 0.5}
    actual = collect_sorted_rows(jobs.approx_similar_listeners(spark, data_dir))
    assert len(actual) == len(expected.intersection(actual)) >= 0.9 * len(expected) > 0
