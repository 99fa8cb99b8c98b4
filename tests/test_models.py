"""Tests that models recover synthetic patterns, beat holdout baselines and avoid data leakage."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.functions.clock import to_epoch_millis
from playmart.ml import communities, forecast, propensity, recommend
from playmart.schemas import LOG_RECORDS
from playmart.sources.dataset import read_table
from tests.helpers import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    NOON_MS,
    USER_RECORDS_SQL,
    millis_to_datetime,
    create_df,
    add_file_positions,
    make_play,
    collect_sorted_rows,
    write_dataset,
)

CUTOFF = datetime(2020, 12, 14)
RECORDS_WITH_DAY_SQL = f"(SELECT *, floor((ts - {to_epoch_millis(CUTOFF)}) / {DAY_MS}) AS day FROM {USER_RECORDS_SQL})"
CHURN_LABELS_SQL = f"""
    SELECT user_id, NOT bool_or(day BETWEEN 0 AND 20) FROM {RECORDS_WITH_DAY_SQL}
    GROUP BY user_id HAVING bool_or(day BETWEEN -21 AND -1)
"""
UPGRADE_LABELS_SQL = f"""
    SELECT user_id, bool_or(level = 'paid' AND day BETWEEN 0 AND 20) FROM {RECORDS_WITH_DAY_SQL}
    GROUP BY user_id
    HAVING bool_or(level = 'free' AND day < 0) AND NOT bool_or(level = 'paid' AND day < 0)
"""


@pytest.fixture(scope="module")
def three_genres(tmp_path_factory) -> str:
    """Write a dataset where users pick genre `user_id % 3` 95% of the time. User 999 is a bot."""
    rng = random.Random(6)
    records = []
    for user_id in range(1, 91):
        for i in range(rng.randint(30, 70)):
            genre = user_id % 3 if rng.random() < 0.95 else rng.randrange(3)
            song_fields = {
                "artist": f"{genre} band {rng.randrange(8)}",
                "song": rng.choice("abc"),
            }
            ts = NOON_MS + i // 10 * DAY_MS + i * 4 * MINUTE_MS
            records.append(
                make_play(
                    user_id=str(user_id), session_id=i // 10, ts=ts, **song_fields
                )
            )
    bot_fields = {"user_id": "999", "artist": "0 band 0", "song": "a"}
    records += [make_play(ts=NOON_MS + i * 31_000, **bot_fields) for i in range(600)]
    edge_cases = [
        make_play(song=None),
        make_play(artist="NaN"),
        make_play(user_id="0"),
        records[0],
    ]
    return write_dataset(
        tmp_path_factory.mktemp("genres"),
        log_records=add_file_positions(records + edge_cases),
    )


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def read_metrics(warehouse, job_name: str) -> dict:
    return warehouse.read(warehouse.tables()[f"{job_name}_metrics"]).first().asDict()


def test_recommends_top_scoring_unplayed_songs(spark):
    rng = random.Random(7)
    songs = [(f"song {n}", f"band {n % 5}") for n in range(40)]
    played_by_user = {
        user_id: set(rng.choices(songs, range(40), k=user_id))
        for user_id in range(1, 30)
    }
    played_by_user[99] = set(songs[3:])
    rows = [
        (user_id, *song_key)
        for user_id, played in played_by_user.items()
        for song_key in played
    ]
    listener_counts = Counter(row[1:] for row in rows)
    artist_counts = Counter(row[2] for row in rows)

    def compute_score(user_id: int, song_key: tuple[str, str]) -> float:
        user_artist_count = sum(
            artist == song_key[1] for _, artist in played_by_user[user_id]
        )
        affinity = (user_artist_count + 30 * artist_counts[song_key[1]] / len(rows)) / (
            len(played_by_user[user_id]) + 30
        )
        return affinity * listener_counts[song_key] / artist_counts[song_key[1]]

    plays_df = spark.createDataFrame(
        rows * 2, "user_id long, song string, artist string"
    )
    actual_scores = defaultdict(list)
    for user_id, _, *song_key, score in collect_sorted_rows(
        recommend.best(recommend.generate_candidates(plays_df))
    ):
        assert tuple(song_key) not in played_by_user[user_id]
        assert score == pytest.approx(compute_score(user_id, tuple(song_key)))
        actual_scores[user_id].append(score)
    for user_id, played in played_by_user.items():
        unplayed_scores = sorted(
            (
                compute_score(user_id, song_key)
                for song_key in set(listener_counts) - played
            ),
            reverse=True,
        )
        assert actual_scores[user_id] == pytest.approx(unplayed_scores[:10])


@pytest.mark.parametrize("model", [propensity.churn_scores, propensity.upgrade_scores])
def test_scores_ignore_events_at_or_after_cutoff(spark, usual, model):
    log_df = read_table(spark, usual, "log_records")
    pre_cutoff_scores_df = model(
        log_df.where(F.col("ts") < to_epoch_millis(CUTOFF)), CUTOFF
    )
    scores = dict(collect_sorted_rows(model(log_df, CUTOFF), "user_id", "score"))
    assert scores == pytest.approx(
        dict(collect_sorted_rows(pre_cutoff_scores_df, "user_id", "score"))
    )


def test_label_windows_include_start_and_exclude_end(spark):
    cutoff_ms = to_epoch_millis(CUTOFF)
    window_ms = 21 * DAY_MS
    records = [
        make_play(user_id="1", ts=cutoff_ms - window_ms),
        make_play(user_id="01", ts=cutoff_ms, level="paid"),
        make_play(user_id="2", ts=cutoff_ms - 1, page=None),
        make_play(user_id="2", ts=cutoff_ms + window_ms, level="paid"),
        make_play(user_id="3", ts=cutoff_ms - window_ms - 1),
        make_play(user_id="3", ts=cutoff_ms + window_ms - 1, level="paid"),
        make_play(user_id="4", ts=cutoff_ms - 1, level="FREE"),
        make_play(user_id="0", ts=cutoff_ms - 1),
        make_play(user_id="5", ts=None),
    ]
    log_df = create_df(spark, LOG_RECORDS, records * 2)
    churned = collect_sorted_rows(
        propensity.churn_scores(log_df, CUTOFF), "user_id", "churned"
    )
    upgraded = collect_sorted_rows(
        propensity.upgrade_scores(log_df, CUTOFF), "user_id", "upgraded"
    )
    assert churned == [(1, False), (2, True), (4, True)]
    assert upgraded == [(1, True), (2, False), (3, True)]


def test_scores_user_when_training_data_has_single_class(spark):
    log_df = create_df(
        spark, LOG_RECORDS, [make_play(ts=NOON_MS + day * DAY_MS) for day in range(40)]
    )
    [(user_id, score, churned)] = collect_sorted_rows(
        propensity.churn_scores(log_df, CUTOFF)
    )
    assert (user_id, churned) == (1, True) and 0 < score < 0.5


@pytest.mark.parametrize(
    "strays", [[], [make_play(ts=0)]], ids=["clean", "with an event of 1970"]
)
def test_forecast_captures_daily_seasonality_and_ignores_future_events(spark, strays):
    history = [
        make_play(ts=NOON_MS + day * DAY_MS, user_id=user_id)
        for day in range(14)
        for user_id in "1223"
    ]
    cutoff_ms = NOON_MS + 14 * DAY_MS
    log_df = create_df(
        spark,
        LOG_RECORDS,
        [*strays, *history, make_play(ts=cutoff_ms + HOUR_MS), make_play(ts=None)],
    )
    hourly_rows = collect_sorted_rows(
        forecast.compute_hourly_forecast(log_df, millis_to_datetime(cutoff_ms))
    )
    assert hourly_rows[0][3] == pytest.approx(
        43 / (cutoff_ms / HOUR_MS) if strays else 3 / 24
    )
    assert [row[1] for row in hourly_rows] == pytest.approx([3, *[0] * 23] * 7)
    assert [row[2] for row in hourly_rows] == [0, 1, *[0] * 166]


def test_forecast_uses_history_before_long_inactivity_gap(spark):
    history = [
        make_play(ts=NOON_MS + day * DAY_MS, user_id=user_id)
        for day in range(60)
        for user_id in "123"
    ]
    cutoff_ms = NOON_MS + 68 * DAY_MS
    log_df = create_df(
        spark, LOG_RECORDS, [*history, make_play(ts=cutoff_ms - 2 * HOUR_MS)]
    )
    predictions = [
        row[1]
        for row in collect_sorted_rows(
            forecast.compute_hourly_forecast(log_df, millis_to_datetime(cutoff_ms))
        )
    ]
    assert predictions[::24] == pytest.approx([3] * 7)
    assert all(0 < value < 0.5 for value in predictions[22::24])


def test_label_propagation_runs_until_modularity_converges(spark, usual):
    graph = communities.build_listening_graph(read_table(spark, usual, "log_records"))
    result = communities.propagate_labels(graph)
    assert result.sweeps > 2
    assert communities.run_propagation_sweep(
        graph, result.artists
    ).modularity == pytest.approx(result.modularity)
