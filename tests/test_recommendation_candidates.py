"""Tests that candidate pruning does not change the recommendations."""

import random
from collections import Counter

import pytest

from playmart.ml import recommend
from tests.helpers import collect_sorted_rows


def test_pruning_limits_candidates_and_preserves_top_n_for_diverse_histories(spark):
    rng = random.Random(3)
    songs = [(f"song {n}", f"band {n % 60}") for n in range(1500)]
    weights = [1 / (n + 5) for n in range(len(songs))]
    played_by_user = {
        user_id: set(rng.choices(songs, weights, k=60)) for user_id in range(100)
    }
    rows = [
        (user_id, *song_key)
        for user_id, played in played_by_user.items()
        for song_key in played
    ]
    listener_counts = Counter(row[1:] for row in rows)
    artist_counts = Counter(row[2] for row in rows)
    plays_df = spark.createDataFrame(rows, "user_id long, song string, artist string")

    candidates_df = recommend.generate_candidates(plays_df)
    assert candidates_df.count() < 100 * len(played_by_user)
    top_by_score, top_by_listeners = (
        collect_sorted_rows(recommend.best(candidates_df, by=metric))
        for metric in ("score", "listeners")
    )
    for user_id, played in played_by_user.items():
        user_artist_counts = Counter(artist for _, artist in played)
        scores = {
            song_key: count
            * (
                user_artist_counts[song_key[1]] / artist_counts[song_key[1]]
                + 30 / len(rows)
            )
            / (len(played) + 30)
            for song_key, count in listener_counts.items()
            if song_key not in played
        }
        popular_songs = sorted(
            scores, key=lambda song_key: (-listener_counts[song_key], song_key)
        )[:10]
        user_slice = slice(10 * user_id, 10 * user_id + 10)
        assert [row[4] for row in top_by_score[user_slice]] == pytest.approx(
            sorted(scores.values())[:-11:-1]
        )
        expected = [
            (*song_key, pytest.approx(scores[song_key])) for song_key in popular_songs
        ]
        assert [row[2:] for row in top_by_listeners[user_slice]] == expected
