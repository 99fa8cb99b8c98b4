"""Tests for set, string and vector similarity against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.operators import edit_distance, similarity
from tests.helpers import collect_sorted_rows


@pytest.fixture(scope="module")
def sets() -> dict[int, set[int]]:
    """Return sets sampled from a few pools. Nearly all contain 0, and some are identical."""
    rng = random.Random(4)
    pools = [range(start, start + 9) for start in (1, 6, 20)]
    sampled_sets = {
        n: {0, *rng.sample(rng.choice(pools), rng.randint(0, 8))} for n in range(70)
    }
    return (
        sampled_sets
        | {70: set(range(200)), 71: {300}}
        | dict.fromkeys(range(80, 90), {0, 1, 2, 3})
    )


def create_sets_df(spark, sets):
    pairs = [
        (owner, element) for owner, elements in sets.items() for element in elements
    ]
    return spark.createDataFrame(pairs, "owner int, element int")


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize(("crowd_size", "giants"), [(1000, 10), (18, 10), (10, 3)])
def test_nearest_neighbors_are_exact_with_and_without_hot_keys(
    spark, sets, monkeypatch, crowd_size, giants
):
    monkeypatch.setattr(similarity, "_TILE_SIZE", 8)
    monkeypatch.setattr(similarity, "_GIANTS", giants)
    expected = []
    for owner, elements in sorted(sets.items()):
        candidates = [n for n in sets if n != owner and len(elements & sets[n]) >= 2]
        neighbors = sorted(candidates, key=lambda n: (-jaccard(elements, sets[n]), n))[
            :3
        ]
        for rank, n in enumerate(neighbors, start=1):
            expected.append(
                (owner, rank, n, len(elements & sets[n]), jaccard(elements, sets[n]))
            )
    neighbors_df = similarity.find_nearest_neighbors(
        create_sets_df(spark, sets), 3, 2, crowd_size
    )
    assert collect_sorted_rows(neighbors_df) == expected


def test_dominant_hot_key_among_many_does_not_cause_pair_explosion(spark, monkeypatch):
    pair_dfs = []
    original_fn = similarity._bucket_mates

    def capture_pairs(members_df):
        pair_dfs.append(original_fn(members_df))
        return pair_dfs[-1]

    monkeypatch.setattr(similarity, "_bucket_mates", capture_pairs)
    # All 900 sets contain element 0, and each has a unique (row, column) position in a grid.
    grid = {n: {0, 100 + n // 30, 200 + n % 30} for n in range(900)}
    actual = collect_sorted_rows(
        similarity.find_nearest_neighbors(
            create_sets_df(spark, grid), 1, 2, crowd_size=20
        )
    )
    expected_neighbors = {
        n: min(m for m in grid if len(grid[n] & grid[m]) == 2) for n in grid
    }
    assert actual == [
        (n, 1, neighbor, 2, 0.5) for n, neighbor in expected_neighbors.items()
    ]
    assert sum(df.count() for df in pair_dfs) < 900 * 900 / 10


@pytest.mark.parametrize("crowd_size", [1000, 3])
def test_similar_pairs_have_no_false_positives_and_high_recall(
    spark, sets, monkeypatch, crowd_size
):
    monkeypatch.setattr(similarity, "_TILE_SIZE", 8)
    eligible_owners = sorted(owner for owner in sets if len(sets[owner]) >= 3)
    scored_pairs = (
        (a, b, jaccard(sets[a], sets[b])) for a, b in combinations(eligible_owners, 2)
    )
    expected = {pair for pair in scored_pairs if pair[2] >= 0.5}
    pairs_df = similarity.find_similar_pairs(
        create_sets_df(spark, sets), 0.5, min_size=3, crowd_size=crowd_size
    )
    actual = collect_sorted_rows(pairs_df)
    assert len(actual) == len(set(actual) & expected) >= 0.99 * len(expected) > 100


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_strings_within_edit_distance_share_blocking_key(spark, edits):
    rng = random.Random(edits)
    words = {"".join(rng.choices("ab😀", k=rng.randint(0, 9))) for _ in range(300)}
    left_df = spark.createDataFrame([(word,) for word in words], "left string")
    right_df = left_df.toDF("right")
    segments_df = edit_distance.with_segments(left_df, "left", edits, "key")
    candidates_df = segments_df.join(
        edit_distance.with_probes(right_df, "right", edits, "key"), "key"
    )
    expected_df = left_df.join(right_df, F.levenshtein("left", "right") <= edits)
    assert set(collect_sorted_rows(expected_df)) <= set(
        collect_sorted_rows(candidates_df, "left", "right")
    )


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Return unit vectors clustered around 20 random directions."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(20, 8))[rng.integers(20, size=600)] + rng.normal(
        0, 0.3, (600, 8)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)
