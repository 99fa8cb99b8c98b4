"""Tests for connected components and PageRank against pure-Python reference results."""

import random
from collections import Counter

import pytest

from playmart.analytics.jobs import song_transition_rank
from playmart.operators import graph
from tests.helpers import collect_sorted_rows, run_sql

SONG_TRANSITIONS_SQL = """
    SELECT song_id,
           lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY start_time, song_id)
    FROM (SELECT DISTINCT user_id, session_id, start_time, song_id FROM fact_songplays)
    WHERE COLUMNS(*) IS NOT NULL
"""


def reference_pagerank(
    nodes: set, edges: Counter, iterations: int, damping: float
) -> dict:
    out_weights = Counter()
    for (source, _), weight in edges.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - set(out_weights))
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in edges.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            n: (1 - damping) / len(nodes) + damping * contributions[n] for n in nodes
        }
    return scores


def test_connected_components_handles_long_chains_and_stars(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 130)),
        (7, 7),
        (99, 99),
    ]
    actual = dict(
        collect_sorted_rows(
            graph.connected_components(spark.createDataFrame(edges, "a int, b int"))
        )
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 130), 150], 100
    )


def test_pagerank_matches_reference_with_sharded_hubs(spark, monkeypatch):
    monkeypatch.setattr(graph, "_ROUTES_PER_SHARD", 4)
    rng = random.Random(3)
    edges = Counter(
        (rng.choice([0, 0, *range(12)]), rng.randrange(25)) for _ in range(120)
    )
    rows = [(source, target, weight) for (source, target), weight in edges.items()]
    edges_df = spark.createDataFrame(rows, "source long, target long, weight long")
    ranks_df = graph.pagerank(
        spark.range(30).toDF("node"), edges_df, iterations=6, damping=0.7
    )
    expected = reference_pagerank(set(range(30)), edges, 6, 0.7)
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(expected, rel=1e-12)


@pytest.mark.parametrize("dataset", ["usual", "awkward"])
def test_song_ranks_match_reference_after_twenty_iterations(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    transitions = collect_sorted_rows(run_sql(data_dir, SONG_TRANSITIONS_SQL))
    edges = Counter(
        transition
        for transition in transitions
        if transition[1] not in (None, transition[0])
    )
    expected = reference_pagerank(
        {song_id for song_id, _ in transitions}, edges, 20, 0.85
    )
    actual = dict(collect_sorted_rows(song_transition_rank(spark, data_dir)))
    assert actual == pytest.approx(expected, rel=1e-11)
    assert sum(actual.values()) == pytest.approx(1)
