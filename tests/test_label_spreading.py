"""Test that a label propagation sweep avoids broadcasts and can split high-degree nodes."""

import random

import pytest

from playmart.ml import communities
from playmart.schemas import LOG_RECORDS
from playmart.storage.scratch import materialize
from tests.helpers import get_executed_plan, create_df, make_play, collect_sorted_rows


def test_sweep_avoids_broadcasts_and_is_unaffected_by_node_splitting(
    spark, monkeypatch
):
    rng = random.Random(1)
    pairs = [(rng.randrange(1, 20), rng.choice("abcdefgh")) for _ in range(200)]
    logs_df = create_df(
        spark,
        LOG_RECORDS,
        [make_play(user_id=str(user_id), artist=artist) for user_id, artist in pairs],
    )
    unsplit_graph = communities.build_listening_graph(logs_df)
    monkeypatch.setattr(communities, "_LINKS_PER_PIECE", 3)
    split_graph = communities.build_listening_graph(logs_df)
    plans = []

    def capture_plan_and_materialize(df, label):
        plans.append(get_executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(communities, "materialize", capture_plan_and_materialize)
    unsplit_result, split_result = (
        communities.run_propagation_sweep(
            graph, graph.artists.members.selectExpr("*", "member AS label")
        )
        for graph in (unsplit_graph, split_graph)
    )
    assert plans and not any("Broadcast" in plan for plan in plans)
    assert collect_sorted_rows(
        unsplit_result.artists, "member", "label"
    ) == collect_sorted_rows(split_result.artists, "member", "label")
    assert unsplit_result.modularity == pytest.approx(split_result.modularity)
