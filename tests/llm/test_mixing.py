"""Tests for source mixing: target entropy, epoch limit and per-source token quotas."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.llm.mixing import MixtureConfig, mix_sources, compute_source_weights
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    with_clashing_columns,
)

SOURCE_SIZES = {"web": 2000, "books": 500, "code": 300, None: 200}
SMALL_BLOCK_MIX = MixtureConfig(entropy=0.95, max_epochs=4, block_tokens=400)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    rows = (
        (n, "word " * rng.randrange(40), "en", source)
        for n, source in enumerate(sources)
    )
    return create_documents_df(spark, rows)


@pytest.fixture(scope="module")
def mixture(docs):
    return mix_sources(docs, SMALL_BLOCK_MIX).toArrow()


def collect_source_weights(docs, config: MixtureConfig) -> dict:
    return {row.source: row for row in compute_source_weights(docs, config).collect()}


def normalized_entropy(sources: dict) -> float:
    return -sum(
        row.weight * math.log(row.weight, len(sources)) for row in sources.values()
    )


def test_sampling_exponent_achieves_target_entropy(docs):
    sources = collect_source_weights(docs, SMALL_BLOCK_MIX)
    assert normalized_entropy(sources) == pytest.approx(0.95)
    web, code = sources["web"], sources["code"]
    assert web.weight / code.weight == pytest.approx(
        (web.tokens / code.tokens) ** web.exponent
    )
    assert sum(row.weight for row in sources.values()) == pytest.approx(1)


def test_max_epochs_overrides_target_entropy(docs):
    sources = collect_source_weights(docs, MixtureConfig(entropy=1, max_epochs=1.5))
    assert max(row.quota / row.tokens for row in sources.values()) == pytest.approx(
        1.5, abs=1e-3
    )
    assert normalized_entropy(sources) < 0.95
    with pytest.raises(ValueError, match="epochs"):
        collect_source_weights(docs, MixtureConfig(max_epochs=1.5, budget=10**9))


def test_skips_reweighting_when_target_entropy_is_already_met(docs):
    assert all(
        row.quota == row.tokens
        for row in collect_source_weights(docs, MixtureConfig(entropy=0.1)).values()
    )


def test_each_source_fills_quota_and_completes_epoch_before_repeating(docs, mixture):
    sampled_rows = collect_sorted_rows(mixture, "source", "doc_id", "epoch", "n_tokens")
    assert len({row[1:3] for row in sampled_rows}) == len(sampled_rows)
    for source, allocation in collect_source_weights(docs, SMALL_BLOCK_MIX).items():
        source_rows = [row for row in sampled_rows if row[0] == source]
        assert 0 <= allocation.quota - sum(row[3] for row in source_rows) < 40
        docs_per_epoch = Counter(row[2] for row in source_rows)
        assert all(
            docs_per_epoch[epoch] == SOURCE_SIZES[source]
            for epoch in range(max(docs_per_epoch))
        )
    assert max(epoch for _, _, epoch, _ in sampled_rows) == 2


def test_training_order_interleaves_sources(mixture):
    sorted_rows = collect_sorted_rows(mixture, "step", "slot", "source", "n_tokens")
    assert len({row[:2] for row in sorted_rows}) == len(sorted_rows)

    def web_token_share(rows: list[tuple]) -> float:
        return sum(row[3] for row in rows if row[2] == "web") / sum(
            row[3] for row in rows
        )

    assert web_token_share(sorted_rows[: len(sorted_rows) // 3]) == pytest.approx(
        web_token_share(sorted_rows), abs=0.04
    )


def test_sampling_depends_on_seed_not_query_plan(docs, mixture, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_same_rows(mix_sources(docs.repartition(3), SMALL_BLOCK_MIX), mixture)
    reseeded_df = mix_sources(docs, MixtureConfig(0.95, 4, block_tokens=400, seed=1))
    assert collect_sorted_rows(reseeded_df, "doc_id") != collect_sorted_rows(
        mixture, "doc_id"
    )


def test_samples_single_source_edge_case_rows_once_per_epoch(spark):
    rows = [(None, None), (1, ""), (1, "a b"), (1, "a b"), (2, "long " * 200_000)]
    docs = with_clashing_columns(create_documents_df(spark, rows), "epoch", "Step")
    result = mix_sources(docs, MixtureConfig(budget=10), tokens=F.lit(None)).toArrow()
    assert Counter(collect_sorted_rows(result, "doc_id", "text", "epoch")) == Counter(
        (*row, epoch) for row in rows for epoch in (0, 1)
    )
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_documents_df(spark, [])).isEmpty()
