"""Temperature-based source sampling, which prevents large sources from dominating the mixture.

A source's weight is its token share raised to an exponent: 1 preserves the original distribution
and 0 makes it uniform. The weights split a token budget into per-source quotas. Each source's
documents are hashed into blocks, which are reshuffled every epoch and consumed until the quota is
reached. A document is therefore repeated only after all others in its source have been sampled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.documents import pack_documents
from playmart.llm.ordering import with_exclusive_running_sum
from playmart.operators.joins import lookup_join
from playmart.storage.scratch import materialize, work_tables

_ADDED_COLUMNS = ["n_tokens", "epoch", "step", "slot"]
_BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling targets and limits for a data mixture.

    The source distribution is flattened until its entropy is `entropy` times that of a uniform
    distribution, subject to no source exceeding `max_epochs` epochs. `budget` is the number of
    tokens to sample and defaults to the corpus token count.
    """

    entropy: float = 0.98
    max_epochs: float = 2.0
    budget: int | None = None
    block_tokens: int = 1 << 16
    seed: int = 0


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample `docs` (doc_id, text, source), returning a full row each time a document is sampled.

    Adds or overwrites `n_tokens`, `epoch` (zero-based), and the training order columns `step` and
    `slot`. `step` is the block's position in the mixture, where sources are evenly interleaved, and
    `slot` is the document's position in that block. Documents are never truncated, so a source may
    fall short of its quota by less than one document. `tokens` is the document length expression
    and defaults to the word count plus an end-of-document token.

    Every document counts as at least one token, even if its text is null or empty. A null source
    is treated as a separate source. Each row is a document, even with a null or duplicate id. The
    sample depends only on the input rows and the seed. Empty input returns no rows.
    """
    packed_docs = _pack_with_token_counts(docs, config, tokens)
    with work_tables(docs.sparkSession) as store:
        token_counts = store(packed_docs.drop("doc"))
        source_quotas = materialize(
            _compute_quotas(store(_count_tokens_by_source(token_counts)), config),
            "sources",
        )
        blocks = _assign_blocks(token_counts, source_quotas, token_counts).groupBy(
            "source", "block", "tokens", "quota"
        )
        epoch_blocks = store(
            _permute_blocks(blocks.agg(F.sum("n_tokens").alias("size")), config.seed)
        )
        steps = with_exclusive_running_sum(
            store(_filter_within_quota(epoch_blocks)),
            "step",
            F.lit(1),
            ["progress", "source"],
        )
        steps = materialize(
            steps.select("source", "block", "epoch", "step", "room"), "steps"
        )

    block_window = Window.partitionBy("source", "block").orderBy("draw")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _assign_blocks(packed_docs, source_quotas, token_counts)
        .withColumn("slot", F.row_number().over(block_window) - 1)
        .withColumn("used", F.sum("n_tokens").over(running_window))
        .join(steps, ["source", "block"])
        .filter("used <= room")
        .select(F.col("doc").dropFields(*_ADDED_COLUMNS).alias("doc"), *_ADDED_COLUMNS)
        .select("doc.*", *_ADDED_COLUMNS)
    )


def compute_source_weights(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return the (source, tokens, exponent, weight, quota) that `mix_sources` would use."""
    source_totals = materialize(
        _count_tokens_by_source(_pack_with_token_counts(docs, config, tokens)),
        "sources",
    )
    return _compute_quotas(source_totals, config).select(
        "source.source", "tokens", "exponent", "weight", "quota"
    )


def _pack_with_token_counts(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    if tokens is None:
        tokens = F.regexp_count("text", F.lit(r"\S+")) + 1
    return pack_documents(
        docs,
        source=F.struct("source"),
        n_tokens=F.greatest(tokens.cast("long"), F.lit(1)),
        draw=F.xxhash64(F.lit(config.seed), "doc_id", "text"),
    )


def _count_tokens_by_source(docs: DataFrame) -> DataFrame:
    return docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens"))


def _compute_quotas(source_totals: DataFrame, config: MixtureConfig) -> DataFrame:
    # Safe to collect: any number of sources totaling n tokens have < sqrt(2n) distinct sizes.
    histogram = sorted(source_totals.groupBy("tokens").count().collect()) or [
        (config.budget or 1, 1)
    ]
    sizes, counts = np.array(histogram, float).T
    budget = float(sizes @ counts if config.budget is None else config.budget)
    exponent = _solve_exponent(sizes, counts, budget, config)
    weight = F.pow("tokens", exponent) / float(sizes**exponent @ counts)
    return source_totals.select(
        "*",
        F.lit(exponent).alias("exponent"),
        weight.alias("weight"),
        F.round(weight * budget).cast("long").alias("quota"),
        F.ceil(F.col("tokens") / config.block_tokens).alias("blocks"),
    )


def _solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: float, config: MixtureConfig
) -> float:
    """Return the largest exponent meeting the entropy target, raised if the epoch limit requires.

    `counts[i]` is the number of sources with `sizes[i]` tokens. Both the entropy and the maximum
    epoch count decrease as the exponent increases.
    """
    if budget > config.max_epochs * (sizes @ counts):
        raise ValueError(
            f"{budget:.0f} tokens take more than {config.max_epochs} epochs."
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ counts
        )
        return entropy >= config.entropy * np.log(counts.sum())

    def is_within_epoch_limit(exponent: float) -> bool:
        return (compute_weights(exponent) * budget / sizes).max() <= config.max_epochs

    return max(
        _bisect(meets_entropy_target, 0.0, 1.0),
        _bisect(is_within_epoch_limit, 1.0, 0.0),
    )


def _bisect(predicate: Callable[[float], bool], start: float, target: float) -> float:
    """Return the value closest to `target` satisfying `predicate`, which must hold at `start`."""
    if predicate(target):
        return target
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (start + target) / 2
        start, target = (midpoint, target) if predicate(midpoint) else (start, midpoint)
    return start


def _assign_blocks(
    docs: DataFrame, source_quotas: DataFrame, token_counts: DataFrame
) -> DataFrame:
    docs_with_quotas = lookup_join(
        docs, source_quotas, ["source"], sampled=token_counts
    )
    return docs_with_quotas.withColumn("block", F.pmod("draw", "blocks"))


def _permute_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Repeat each block per full or partial epoch of its source, with a random sort key `turn`."""
    epoch = F.explode(F.expr("sequence(0, int((quota - 1) div tokens))")).alias("epoch")
    epoch_blocks = blocks.filter("quota > 0").select("*", epoch)
    return epoch_blocks.withColumn(
        "turn", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )


def _filter_within_quota(epoch_blocks: DataFrame) -> DataFrame:
    """Keep blocks that start within their source's quota.

    Adds `room`, the quota remaining before the block, and `progress`, the fraction of quota used.
    """
    order_by = ["epoch", "turn", "block"]
    running_totals = with_exclusive_running_sum(
        epoch_blocks, "drawn", F.col("size"), order_by, within=["source"]
    )
    return (
        running_totals.withColumn("room", F.col("quota") - F.col("drawn"))
        .filter("room > 0")
        .withColumn("progress", F.expr("(drawn + least(size, room) / 2) / quota"))
    )
