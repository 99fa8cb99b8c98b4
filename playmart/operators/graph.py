"""Iterative graph algorithms, checkpointed to limit recomputation after an executor is lost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import skew_join
from playmart.operators.keyed import union_all
from playmart.operators.partitions import estimate_partition_count
from playmart.storage.scratch import cached, materialize

_ROUTES_PER_SHARD = 30_000
_CHECKPOINT_INTERVAL = 5


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, component) for edges (a, b), using each component's minimum node as its ID.

    The minimum node itself is omitted. Large-star and small-star steps (Kiveris et al., SoCC 2014)
    converge in a logarithmic number of iterations even on long chains, and never grow the edge count.
    """
    oriented_df = edges_df.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    edges_df = materialize(oriented_df.filter("high != low").distinct(), "edges")
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)), "edges")
    return edges_df.toDF("node", "component")


def pagerank(
    nodes_df: DataFrame, links_df: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute PageRank as (node, score) from distinct nodes and their links (source, target, weight).

    Dangling nodes distribute their score uniformly over all nodes. Transitions are partitioned once,
    with high-degree nodes split across several shards; each iteration then shuffles only the scores.
    """
    transitions_df = materialize(
        _build_transitions(nodes_df, links_df, damping), "routes"
    )
    # The pool vertex's outgoing transitions provide the uniform initial scores.
    scores_df = transitions_df.filter(_is_pool("source")).selectExpr(
        "target", "shards", "share AS score"
    )
    partitioned_df = transitions_df.repartition(
        estimate_partition_count(transitions_df, _ROUTES_PER_SHARD), "source", "shard"
    )
    with cached(
        partitioned_df.sortWithinPartitions("source", "shard")
    ) as partitioned_df:
        # Populate the cache: Spark only knows its partitioning once it has been computed.
        partitioned_df.count()
        for iteration in range(1, iterations + 1):
            scores_df = (
                scores_df.withColumnRenamed("target", "source")
                .selectExpr(
                    "source", "explode(sequence(0, shards - 1)) AS shard", "score"
                )
                .join(partitioned_df.hint("shuffle_merge"), ["source", "shard"])
                .groupBy("target", "shards")
                .agg(F.expr("sum(score * share) AS score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores_df = materialize(scores_df, "scores")
    return scores_df.filter(~_is_pool("target")).select("target.node", "score")


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed("high", "low")
    joined_df = skew_join(edges_df, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(edges_df, _get_min_neighbours(edges_df), ["high"])
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("high", "low")).alias("end", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("edges")
    )
    return degrees_df.filter("end = 0 AND edges > 1").isEmpty()


def _build_transitions(
    nodes_df: DataFrame, links_df: DataFrame, damping: float
) -> DataFrame:
    """Build the transition matrix as (source, shard, target, shards, share) rows.

    A virtual vertex, the pool, holds the teleport and dangling-node mass to redistribute uniformly.
    Any score that a node receives but won't propagate along its links is also credited to the pool.
    Each iteration is therefore one join and one grouped sum, with no global aggregate. `shards` is
    the target's shard count.
    """
    pool = _vertex(F.lit(None).cast(nodes_df.schema["node"].dataType))
    pool_edges_df = nodes_df.select(pool, _vertex(F.col("node")), F.lit(1.0))
    link_edges_df = links_df.select(
        _vertex(F.col("source")), _vertex(F.col("target")), "weight"
    )
    edges_df = pool_edges_df.union(link_edges_df).toDF("source", "target", "weight")
    num_shards = F.ceil(F.count("*") / _ROUTES_PER_SHARD).cast("int").alias("shards")
    source_stats_df = edges_df.groupBy("source").agg(
        F.sum("weight").alias("total"), num_shards
    )
    source_stats_df = materialize(source_stats_df, "senders")

    source_damping = F.when(_is_pool("source"), 1.0).otherwise(damping)
    to_nodes_df = skew_join(edges_df, source_stats_df, ["source"]).select(
        "source",
        F.pmod(F.hash("target"), "shards").alias("shard"),
        "target",
        (source_damping * F.col("weight") / F.col("total")).alias("share"),
    )
    target_shards_df = source_stats_df.select(F.col("source").alias("target"), "shards")
    to_nodes_df = skew_join(to_nodes_df, target_shards_df, ["target"], "left")

    teleport_probability = F.when(F.isnull("shards"), 1.0).otherwise(1 - damping)
    to_pool_df = to_nodes_df.groupBy("source", "shard").agg(
        F.sum(F.col("share") * teleport_probability).alias("share")
    )
    to_pool_df = to_pool_df.withColumns(
        {"target": pool, "shards": nodes_df.agg(num_shards).scalar()}
    )
    return union_all([to_nodes_df.fillna(1, "shards"), to_pool_df])


def _vertex(node: Column) -> Column:
    """Wrap a node in a struct so that the pool's null ID matches itself in a join."""
    return F.struct(node.alias("node"))


def _is_pool(vertex_col: str) -> Column:
    return F.isnull(f"{vertex_col}.node")
