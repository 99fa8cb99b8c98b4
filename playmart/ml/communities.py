"""Community detection by label propagation on the bipartite listener-artist graph.

With plain label propagation, the most popular artist's label takes over the graph. Here each node
takes the label with the highest edge weight *in excess of that expected from the label's size*.
These excesses sum to the bipartite modularity (Barber and Clark, Phys. Rev. E 80, 2009): the
fraction of weight within communities minus the fraction expected by chance. Listeners and artists
are updated alternately to prevent label oscillation.

Labels change in every sweep, so they are never broadcast: each broadcast would collect them on the
driver. Instead, artists and labels are encoded as integers until the end to keep shuffles small.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.analytics.relations import filter_artist_plays
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key
from playmart.operators.sequences import with_position
from playmart.session import run_concurrently
from playmart.storage.scratch import materialize, prompt_cleanup

# Modularity gains this small can come from floating-point summation order alone.
_FLOAT_TOLERANCE = 1e-12
_LINKS_PER_PIECE = 100_000


class BipartiteSide(NamedTuple):
    """Listener or artist nodes (member, weight, pieces) and their edges to each `neighbour`.

    A high-degree node's candidate labels are hashed into `pieces` buckets and scored in parallel.
    """

    members: DataFrame
    links: DataFrame


class BipartiteGraph(NamedTuple):
    """Both sides of the graph, and a `names` lookup (artist, number) numbered in name order."""

    listeners: BipartiteSide
    artists: BipartiteSide
    names: DataFrame


class Communities(NamedTuple):
    """The `label` of each listener and artist, with the modularity and the number of sweeps."""

    listeners: DataFrame
    artists: DataFrame
    modularity: float
    sweeps: int
    names: DataFrame


def build_listening_graph(log_records: DataFrame) -> BipartiteGraph:
    """Build the weighted listener-artist graph, including each node's weighted degree.

    Edge weights are log-scaled play counts, so that one heavily played artist doesn't dominate a
    listener's profile. They are normalized to sum to 1.
    """
    links = filter_artist_plays(log_records).groupBy("user_id", "artist")
    links = materialize(links.agg(F.log1p(F.count("*")).alias("weight")), "listening")
    names = with_position(links.select("artist").distinct(), [], ["artist"], "number")
    names = materialize(names, "artist-names")
    normalized_weight = (F.col("weight") / links.agg(F.sum("weight")).scalar()).alias(
        "weight"
    )
    links = materialize(
        _join_without_broadcast(links, names, "artist").select(
            "user_id", "number", normalized_weight
        ),
        "links",
    )
    endpoints = ["member", "neighbour"]
    directed_links = [
        links.toDF(*columns, "weight") for columns in (endpoints, endpoints[::-1])
    ]
    return BipartiteGraph(
        *run_concurrently(links.sparkSession, _build_side, directed_links), names
    )


def propagate_labels(graph: BipartiteGraph) -> Communities:
    """Propagate labels until modularity stops improving. Each artist's initial label is its id."""
    with prompt_cleanup(graph.names.sparkSession):
        best = run_propagation_sweep(
            graph, graph.artists.members.withColumn("label", F.col("member"))
        )
        while True:
            candidate = run_propagation_sweep(graph, best.artists, best.sweeps)
            if candidate.modularity <= best.modularity + _FLOAT_TOLERANCE:
                return best
            best = candidate


def run_propagation_sweep(
    graph: BipartiteGraph, artists: DataFrame, completed_sweeps: int = 0
) -> Communities:
    """Update listener labels from `artists`, then artist labels from the updated listeners."""
    listeners = _relabel(graph.listeners, artists)
    artists = _relabel(graph.artists, listeners)
    modularity = artists.agg(F.sum("excess")).first()[0] or 0.0
    return Communities(
        listeners, artists, modularity, completed_sweeps + 1, graph.names
    )


def members(communities: Communities) -> DataFrame:
    """Return each listener and artist with their community, its top artist and its size."""
    artists = _join_without_broadcast(
        communities.artists,
        communities.names.withColumnRenamed("number", "member"),
        "member",
    )
    all_members = communities.listeners.selectExpr(
        "'listener' AS member_type",
        "string(member) AS member",
        "label",
        "NULL AS weight",
    ).union(artists.select(F.lit("artist"), "artist", "label", "weight"))
    is_artist = F.col("member_type") == "artist"
    top_artist = F.min_by(
        "member", F.when(is_artist, F.struct(-F.col("weight"), "member"))
    )
    summary = all_members.groupBy("label").agg(
        top_artist.alias("leading_artist"),
        F.count_if(~is_artist).alias("community_listeners"),
        F.count_if(is_artist).alias("community_artists"),
    )
    labels = communities.names.selectExpr("number AS label", "artist AS community")
    enriched = _join_without_broadcast(
        all_members, _join_without_broadcast(summary, labels, "label"), "label"
    )
    return enriched.select("member_type", "member", "community", *summary.columns[1:])


def _build_side(links: DataFrame) -> BipartiteSide:
    totals = links.groupBy("member").agg(
        F.sum("weight").alias("weight"),
        F.ceil(F.count("*") / _LINKS_PER_PIECE).alias("pieces"),
    )
    totals = materialize(totals, "members")
    # Every sweep shuffles the edges by neighbour; this sort order improves shuffle compression.
    links = _join_without_broadcast(links, totals.drop("weight"), "member").orderBy(
        "neighbour", "weight", "member"
    )
    return BipartiteSide(totals, materialize(links, "side"))


def _relabel(side: BipartiteSide, neighbours: DataFrame) -> DataFrame:
    """Assign each node on one side the neighbour label that maximizes modularity."""
    label_sizes = neighbours.groupBy("label").agg(F.sum("weight").alias("size"))
    neighbour_labels = _join_without_broadcast(
        neighbours.selectExpr("member AS neighbour", "label"), label_sizes, "label"
    )
    bucket_keys = ["member", "piece"]
    # Sort by label so that repeated label and size values compress well in the shuffle.
    label_weights = (
        _join_without_broadcast(side.links, neighbour_labels, "neighbour")
        .withColumn("piece", F.pmod(F.hash("label"), "pieces"))
        .select("label", "size", "piece", "weight", "member")
        .sortWithinPartitions("label")
        .repartition(*bucket_keys)
        .groupBy(*bucket_keys, "label")
        .agg(F.sum("weight").alias("tie"), F.max("size").alias("size"))
    )
    bucket_ids = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    candidates = label_weights.join(
        side.members.withColumn("piece", bucket_ids).hint("shuffle_hash"), bucket_keys
    )
    excess = F.col("tie") - F.col("weight") * F.col("size")
    # Round so that ties are broken by label rather than by floating-point summation order.
    ordering = [F.round(excess / F.col("weight"), 10).desc(), "label"]
    best_labels = first_per_key(
        first_per_key(candidates, bucket_keys, ordering), ["member"], ordering
    )
    return materialize(
        best_labels.select("member", "label", "weight", excess.alias("excess")),
        "labels",
    )


def _join_without_broadcast(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Join to a `lookup` with one narrow row per key, without broadcasting either side."""
    return skew_join(rows, lookup.hint("shuffle_hash"), [key])
