"""Similarity and graph analyses of artists, songs and listeners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import hours_since_epoch
from playmart.functions.values import normalize_text, is_known, is_play
from playmart.operators.graph import connected_components, pagerank
from playmart.operators.joins import skew_join
from playmart.operators.sequences import with_next
from playmart.operators.similarity import find_nearest_neighbors, find_similar_pairs
from playmart.sources.events import filter_user_records
from playmart.storage.scratch import materialize


def filter_artist_plays(log_records: DataFrame) -> DataFrame:
    """Return plays that have an artist and a valid user, including those without a timestamp."""
    return filter_user_records(log_records).filter(
        is_play() & is_known(F.col("artist"))
    )


def related_artists(
    log_records: DataFrame, top_n: int = 10, min_shared_sessions: int = 2
) -> DataFrame:
    """Find each artist's most similar artists, by the fraction of their sessions containing both."""
    session_plays = filter_artist_plays(log_records).dropna(subset="session_id")
    artist_sessions = (
        session_plays.select("artist", "user_id", "session_id")
        .distinct()
        .select(
            F.col("artist").alias("owner"),
            F.struct("user_id", "session_id").alias("element"),
        )
    )
    neighbors = find_nearest_neighbors(artist_sessions, top_n, min_shared_sessions)
    return neighbors.toDF(
        "artist", "position", "related_artist", "shared_sessions", "similarity"
    )


def find_similar_listeners(log_records: DataFrame, min_artists: int = 5) -> DataFrame:
    """Find pairs of users whose played artists have a Jaccard similarity of at least 0.5."""
    user_artists = (
        filter_artist_plays(log_records).select("user_id", "artist").distinct()
    )
    pairs = find_similar_pairs(
        user_artists.toDF("owner", "element"), threshold=0.5, min_size=min_artists
    )
    return pairs.toDF("user_a", "user_b", "similarity")


def resolve_artist_identities(song_records: DataFrame, artists: DataFrame) -> DataFrame:
    """Group artist ids transitively by shared name, so that each artist can be counted once.

    Each id is linked only to the lowest id with the same name, which yields the same connected
    components as linking every pair.
    """
    name = F.col("artist_name")
    artist_names = (
        song_records.select("artist_id", name)
        .union(artists.select("artist_id", "name"))
        .filter(is_known(F.col("artist_id")))
        .select("artist_id", F.when(is_known(name), normalize_text(name)).alias("name"))
        .distinct()
    )
    valid_names = artist_names.filter(F.col("name") != "")
    min_id_per_name = valid_names.groupBy("name").agg(F.min("artist_id").alias("b"))
    edges = skew_join(valid_names, min_id_per_name, ["name"]).withColumnRenamed(
        "artist_id", "a"
    )
    components = connected_components(edges).toDF("artist_id", "group_id")

    artist_components = (
        artist_names.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
    )
    artist_groups = artist_components.withColumn(
        "group_id", F.coalesce("group_id", "artist_id")
    )
    group_sizes = artist_groups.groupBy("group_id").agg(
        F.count("*").alias("group_size")
    )
    return skew_join(artist_groups, group_sizes, ["group_id"]).select(
        *artist_groups.columns, "group_size"
    )


def compute_song_pagerank(
    songplays: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each played catalogue song over song-to-song transitions."""
    session_keys = ["user_id", "session_id"]
    order_by = ["start_time", "song_id"]
    plays = songplays.select(*session_keys, *order_by).dropna().distinct()
    hour_bucket = hours_since_epoch(F.col("start_time"))
    transitions = materialize(
        with_next(plays, session_keys, order_by, hour_bucket, "song_id", "target")
        .groupBy(F.col("song_id").alias("source"), "target")
        .agg(F.count("*").alias("weight")),
        "song-steps",
    )
    nodes = transitions.select(F.col("source").alias("node")).distinct()
    ranks = pagerank(nodes, transitions.filter("source != target"), iterations, damping)
    return ranks.toDF("song_id", "score")
