"""Song recommendations based on each listener's artist affinity.

A song's score is P(artist | user) * P(song | artist). The first factor is the artist's share of
the songs that the user has heard, smoothed toward the artist's share among all users. The second
is the song's share of its artist's listeners.

The exact top N is found without scoring every user-song pair. Songs are ranked by listener count,
with one ranking per artist and one global ranking, keyed by `shelf`. If a user has heard k songs in
a ranking, its top N unheard songs are within the first k + N. Most of a user's rankings cannot beat
the score lower bound from their other rankings, and are pruned.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.keyed import top_n_per_key, union_all
from playmart.operators.partitions import get_shuffle_partitions
from playmart.operators.sequences import with_position
from playmart.storage.scratch import materialize

_USER_SONG_KEYS = ["user_id", "song", "artist"]
_ALL_SONGS_KEY = ""
_RANKS_PER_TASK = 10_000
_TOP_RANKS = 16
_FLOAT_TOLERANCE = 1e-9


def generate_candidates(
    plays: DataFrame, top_n: int = 10, prior: float = 30.0
) -> DataFrame:
    """Return scored unheard songs that include each user's `top_n` by score and by popularity.

    `prior` is the weight, in heard songs, of the global artist distribution in a user's affinity.
    """
    user_songs = materialize(plays.select(_USER_SONG_KEYS).distinct(), "heard")
    exploded = user_songs.withColumn(
        "shelf", F.explode(F.array("artist", F.lit(_ALL_SONGS_KEY)))
    )
    songs = exploded.groupBy("shelf", "song", "artist").agg(
        F.count("*").alias("listeners")
    )
    ranked = with_position(
        songs, ["shelf"], [F.desc("listeners"), "song", "artist"], "rank"
    )
    totals = exploded.groupBy("shelf").agg(F.count("*").alias("shelf_listeners"))
    rankings = materialize(skew_join(ranked, totals, ["shelf"]), "shelves")

    top_listener_counts = (
        rankings.filter(F.col("rank") <= _TOP_RANKS)
        .groupBy("shelf", "shelf_listeners")
        .agg(F.sort_array(F.collect_list("listeners"), asc=False).alias("top"))
    )
    heard_counts = exploded.groupBy("user_id", "shelf").agg(F.count("*").alias("known"))
    raw_affinity = F.when(
        _is_artist(), F.col("known") / F.col("shelf_listeners")
    ).otherwise(0.0)
    affinity = (raw_affinity + prior / max(user_songs.count(), 1)).alias("taste")
    affinities = skew_join(heard_counts, top_listener_counts, ["shelf"]).select(
        *heard_counts.columns, "top", affinity
    )

    # Split the rank ranges of very active users across tasks to avoid skew.
    depth = F.col("depth")
    first_rank = F.col("first_rank")
    last_rank = F.least(first_rank + _RANKS_PER_TASK - 1, depth)
    candidate_ranks = (
        _compute_rank_cutoffs(materialize(affinities, "tastes"), rankings, top_n)
        .withColumn(
            "first_rank", F.explode(F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_TASK)))
        )
        .repartition(get_shuffle_partitions(plays), "user_id", "shelf", "first_rank")
        .withColumn("rank", F.explode(F.sequence(first_rank, last_rank)))
    )
    weight = F.col("listeners") * F.col("taste")
    unheard = (
        lookup_join(candidate_ranks, rankings, ["shelf", "rank"], "inner")
        .groupBy(_USER_SONG_KEYS)
        .agg(F.max(weight).alias("weight"), F.max("listeners").alias("listeners"))
        .join(user_songs, _USER_SONG_KEYS, "left_anti")
    )
    score = (F.col("weight") / (F.col("count") + prior)).alias("score")
    scored = skew_join(unheard, user_songs.groupBy("user_id").count(), ["user_id"])
    return materialize(
        scored.select(*_USER_SONG_KEYS, score, "listeners"), "candidates"
    )


def best(scored: DataFrame, top_n: int = 10, by: str = "score") -> DataFrame:
    """Return each user's `top_n` by `score`, or by `listeners` for the popularity baseline."""
    ranked = top_n_per_key(scored, ["user_id"], [F.desc(by), "song", "artist"], top_n)
    return ranked.select("user_id", "position", "song", "artist", "score")


def count_hits(
    holdout_plays: DataFrame, **recommendations: DataFrame
) -> dict[str, int]:
    """Count the recommendations in each named list that the user played in `holdout_plays`."""
    combined = union_all(
        df.withColumn("list", F.lit(name)) for name, df in recommendations.items()
    )
    hits = combined.join(
        holdout_plays.select(_USER_SONG_KEYS).distinct(), _USER_SONG_KEYS, "left_semi"
    )
    counts = hits.agg(
        *(F.count_if(F.col("list") == name).alias(name) for name in recommendations)
    )
    return counts.first().asDict()


def _compute_rank_cutoffs(
    affinities: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Return (user_id, shelf, taste, depth), where `depth` is the last rank that must be scanned.

    A song's weight is its listener count times the user's affinity (`taste`) for the ranking. `top`
    holds the ranking's highest listener counts. If the user has heard k of an artist's songs
    (`known`), the weight at rank k + 1 is a lower bound for the best unheard one. Songs below the
    lower bounds of `top_n` artists are pruned, unless they are among the most popular overall.
    """
    max_depth = F.col("known") + top_n
    min_weight = (F.get("top", F.col("known").cast("int")) * F.col("taste")).alias(
        "least_weight"
    )
    lower_bounds = (
        affinities.filter(_is_artist()).select("user_id", min_weight).dropna()
    )
    top_bounds = top_n_per_key(
        lower_bounds, ["user_id"], [F.desc("least_weight")], top_n
    )
    global_cutoffs = affinities.filter(~_is_artist()).select(
        "user_id", max_depth.alias("rank")
    )
    global_ranking = rankings.filter(~_is_artist()).selectExpr(
        "rank", "listeners AS least_listeners"
    )
    thresholds = (
        top_bounds.filter(F.col("position") == top_n)
        .join(lookup_join(global_cutoffs, global_ranking, ["rank"], "inner"), "user_id")
        .select("user_id", "least_weight", "least_listeners")
    )

    def is_candidate(listeners: Column) -> Column:
        meets_bound = listeners * F.col("taste") >= F.col("least_weight") * (
            1 - _FLOAT_TOLERANCE
        )
        return (
            F.isnull("least_weight")
            | meets_bound
            | (listeners >= F.col("least_listeners"))
        )

    num_candidates = F.size(F.filter("top", is_candidate))
    depth = F.least(
        max_depth, F.when(num_candidates < _TOP_RANKS, num_candidates)
    ).alias("depth")
    bounded = skew_join(affinities, thresholds, ["user_id"], "left")
    return bounded.select("user_id", "shelf", "taste", depth).filter("depth > 0")


def _is_artist() -> Column:
    return F.col("shelf") != _ALL_SONGS_KEY
