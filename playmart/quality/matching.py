"""Match rates, mismatch diagnostics and fuzzy matching between plays and the song catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_where
from playmart.functions.clock import to_local_timestamp
from playmart.functions.values import (
    first_matching_label,
    normalize_text,
    is_finite,
    is_known,
    is_play,
    nan_to_null,
)
from playmart.operators import edit_distance
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key
from playmart.plans.catalog import MATCH_KEY, build_dimension_lookup
from playmart.plans.staging import drop_empty_song_ids
from playmart.schemas import ARRIVAL_COLUMNS
from playmart.storage.scratch import materialize


def compute_match_rate(
    log_records: DataFrame,
    song_records: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
) -> DataFrame:
    """Count daily plays matching delivered songs, stored songs or either, with the match rate."""
    catalog_keys = (
        _select_delivered_songs(song_records)
        .select(*MATCH_KEY, F.lit(True).alias("delivered"))
        .union(build_dimension_lookup(songs, artists).select(*MATCH_KEY, F.lit(False)))
        .groupBy(*MATCH_KEY)
        .agg(
            F.bool_or("delivered").alias("delivered"),
            (~F.bool_and("delivered")).alias("stored"),
        )
    )
    play_counts = (
        _filter_plays(log_records)
        .groupBy(
            F.to_date(to_local_timestamp(F.col("ts"))).alias("play_date"), *MATCH_KEY
        )
        .count()
        .dropna(subset="play_date")
    )
    return (
        skew_join(play_counts, catalog_keys, MATCH_KEY, "left")
        .groupBy("play_date")
        .agg(
            F.sum("count").alias("plays"),
            sum_where(F.col("delivered")).alias("in_delivery"),
            sum_where(F.col("stored")).alias("in_warehouse"),
            sum_where(F.col("delivered") | F.col("stored")).alias("in_either"),
        )
        .withColumn("match_rate", F.col("in_either") / F.col("plays"))
    )


def classify_unmatched_songs(
    log_records: DataFrame, song_records: DataFrame
) -> DataFrame:
    """Classify played songs not found in the delivered catalog by their closest partial match."""
    normalized = {
        "loose_song": normalize_text(F.col("song")),
        "loose_artist": normalize_text(F.col("artist")),
    }
    songs = _select_delivered_songs(song_records).withColumns(normalized)
    unmatched = (
        _count_plays_by_match_key(log_records)
        .join(songs.select(*MATCH_KEY).distinct(), list(MATCH_KEY), "left_anti")
        .groupBy("song", "artist", F.isnull("length").alias("no_length"))
        .agg(F.sum("plays").alias("plays"))
        .withColumns(normalized)
    )
    partial_match_keys = {
        "length_differs": ["song", "artist"],
        "spelling": list(normalized),
        "other_artist": ["song"],
    }
    for name, keys in partial_match_keys.items():
        catalog_keys = songs.select(keys).distinct().withColumn(name, F.lit(True))
        unmatched = skew_join(unmatched, catalog_keys, keys, "left")
    reason = first_matching_label(
        {
            "incomplete": F.isnull("song") | F.isnull("artist") | F.col("no_length"),
            **{name: F.col(name) for name in partial_match_keys},
            "unknown_title": F.lit(True),
        }
    )
    per_reason = unmatched.groupBy("song", "artist", reason.alias("reason"))
    return per_reason.agg(F.sum("plays").alias("plays"))


def find_ambiguous_keys(song_records: DataFrame, log_records: DataFrame) -> DataFrame:
    """Return match keys with multiple song ids, the id each load selects, and play counts."""
    ambiguous_keys = (
        _select_delivered_songs(song_records)
        .dropna(subset=MATCH_KEY)
        .groupBy(*MATCH_KEY)
        .agg(
            F.count_distinct("song_id").alias("song_ids"),
            F.min_by("song_id", F.struct(*ARRIVAL_COLUMNS)).alias("first_song_id"),
            F.min("song_id").alias("lowest_song_id"),
        )
        .filter(F.col("song_ids") > 1)
    )
    return (
        ambiguous_keys.join(
            _count_plays_by_match_key(log_records), list(MATCH_KEY), "left"
        )
        .fillna(0, "plays")
        .withColumnsRenamed(
            {"song": "title", "artist": "artist_name", "length": "duration"}
        )
    )


def diff_lookups(
    log_records: DataFrame, delivery_lookup: DataFrame, dim_lookup: DataFrame
) -> DataFrame:
    """Return played songs that the two lookups resolve differently, or that only one resolves."""
    comparison = _count_plays_by_match_key(log_records)
    for name, lookup in (
        ("delivery_song_id", delivery_lookup),
        ("dimension_song_id", dim_lookup),
    ):
        song_ids = lookup.select(*MATCH_KEY, F.col("song_id").alias(name))
        comparison = comparison.join(song_ids, list(MATCH_KEY), "left")
    return comparison.filter("delivery_song_id IS DISTINCT FROM dimension_song_id")


def find_artist_conflicts(song_records: DataFrame) -> DataFrame:
    """Return artists with conflicting names or locations, and the value that a load keeps."""
    records = nan_to_null(drop_empty_song_ids(song_records)).dropna(subset="artist_id")
    value_counts = (
        records.unpivot(
            ["artist_id", *ARRIVAL_COLUMNS],
            ["artist_name", "artist_location"],
            "attribute",
            "value",
        )
        .groupBy("artist_id", "attribute", "value")
        .agg(
            F.count("*").alias("records"),
            F.min(F.struct(*ARRIVAL_COLUMNS)).alias("arrival"),
        )
    )
    frequency_order = F.struct(-F.col("records"), F.isnull("value"), "value")
    return (
        value_counts.groupBy("artist_id", "attribute")
        .agg(
            F.count("*").alias("variants"),
            F.min_by("value", "arrival").alias("kept_value"),
            F.min_by("value", frequency_order).alias("commonest_value"),
            (F.sum("records") - F.min_by("records", "arrival")).alias(
                "differing_records"
            ),
        )
        .filter(F.col("variants") > 1)
    )


def find_fuzzy_matches(
    log_records: DataFrame,
    song_records: DataFrame,
    max_edits: int = 2,
    max_seconds: float = 2.0,
) -> DataFrame:
    """Match each distinct played song to the closest delivered song by the same artist, if any.

    Case and padding are ignored. Titles may differ by up to `max_edits` edits and durations by up
    to `max_seconds`. Blocking on artist, duration bucket and title segment avoids comparing all
    pairs of titles, even for an artist with a third of the catalog. Few of a play's many probes
    match, so they are semi-joined as hashes first to avoid shuffling text with each probe.
    """
    normalized = {
        "title": normalize_text(F.col("song")),
        "act": normalize_text(F.col("artist")),
    }
    is_complete = (
        F.isnotnull("song") & F.isnotnull("artist") & is_finite(F.col("length"))
    )
    plays = _count_plays_by_match_key(log_records).filter(is_complete)
    plays = materialize(
        plays.withColumn("id", F.monotonically_increasing_id()), "played-songs"
    )
    catalog = materialize(
        _select_delivered_songs(song_records)
        .filter(is_complete)
        .withColumns(normalized)
        .groupBy(
            "act",
            F.col("title").alias("listed_title"),
            F.col("length").alias("duration"),
        )
        .agg(F.min("song_id").alias("song_id")),
        "listed-songs",
    )

    # Index each song in every duration bucket that its tolerance range overlaps (at most two).
    tolerance = max_seconds + 0.001

    def to_bucket(seconds: Column) -> Column:
        return F.floor(seconds / (4 * tolerance))

    duration = F.col("duration")
    blocking_key = F.xxhash64("act", "band", "piece").alias("slot")
    buckets = F.sequence(
        to_bucket(duration - tolerance), to_bucket(duration + tolerance)
    )
    catalog_index = (
        catalog.withColumn("band", F.explode(buckets))
        .transform(edit_distance.with_segments, "listed_title", max_edits, "piece")
        .select(blocking_key, *catalog.columns)
    )
    normalized_plays = plays.withColumns(normalized).select(
        "id", "act", "title", "length"
    )
    matched_keys = (
        normalized_plays.withColumn("band", to_bucket(F.col("length")))
        .transform(edit_distance.with_probes, "title", max_edits, "piece")
        .select(blocking_key, "id")
        .join(catalog_index.select("slot").hint("merge"), "slot", "left_semi")
        .groupBy("id")
        .agg(F.collect_set("slot").alias("slots"))
    )
    # Force a sort-merge join. Spark estimates the size of `catalog_index` from the unexploded
    # catalog, which is several times smaller, and would otherwise broadcast it.
    candidates = (
        normalized_plays.join(matched_keys, "id")
        .withColumn("slot", F.explode("slots"))
        .join(catalog_index.hint("merge"), ["slot", "act"])
        .withColumn("gap", F.abs(duration - F.col("length")))
        .filter(F.col("gap") <= max_seconds)
        .withColumn("edits", F.levenshtein("title", "listed_title", max_edits))
        .filter(F.col("edits") >= 0)
    )
    best_matches = first_per_key(candidates, ["id"], ["edits", "gap", "song_id"])
    return plays.join(best_matches.select("id", "song_id", "edits"), "id", "left").drop(
        "id"
    )


def _filter_plays(log_records: DataFrame) -> DataFrame:
    return nan_to_null(log_records.filter(is_play()), *MATCH_KEY)


def _count_plays_by_match_key(log_records: DataFrame) -> DataFrame:
    """Count plays per match key. Aggregating before joins avoids skew from popular songs."""
    return (
        _filter_plays(log_records).groupBy(*MATCH_KEY).agg(F.count("*").alias("plays"))
    )


def _select_delivered_songs(song_records: DataFrame) -> DataFrame:
    """Return delivered songs that have an id, with columns renamed to match the log schema."""
    renames = {"title": "song", "artist_name": "artist", "duration": "length"}
    songs = song_records.filter(is_known(F.col("song_id"))).withColumnsRenamed(renames)
    return nan_to_null(songs, *MATCH_KEY)
