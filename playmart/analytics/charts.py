"""Rankings of songs and artists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import week_start
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.keyed import top_n_per_key
from playmart.sources.events import filter_plays_with_song_and_artist
from playmart.storage.scratch import materialize

_SKETCH_GROUPS = 64


def build_weekly_chart(songplays: DataFrame, top_n: int = 15) -> DataFrame:
    """Return each week's most played songs, with listener counts and the previous week's rank.

    The previous rank may be far outside the top N. It is computed by counting higher-ranked songs,
    which avoids sorting all of that week's songs.
    """
    week_song_keys = ["week_start", "song", "artist"]
    plays = (
        songplays.select("start_time", "user_id", "song", "artist").dropna().distinct()
    )
    weekly_counts = materialize(
        plays.withColumn("week_start", week_start(F.col("start_time")))
        .groupBy(week_song_keys)
        .agg(
            F.count("*").alias("plays"), F.count_distinct("user_id").alias("listeners")
        ),
        "weekly-plays",
    )
    chart = top_n_per_key(
        weekly_counts, ["week_start"], [F.desc("plays"), "song", "artist"], top_n
    )

    sort_key = F.struct((-F.col("plays")).alias("fewer_plays"), "song", "artist")
    prev_week_keys = chart.select(
        F.date_sub("week_start", 7).alias("week_start"), "song", "artist"
    )
    entries = (
        weekly_counts.join(prev_week_keys, week_song_keys, "left_semi")
        .groupBy("week_start")
        .agg(F.collect_list(sort_key).alias("entries"), F.max(sort_key).alias("lowest"))
    )
    prev_ranks = (
        lookup_join(
            weekly_counts,
            materialize(entries, "chart-entries"),
            ["week_start"],
            "inner",
        )
        .filter(sort_key <= F.col("lowest"))
        .withColumn("entry", F.explode("entries"))
        .filter(sort_key <= F.col("entry"))
        .groupBy(
            F.date_add("week_start", 7).alias("week_start"),
            "entry.song",
            "entry.artist",
        )
        .agg(F.count("*").alias("previous_position"))
    )
    return chart.join(prev_ranks, week_song_keys, "left").select(
        "week_start",
        F.col("position").cast("bigint"),
        "song",
        "artist",
        "plays",
        "listeners",
        "previous_position",
    )


def get_top_artists_by_location(
    songplays: DataFrame, artists: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the catalogue artists with the most listeners in each location."""
    artist_counts = (
        songplays.filter(F.col("location") != "")
        .dropna(subset=["user_id", "artist_id"])
        .groupBy("location", "artist_id")
        .agg(
            F.count_distinct("user_id").alias("listeners"), F.count("*").alias("plays")
        )
    )
    counts_with_names = skew_join(
        artist_counts, artists.select("artist_id", "name"), ["artist_id"]
    )
    order_by = [F.desc("listeners"), F.desc("plays"), "artist_id"]
    ranked = top_n_per_key(counts_with_names, ["location"], order_by, top_n)
    return ranked.select(
        "location", "position", "artist_id", "name", "listeners", "plays"
    )


def estimate_frequent_songs(
    log_records: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Estimate which songs reach `min_share` of all plays, in one pass that shuffles only sketches.

    A frequent-items sketch with 16 / `min_share` entries has an error below `min_share` / 4, so the
    result includes every song at or above the threshold and none below half of it. Sketches are
    merged in two stages so that no single task receives one from every input partition.
    """
    max_items_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    merged_sketch = (
        filter_plays_with_song_and_artist(log_records)
        .select(
            F.to_json(F.array("song", "artist")).alias("pair"),
            (F.spark_partition_id() % _SKETCH_GROUPS).alias("part"),
        )
        .groupBy("part")
        .agg(
            F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
        # Group by a constant so empty input yields no rows; merging zero sketches would fail.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n").alias("n"),
        )
    )
    top_items = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k}))", "n"
    )
    song_artist = F.from_json("item", "array<string>")
    return top_items.filter(F.col("count") >= 0.75 * min_share * F.col("n")).select(
        song_artist[0].alias("song"),
        song_artist[1].alias("artist"),
        F.col("count").alias("plays"),
        F.col("n").alias("total_plays"),
    )
