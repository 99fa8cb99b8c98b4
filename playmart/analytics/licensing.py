"""Licensing metrics: artist royalty shares and catalogue usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import is_known
from playmart.operators.joins import skew_join
from playmart.sources.events import filter_user_facts
from playmart.storage.scratch import materialize


def compute_royalty_shares(songplays: DataFrame) -> DataFrame:
    """Compute each artist's share of monthly paid plays under two models that each sum to 1.

    Pro rata weights all plays equally, so one shared account or bot can skew the whole payout.
    User-centric weights all paying listeners equally and splits each one's fee among their artists.
    Artists are keyed by their logged name, so uncatalogued artists are included. Duplicate fact
    rows are counted once.
    """
    month = F.trunc(F.to_date("start_time"), "month").alias("month")
    play_counts = materialize(
        filter_user_facts(songplays)
        .filter((F.lower("level") == "paid") & is_known(F.col("artist")))
        .groupBy(month, "user_id", "artist")
        .agg(F.count_distinct("start_time").alias("plays")),
        "paid-plays",
    )
    user_totals = play_counts.groupBy("month", "user_id").agg(
        F.sum("plays").alias("own_plays")
    )
    artist_totals = (
        skew_join(play_counts, user_totals, ["month", "user_id"])
        .groupBy("month", "artist")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("listeners"),
            F.sum(F.col("plays") / F.col("own_plays")).alias("fees"),
        )
    )
    # One row per calendar month, so this is small enough to broadcast.
    monthly_totals = user_totals.groupBy("month").agg(
        F.sum("own_plays").alias("all_plays"), F.count("*").alias("all_fees")
    )
    return artist_totals.join(F.broadcast(monthly_totals), "month").select(
        "month",
        "artist",
        "plays",
        "listeners",
        (F.col("plays") / F.col("all_plays")).alias("pro_rata_share"),
        (F.col("fees") / F.col("all_fees")).alias("user_centric_share"),
    )


def compute_usage_by_decade(songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Count songs, played songs and plays per release decade, with the top song's share of plays.

    The decade is null for songs with a missing year, which the catalogue may also encode as 0.
    """
    play_counts = songplays.groupBy("song_id").agg(F.count("*").alias("plays"))
    year = F.col("year")
    return (
        songs.join(play_counts, "song_id", "left")
        .groupBy(F.when(year > 0, year - year % 10).alias("decade"))
        .agg(
            F.count("*").alias("songs"),
            F.count("plays").alias("played_songs"),
            F.zeroifnull(F.sum("plays")).alias("plays"),
            (F.max("plays") / F.sum("plays")).alias("top_song_share"),
        )
    )
