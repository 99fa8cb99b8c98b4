"""Detect accounts with anomalous listening behaviour: bots, stream farms and shared logins.

Each account is scored on a few metrics that such accounts inflate. The baseline is each metric's
median and spread, which are robust to outliers. Heavy listeners naturally repeat more songs, so
accounts are compared within light, medium and heavy peer groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import DAY_MS, periods_since_epoch
from playmart.operators.keyed import first_per_key
from playmart.sources.events import (
    epoch_hour,
    filter_plays_with_song_and_artist,
    get_user_events,
)
from playmart.storage.scratch import materialize

# Additive smoothing: ratios assume this many extra ordinary plays per account, so that two plays
# of one song don't look anomalous.
_SMOOTHING_PLAYS = 20

# A song length over one day is a data error and says nothing about the account.
_MAX_SONG_SECONDS = 86_400

# The 90th percentile of a normal distribution lies this many standard deviations above its median.
_P90_Z_SCORE = 1.2816

# Small counts can have almost no variance among peers. Floor the spread so that twice the median
# is not flagged.
_MIN_SPREAD = 0.3
_MIN_LOG_INPUT = 0.001


def compute_account_metrics(log_records: DataFrame) -> DataFrame:
    """Return (user_id, plays, peers, measure, value), with one row per account and metric."""

    def value_for(dimension: str, column: str) -> Column:
        return F.when(F.isnotnull(dimension), F.col(column))

    total = F.sum(value_for("artist", "plays"))
    smoothed_total = total + _SMOOTHING_PLAYS
    metrics = {
        "plays": total,
        "active_hours_in_one_day": F.max(value_for("day", "parts")),
        "plays_in_one_hour": F.max(value_for("day", "most_plays")),
        "music_hours_in_one_hour": F.max(value_for("day", "most_seconds")) / 3600,
        "plays_per_song": smoothed_total
        / (F.sum(value_for("artist", "parts")) + _SMOOTHING_PLAYS),
        "top_song_share": F.max(value_for("artist", "most_plays")) / smoothed_total,
        "top_artist_share": F.max(value_for("artist", "plays")) / smoothed_total,
    }
    metric_map = F.map_from_arrays(F.lit(list(metrics)), F.array(*metrics.values()))
    per_account = _aggregate_by_artist_and_day(log_records).groupBy("user_id")
    accounts = materialize(
        per_account.agg(total.alias("plays"), metric_map.alias("named")), "accounts"
    )

    bounds = accounts.agg(F.percentile_approx("plays", [0.5, 0.8])).scalar()
    plays = F.col("plays")
    peer_group = (
        F.when(plays < bounds[0], "light")
        .when(plays < bounds[1], "medium")
        .otherwise("heavy")
    )
    return accounts.withColumn("peers", peer_group).select(
        "user_id", "plays", "peers", F.explode("named").alias("measure", "value")
    )


def compute_peer_baselines(metrics: DataFrame) -> DataFrame:
    """Compute the log-scale median and upper-tail spread of each metric per peer group."""
    quantiles = F.percentile_approx(_log_value(), [0.5, 0.9])
    spread = F.greatest(
        (quantiles[1] - quantiles[0]) / _P90_Z_SCORE, F.lit(_MIN_SPREAD)
    )
    per_group = metrics.groupBy("peers", "measure")
    return per_group.agg(quantiles[0].alias("median"), spread.alias("spread"))


def compute_anomaly_scores(
    metrics: DataFrame, baselines: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score each account by the L2 norm of its robust z-scores, and report the top contributor.

    Only positive deviations count, since low-activity accounts do not distort the charts.
    """
    z_score = F.greatest((_log_value() - F.col("median")) / F.col("spread"), F.lit(0.0))
    top_metric = F.max(F.when(z_score > 0, F.struct(z_score, "measure", "value")))
    # Safe to broadcast: the baselines have three rows per metric regardless of account count.
    return (
        metrics.join(F.broadcast(baselines), ["peers", "measure"])
        .groupBy("user_id", "plays", "peers")
        .agg(
            F.sqrt(F.sum(z_score * z_score)).alias("score"),
            top_metric["measure"].alias("main_reason"),
            top_metric["value"].alias("main_value"),
        )
        .withColumn("unusual", F.col("score") >= threshold)
    )


def _log_value() -> Column:
    return F.log(F.greatest("value", F.lit(_MIN_LOG_INPUT)))


def _aggregate_by_artist_and_day(log_records: DataFrame) -> DataFrame:
    """Aggregate each account's plays by `artist` and separately by `day`, in a single pass.

    `parts` counts distinct songs in artist rows and active hours in day rows. Each row also has
    the maximum plays and listening seconds for any one song or hour.
    """
    plays = first_per_key(
        filter_plays_with_song_and_artist(get_user_events(log_records)),
        ["user_id", "ts"],
    ).select(
        "user_id",
        F.xxhash64("artist").alias("artist"),
        F.xxhash64("song").alias("song"),
        periods_since_epoch(F.col("ts"), DAY_MS).alias("day"),
        epoch_hour().alias("hour"),
        F.when(F.col("length").between(0, _MAX_SONG_SECONDS), F.col("length")).alias(
            "seconds"
        ),
    )
    grouping_sets = [["user_id", "artist", "song"], ["user_id", "day", "hour"]]
    return (
        plays.groupingSets(grouping_sets, "user_id", "artist", "song", "day", "hour")
        .agg(
            F.count("*").alias("plays"), F.zeroifnull(F.sum("seconds")).alias("seconds")
        )
        .groupBy("user_id", "artist", "day")
        .agg(
            F.sum("plays").alias("plays"),
            F.count("*").alias("parts"),
            F.max("plays").alias("most_plays"),
            F.max("seconds").alias("most_seconds"),
        )
    )
