"""Segment users by their hour-of-day activity distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import run_concurrently
from playmart.sources.events import get_user_events
from playmart.storage.scratch import materialize

_HOURS = range(24)


def compute_hourly_shares(log_records: DataFrame) -> DataFrame:
    """Compute the share of each user's distinct event timestamps in each UTC hour of the day."""
    event_times = (
        get_user_events(log_records).select("user_id", "start_time").distinct()
    )
    shares = [F.expr(f"count_if(hour = {hour}) / count(*)") for hour in _HOURS]
    hours = event_times.select("user_id", F.hour("start_time").alias("hour"))
    return hours.groupBy("user_id").agg(F.array(*shares).alias("hour_shares"))


def with_segments(
    users: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add each user's k-means `segment`.

    A user active in only one hour is an outlier that can trap a centroid in a local optimum, so
    the lowest-cost model from several random initializations is used.
    """
    users = materialize(users, "hour-shares")
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    features_df = users.withColumn("features", array_to_vector("hour_shares"))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, initMode="random", maxIter=15, tol=1e-3, seed=seed
        )
        return kmeans.setPredictionCol("segment").fit(features_df)

    models = run_concurrently(users.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def build_segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's user count and the unweighted mean of its users' hourly shares."""
    means = F.array(*(F.expr(f"avg(hour_shares[{hour}])") for hour in _HOURS))
    return segmented.groupBy("segment").agg(
        F.count("*").alias("users"), means.alias("mean_shares")
    )


def with_centroid_distance(segmented: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add each user's squared Euclidean `distance` from their segment's centroid."""
    diffs = F.zip_with("hour_shares", "mean_shares", lambda share, mean: share - mean)
    distance = F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
    # Safe to broadcast: the profiles have one row per segment regardless of user count.
    return segmented.join(F.broadcast(profiles), "segment").select(
        "user_id", "hour_shares", "segment", distance.alias("distance")
    )
