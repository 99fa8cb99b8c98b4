"""Predict each user's probability of churning or upgrading in the three weeks from a cutoff.

A logistic regression is trained on earlier user snapshots whose three-week label windows end by the
cutoff. Events at or after the cutoff give the true outcome and never leak into training or scoring.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_where
from playmart.functions.clock import DAY_MS, to_epoch_millis, periods_since_epoch
from playmart.sources.events import get_user_events
from playmart.storage.scratch import materialize

HORIZON_DAYS = 21

# Training snapshot dates, in days relative to the cutoff.
_TRAINING_DAY_OFFSETS = (-HORIZON_DAYS, -HORIZON_DAYS - 7, -HORIZON_DAYS - 14)

# L2 regularization strength as a number of examples, so its effect shrinks as data grows.
_PRIOR_EXAMPLES = 10


def churn_scores(log_records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return (user_id, score, churned) for users active in the three weeks before the cutoff."""
    users = _build_snapshots(log_records, cutoff).filter(
        F.col("idle_days") <= HORIZON_DAYS
    )
    features = [
        F.col("idle_days"),
        F.log(F.col("active_days") / (F.col("known_days") + 3)),
        *map(F.log1p, ["active_days_1w", "active_days_3w", "events_3w"]),
        F.col("was_paid"),
    ]
    return _score_users(users, features, ~F.col("returns"), "churned")


def upgrade_scores(log_records: DataFrame, cutoff: datetime) -> DataFrame:
    """Return (user_id, score, upgraded) for free-tier users who never paid before the cutoff.

    Upgrades are rare, so the model uses only two features: upgrade page view rate and days since
    last activity. In backtests, additional features only added noise.
    """
    users = _build_snapshots(log_records, cutoff).filter(
        F.col("was_free") & ~F.col("was_paid")
    )
    # The constants smooth the rate, so that users with little history start near the typical rate.
    features = [
        F.log((F.col("upgrade_views") + 1) / (F.col("events") + 40)),
        F.col("idle_days"),
    ]
    return _score_users(users, features, F.col("pays"), "upgraded")


def compute_roc_auc(scored: DataFrame, label_col: str) -> float | None:
    """Return the area under the ROC curve, or None unless both classes are present."""
    if scored.select(label_col).distinct().count() < 2:
        return None
    labelled = scored.select("score", F.col(label_col).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
        labelled
    )


def _compute_daily_counts(log_records: DataFrame, cutoff: datetime) -> DataFrame:
    """Count distinct event timestamps per user and day from the cutoff, in total and by type."""
    conditions = {
        "free": F.col("level") == "free",
        "paid": F.col("level") == "paid",
        "upgrade_views": F.col("page") == "Upgrade",
    }
    return (
        get_user_events(log_records)
        .groupBy("user_id", "ts")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
        .groupBy(
            "user_id",
            periods_since_epoch(F.col("ts") - to_epoch_millis(cutoff), DAY_MS).alias(
                "day"
            ),
        )
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(name).alias(name) for name in conditions)
        )
    )


def _build_snapshots(log_records: DataFrame, cutoff: datetime) -> DataFrame:
    """Build each user's features and outcomes as of the cutoff (day 0) and each training date."""
    age = F.col("as_of") - F.col("day")
    is_past = age > 0
    is_recent = age.between(1, HORIZON_DAYS)
    in_horizon = age.between(1 - HORIZON_DAYS, 0)
    aggregations = {
        "events": sum_where(is_past, "events"),
        "upgrade_views": sum_where(is_past, "upgrade_views"),
        "idle_days": F.min(F.when(is_past, age)),
        "known_days": F.max(F.when(is_past, age)),
        "active_days": F.count_if(is_past),
        "active_days_1w": F.count_if(age.between(1, 7)),
        "active_days_3w": F.count_if(is_recent),
        "events_3w": sum_where(is_recent, "events"),
        "was_free": sum_where(is_past, "free") > 0,
        "was_paid": sum_where(is_past, "paid") > 0,
        "returns": F.count_if(in_horizon) > 0,
        "pays": sum_where(in_horizon, "paid") > 0,
    }
    return (
        _compute_daily_counts(log_records, cutoff)
        .withColumn("as_of", F.explode(F.lit([0, *_TRAINING_DAY_OFFSETS])))
        .groupBy("user_id", "as_of")
        .agg(*(value.alias(name) for name, value in aggregations.items()))
    )


def _score_users(
    snapshots: DataFrame, features: list[Column], outcome: Column, label_col: str
) -> DataFrame:
    feature_array = F.array(*(feature.cast("double") for feature in features)).alias(
        "features"
    )
    examples = snapshots.select(
        "user_id", "as_of", feature_array, outcome.alias(label_col)
    )
    examples = materialize(examples, "snapshots")
    training = examples.filter("as_of < 0")
    current = examples.filter("as_of = 0")
    total, positives = training.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        # Training needs both classes, so fall back to the Laplace-smoothed base rate.
        return current.select(
            "user_id", F.lit((positives + 1) / (total + 2)).alias("score"), label_col
        )
    labelled = training.select(
        array_to_vector("features"), F.col(label_col).cast("double")
    )
    regression = LogisticRegression(
        regParam=_PRIOR_EXAMPLES / total, maxIter=30, tol=1e-4
    )
    model = regression.fit(labelled.toDF("features", "label"))
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    score = 1 / (1 + F.exp(-sum(terms, start=F.lit(model.intercept))))
    return current.select("user_id", score.alias("score"), label_col)
