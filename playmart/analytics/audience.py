"""Audience metrics: active users, retention, growth and listening profiles.

Activity is deduplicated to one row per user and day or week before any window function runs. This
bounds each user's window partition by the date range, regardless of their event count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import week_start
from playmart.functions.values import is_known, is_play
from playmart.operators.keyed import first_per_key
from playmart.sources.events import get_user_events

# 16,384 hashes per sketch: about 128 KB, with a standard error of 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14


def compute_rolling_active_users(activity: DataFrame) -> DataFrame:
    """Compute exact daily, trailing 7-day and trailing 28-day user counts for each active date.

    Each active day is exploded into at most 28 dates, stopping before the user's next active day.
    A user therefore appears at most once per date, so no distinct aggregation is needed.
    """
    user_days = activity.select(
        "user_id", F.to_date("start_time").alias("day")
    ).distinct()
    gap_days = F.datediff(
        F.lead("day").over(Window.partitionBy("user_id").orderBy("day")), "day"
    )
    exploded_days = user_days.withColumn("span", F.least(gap_days, F.lit(28))).select(
        "day", F.explode(F.sequence(F.lit(0), F.col("span") - 1)).alias("days_since")
    )
    return (
        exploded_days.groupBy(F.date_add("day", "days_since").alias("activity_date"))
        .agg(
            F.count_if(F.col("days_since") == 0).alias("daily_users"),
            F.count_if(F.col("days_since") < 7).alias("users_7d"),
            F.count("*").alias("users_28d"),
        )
        .filter(F.col("daily_users") > 0)
        .withColumn("stickiness", F.col("daily_users") / F.col("users_28d"))
    )


def compute_cohort_retention(activity: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by each user's first active week."""
    user_weeks = _get_active_user_weeks(activity)
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def compute_user_growth(activity: DataFrame) -> DataFrame:
    """Count new, retained, returned and lapsed users per week (growth accounting).

    A user is `new` in their first week, `retained` if also active the previous week, and otherwise
    `returned`. `lapsed` users were active the previous week but not the current one. So active
    users = previous week's users + new + returned - lapsed. A week in which all users lapsed still
    gets a row, unless it falls after the last activity.
    """
    user_window = Window.partitionBy("user_id").orderBy("week")
    week = F.col("week")
    prev_week = F.lag(week).over(user_window)
    next_week = F.lead(week).over(user_window)
    active_state = F.when(prev_week.isNull(), "new").when(
        prev_week == week - 7, "retained"
    )
    lapsed_state = F.when(~next_week.eqNullSafe(week + 7), "lapsed")
    states = ("new", "retained", "returned", "lapsed")
    return (
        _get_active_user_weeks(activity)
        .select(
            week,
            active_state.otherwise("returned").alias("origin"),
            lapsed_state.alias("lapse"),
        )
        .selectExpr("stack(2, week, origin, week + 7, lapse) AS (week_start, state)")
        .groupBy("week_start")
        .agg(
            F.count_if(F.col("state") != "lapsed").alias("active_users"),
            *(
                F.count_if(F.col("state") == state).alias(f"{state}_users")
                for state in states
            ),
        )
        # An unpartitioned window is safe here because there is only one row per week.
        .withColumn("unobserved", F.max("week_start").over(Window.partitionBy()))
        .filter("week_start < unobserved")
        .drop("unobserved")
    )


def build_daily_user_sketches(activity: DataFrame) -> DataFrame:
    """Build one theta sketch of active users per date.

    Unlike HyperLogLog, the estimate depends only on the set of users, not on input order.
    """
    return activity.groupBy(F.to_date("start_time").alias("activity_date")).agg(
        F.theta_sketch_agg("user_id", _SKETCH_LG_NOM_ENTRIES).alias("sketch")
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per day, week, month and overall by merging the daily sketches."""
    day = F.col("activity_date")
    periods = F.map_from_arrays(
        F.lit(["day", "week", "month", "all"]),
        F.array(day, week_start(day), F.trunc(day, "month"), F.lit(None)),
    )
    return (
        sketches.select(F.explode(periods).alias("grain", "period_start"), "sketch")
        .groupBy("grain", "period_start")
        .agg(
            F.theta_sketch_estimate(
                F.theta_union_agg("sketch", _SKETCH_LG_NOM_ENTRIES)
            ).alias("users")
        )
    )


def build_listening_profiles(log_records: DataFrame) -> DataFrame:
    """Return each user's play, artist and day counts, top artist, peak hour and longest streak."""
    plays = first_per_key(
        get_user_events(log_records).filter(is_play()), ["user_id", "ts"]
    ).select(
        "user_id",
        F.when(is_known(F.col("artist")), F.col("artist")).alias("artist"),
        F.hour("start_time").alias("hour"),
        F.unix_date(F.to_date("start_time")).alias("day"),
    )
    dimensions = ["artist", "hour", "day"]
    play_counts = plays.groupingSets(
        [["user_id", name] for name in dimensions], "user_id", *dimensions
    ).count()

    def get_most_played(dimension: str) -> Column:
        return F.min_by(
            dimension,
            F.when(F.isnotnull(dimension), F.struct(-F.col("count"), dimension)),
        )

    return play_counts.groupBy("user_id").agg(
        F.sum(F.when(F.isnotnull("hour"), F.col("count"))).alias("plays"),
        F.count("artist").alias("artists"),
        get_most_played("artist").alias("top_artist"),
        get_most_played("hour").alias("peak_hour"),
        F.count("day").alias("active_days"),
        _longest_streak(F.sort_array(F.collect_list("day"))).alias("longest_streak"),
    )


def _get_active_user_weeks(activity: DataFrame) -> DataFrame:
    return activity.select(
        "user_id", week_start(F.col("start_time")).alias("week")
    ).distinct()


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest run of consecutive integers in a sorted array."""

    def update_streak(acc: Column, day: Column) -> Column:
        streak = F.when(day == acc.day + 1, acc.run + 1).otherwise(1)
        max_streak = F.greatest(streak, acc.best)
        return F.struct(day.alias("day"), streak.alias("run"), max_streak.alias("best"))

    initial_state = F.expr("named_struct('day', 0, 'run', 0L, 'best', 0L)")
    return F.aggregate(days, initial_state, update_streak).best
