"""Subscription metrics: level history, daily user counts and the upgrade funnel."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.aggregates import latest_value
from playmart.functions.clock import DAY_MS, periods_since_epoch, to_local_timestamp
from playmart.functions.values import first_matching_label, is_play
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.keyed import last_per_key, union_all
from playmart.operators.sequences import with_next, with_position, with_previous
from playmart.schemas import ARRIVAL_COLUMNS
from playmart.sources.events import epoch_hour, get_level_events, get_user_events
from playmart.storage.scratch import materialize


def build_level_history(log_records: DataFrame) -> DataFrame:
    """Build each user's SCD Type 2 level history, with contiguous periods based on event time."""
    keys, order_by = ["user_id"], ["ts"]
    candidates = _get_level_change_candidates(get_level_events(log_records))
    with_prev_level = with_previous(
        candidates, keys, order_by, epoch_hour(), "paid", "was_paid"
    )
    changes = with_prev_level.filter(~F.col("paid").eqNullSafe(F.col("was_paid"))).drop(
        "was_paid"
    )
    versions = with_position(
        materialize(changes, "level-changes"), keys, order_by, "run", epoch_hour()
    )
    return with_next(versions, keys, order_by, epoch_hour(), "ts", "next_ts").select(
        "user_id",
        F.col("run").cast("int").alias("version"),
        F.when(F.col("paid"), "paid").otherwise("free").alias("level"),
        to_local_timestamp(F.col("ts")).alias("valid_from"),
        to_local_timestamp(F.col("next_ts")).alias("valid_to"),
        F.isnull("next_ts").alias("is_current"),
    )


def count_daily_users_by_level(log_records: DataFrame) -> DataFrame:
    """Count end-of-day paid and free users, along with daily upgrades and downgrades.

    Totals are running sums of daily net changes, so users need no rows for inactive days.
    Both windows process at most one row per calendar day in each partition.
    """
    end_of_day_levels = (
        get_level_events(log_records)
        .groupBy("user_id", F.to_date("start_time").alias("activity_date"))
        .agg(latest_value("level").alias("level"))
    )
    prev_level = F.lag("level").over(
        Window.partitionBy("user_id").orderBy("activity_date")
    )

    def compute_net_change(level: str) -> Column:
        return F.count_if(F.col("level") == level) - F.count_if(
            F.col("before") == level
        )

    def count_transitions(from_level: str, to_level: str) -> Column:
        return F.count_if(
            (F.col("before") == from_level) & (F.col("level") == to_level)
        )

    daily_changes = (
        end_of_day_levels.withColumn("before", prev_level)
        .groupBy("activity_date")
        .agg(
            compute_net_change("paid").alias("paid_users"),
            compute_net_change("free").alias("free_users"),
            count_transitions("free", "paid").alias("upgrades"),
            count_transitions("paid", "free").alias("downgrades"),
        )
    )
    cumulative_window = Window.orderBy("activity_date")
    return daily_changes.withColumns(
        {c: F.sum(c).over(cumulative_window) for c in ("paid_users", "free_users")}
    )


def upgrade_funnel(log_records: DataFrame) -> DataFrame:
    """Count users reaching each step in order: free play, upgrade page, submission, paid play."""
    steps = {
        "free_play": is_play() & (F.col("level") == "free"),
        "upgrade_page": F.col("page") == "Upgrade",
        "upgrade_submitted": F.col("page") == "Submit Upgrade",
        "paid_play": is_play() & (F.col("level") == "paid"),
    }
    # Plays make up most of the log, but only each user's first free and last paid play are needed.
    step = F.col("step_name")
    funnel_events = materialize(
        get_user_events(log_records)
        .withColumn("step_name", first_matching_label(steps))
        .dropna(subset="step_name")
        .groupBy("user_id", step, F.when(~is_play(), F.col("ts")).alias("viewed"))
        .agg(
            F.when(step == "paid_play", F.max("ts")).otherwise(F.min("ts")).alias("ts")
        )
        .drop("viewed"),
        "funnel-chances",
    )
    first_step, *remaining_steps = steps
    step_completions = [funnel_events.filter(step == first_step)]
    for name in remaining_steps:
        prev_step_times = step_completions[-1].select(
            "user_id", F.col("ts").alias("since")
        )
        eligible_events = skew_join(
            funnel_events.filter(step == name), prev_step_times, ["user_id"]
        ).filter("ts > since")
        step_completions.append(
            eligible_events.groupBy("user_id", step).agg(F.min("ts").alias("ts"))
        )

    step_counts = F.array(*(F.count_if(step == name) for name in steps)).alias("counts")
    step_index = F.col("place")
    return (
        union_all(step_completions)
        .agg(step_counts)
        .select("counts", F.posexplode("counts").alias("place", "users"))
        .select(
            (step_index + 1).alias("step"),
            F.get(F.lit(list(steps)), step_index).alias("step_name"),
            "users",
            F.try_divide("users", F.get("counts", step_index - 1)).alias("conversion"),
        )
    )


def _get_level_change_candidates(events: DataFrame) -> DataFrame:
    """Return (user_id, ts, paid) for possible level changes, one row per user and timestamp.

    If a user has a single level all day, only that day's first event is kept, to reduce shuffling.
    """
    user_day_keys = ["user_id", "day"]
    events = events.select(
        "user_id",
        periods_since_epoch(F.col("ts"), DAY_MS).alias("day"),
        "ts",
        (F.col("level") == "paid").alias("paid"),
        *ARRIVAL_COLUMNS,
    )
    daily_levels = events.groupBy(user_day_keys).agg(
        F.min("ts").alias("ts"),
        F.when(F.bool_and("paid") == F.bool_or("paid"), F.bool_or("paid")).alias(
            "paid"
        ),
    )
    daily_levels = materialize(daily_levels, "level-days")
    mixed_level_days = materialize(
        daily_levels.filter("paid IS NULL").select(user_day_keys), "mixed-days"
    )
    mixed_level_events = lookup_join(
        events, mixed_level_days, user_day_keys, "left_semi"
    )
    candidates = union_all(
        [daily_levels.dropna(), last_per_key(mixed_level_events, ["user_id", "ts"])]
    )
    return candidates.select("user_id", "ts", "paid")
