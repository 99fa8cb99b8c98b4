"""Forecast hourly activity from daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.clock import HOUR_MS, to_epoch_millis, to_local_timestamp
from playmart.sources.events import epoch_hour, get_user_events
from playmart.storage.scratch import materialize

HOURS_PER_WEEK = 168


def compute_hourly_forecast(
    log_records: DataFrame,
    cutoff: datetime,
    hours: int = HOURS_PER_WEEK,
    half_life_weeks: float = 4.0,
    prior_weeks: float = 4.0,
) -> DataFrame:
    """Return (hour_start, forecast, actual, baseline) for the `hours` following the cutoff.

    The forecast is the exponentially weighted hour-of-week mean. A few weeks of data are noisy,
    so it is shrunk toward the hour-of-day mean with a prior weight of `prior_weeks`. Empty hours
    between events more than a week apart are excluded, so that log gaps and isolated old events
    do not bias it downward. The baseline is the mean of all hours from the first event to the
    cutoff.
    """
    start, remainder_ms = divmod(to_epoch_millis(cutoff), HOUR_MS)
    if remainder_ms:
        raise ValueError("The cutoff must be the beginning of a clock hour")
    events = get_user_events(log_records).select("user_id", "ts").distinct()
    counts = materialize(
        events.groupBy(epoch_hour().alias("hour")).count(), "hourly-counts"
    )
    hour = F.col("hour")
    count = F.col("count")
    history = counts.filter(F.col("hour") < start)
    last_hour, baseline = history.agg(
        F.coalesce(F.max(hour), F.lit(start)),
        F.zeroifnull(F.sum(count) / (start - F.min(hour))),
    ).first()
    # An unpartitioned window is safe here: there is only one row per active hour.
    next_hour = F.lead(hour).over(Window.orderBy(hour))
    range_end = F.when(next_hour - hour <= HOURS_PER_WEEK, next_hour - 1).otherwise(
        hour
    )
    hour_ranges = history.withColumn("until", range_end).filter(hour < last_hour)
    time_spine = hour_ranges.select(F.explode(F.sequence(hour, "until")).alias("hour"))
    time_spine = time_spine.union(
        log_records.sparkSession.range(last_hour, start + hours)
    )
    series = time_spine.join(counts, "hour", "left").fillna(0)

    weight = F.when(
        hour < start, F.pow(0.5, (start - hour) / (half_life_weeks * HOURS_PER_WEEK))
    )

    def seasonal_sum(value: Column, period: int) -> Column:
        return F.zeroifnull(F.sum(value).over(Window.partitionBy(F.pmod(hour, period))))

    hour_of_day_mean = F.zeroifnull(
        F.try_divide(seasonal_sum(weight * count, 24), seasonal_sum(weight, 24))
    )
    forecast = (
        seasonal_sum(weight * count, HOURS_PER_WEEK) + prior_weeks * hour_of_day_mean
    ) / (seasonal_sum(weight, HOURS_PER_WEEK) + prior_weeks)
    return (
        series.withColumn("forecast", forecast)
        .filter(hour >= start)
        .select(
            to_local_timestamp(hour * HOUR_MS).alias("hour_start"),
            "forecast",
            count.alias("actual"),
            F.lit(baseline).alias("baseline"),
        )
    )


def compute_mean_absolute_errors(forecast: DataFrame) -> dict[str, float]:
    """Return the mean absolute error of the forecast and of the baseline."""
    errors = [
        F.avg(F.abs(F.col(name) - F.col("actual"))).alias(f"{name}_error")
        for name in ("forecast", "baseline")
    ]
    return forecast.agg(*errors).first().asDict()
