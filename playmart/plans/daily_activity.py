"""Maintain a daily activity summary that handles late-arriving and duplicate events.

An activity is a distinct (user, timestamp) pair. Distinct counts are not additive, so a refresh
recomputes the affected dates from the fact table and the activities of earlier deliveries.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.dates import collect_distinct_dates
from playmart.operators.keyed import filter_new_keys
from playmart.schemas import BIGINT, DATE, SONGPLAYS, TIMESTAMP, Table, struct
from playmart.sources.events import get_user_events, filter_user_facts
from playmart.storage.tables import Change
from playmart.storage.warehouse import Warehouse

DAILY_ACTIVITY = Table(
    "daily_activity",
    struct(event_date=DATE, activities=BIGINT, users=BIGINT),
    key=("event_date",),
    dated_by="event_date",
)

DELIVERED_ACTIVITIES = Table(
    "delivered_activities",
    struct(start_time=TIMESTAMP, user_id=BIGINT),
    key=("start_time", "user_id"),
    dated_by="start_time",
)


def build_summary(warehouse: Warehouse) -> None:
    """Rebuild the summary for all dates."""
    warehouse.replace(
        DAILY_ACTIVITY, _aggregate_by_date(_read_known_activities(warehouse))
    )


def refresh_summary(warehouse: Warehouse, log_records: DataFrame) -> None:
    """Merge a delivery into the summary, reading and overwriting only the affected dates."""
    incoming = get_user_events(log_records).select(DELIVERED_ACTIVITIES.columns)
    dates = collect_distinct_dates(incoming, "start_time")
    existing = _read_known_activities(warehouse, dates)
    warehouse.apply(
        Change(
            DELIVERED_ACTIVITIES,
            filter_new_keys(incoming.distinct(), existing, SONGPLAYS.key),
        ),
        Change(
            DAILY_ACTIVITY, _aggregate_by_date(existing.union(incoming)), replaces=dates
        ),
    )


def _read_known_activities(
    warehouse: Warehouse, dates: list[date] | None = None
) -> DataFrame:
    facts = filter_user_facts(warehouse.read(SONGPLAYS, dates)).select(
        DELIVERED_ACTIVITIES.columns
    )
    return facts.union(warehouse.read(DELIVERED_ACTIVITIES, dates))


def _aggregate_by_date(activities: DataFrame) -> DataFrame:
    by_date = activities.distinct().groupBy(F.to_date("start_time").alias("event_date"))
    return by_date.agg(
        F.count("*").alias("activities"), F.count_distinct("user_id").alias("users")
    )
