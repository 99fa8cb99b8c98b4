"""Incremental aggregates for the five standard reports, avoiding a full fact scan after each load.

An aggregate table stores the daily counts and records which versions of the fact table and time
dimension they were computed from. When a load, stream or repair changes either table, only the
affected dates are recomputed.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from playmart.analytics.reports import (
    compute_daily_counts,
    build_reports_from_daily_counts,
)
from playmart.schemas import BIGINT, DATE, INT, SONGPLAYS, TEXT, TIME, Table, struct
from playmart.storage.tables import Change
from playmart.storage.warehouse import Warehouse

REPORT_TALLIES = Table(
    "report_tallies",
    struct(
        event_date=DATE,
        facet=TEXT,
        song=TEXT,
        artist=TEXT,
        day=INT,
        hour=INT,
        location=TEXT,
        user_id=BIGINT,
        level=TEXT,
        count=BIGINT,
    ),
    dated_by="event_date",
)

_SOURCE_TABLES = (SONGPLAYS, TIME)
_WRITER = "counted_versions"


def get_current_reports(
    warehouse: Warehouse, dates: Collection[date] | None = None
) -> DataFrame:
    """Refresh the counts and return the five standard reports, optionally limited to `dates`."""
    refresh(warehouse)
    return build_reports_from_daily_counts(warehouse.read(REPORT_TALLIES, dates))


def refresh(warehouse: Warehouse) -> None:
    """Recompute counts for dates changed since the last refresh, or all dates on the first run."""
    # Capture the versions first, so a concurrent commit is picked up by the next refresh.
    versions = " ".join(str(warehouse.version(table)) for table in _SOURCE_TABLES)
    stale_dates = _find_stale_dates(warehouse)
    daily_counts = compute_daily_counts(
        *(warehouse.read(table, stale_dates) for table in _SOURCE_TABLES)
    )
    change = Change(
        REPORT_TALLIES, daily_counts, "all" if stale_dates is None else stale_dates
    )
    warehouse.apply(change, once=(_WRITER, versions))


def _find_stale_dates(warehouse: Warehouse) -> set[date] | None:
    """Return the dates with stale counts, or None if a full refresh is needed."""
    last_versions = warehouse.last_mark(REPORT_TALLIES, _WRITER)
    if last_versions is None:
        return None
    changed_dates = [
        warehouse.dates_changed_since(table, int(version))
        for table, version in zip(_SOURCE_TABLES, last_versions.split())
    ]
    return None if None in changed_dates else set().union(*changed_dates)
