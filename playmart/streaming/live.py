"""Streams that maintain exact aggregates despite late or duplicate events.

A watermark would drop late events, and without one the state store would grow unbounded. State is
therefore kept in tables partitioned by date and sorted by time. Each batch reads only the state
for its own hours, timestamps and users, and writes only the rows that change.

Each stream commits its output first and its state last. A batch retried after a failure therefore
still looks new, and the output table's commit marker prevents double counting.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.analytics.visits import (
    INACTIVITY_GAP_MINUTES,
    time_bucket,
    with_visit_number,
)
from playmart.functions.clock import HOUR_MS, hours_since_epoch, to_local_timestamp
from playmart.functions.values import is_play
from playmart.operators.dates import filter_by_dates
from playmart.operators.joins import lookup_join, prefilter_by_keys
from playmart.operators.keyed import (
    first_per_key,
    top_n_per_key,
    union_all,
    filter_new_keys,
)
from playmart.operators.sequences import with_preceding
from playmart.schemas import (
    ARRIVAL_COLUMNS,
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    LOG_RECORDS,
    TEXT,
    TIMESTAMP,
    Table,
    struct,
    subset,
)
from playmart.sources.events import (
    epoch_hour,
    get_level_events,
    filter_plays_with_song_and_artist,
    get_user_events,
)
from playmart.storage.tables import Change, CommitMarker
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import Stream

CHART_SIZE = 15

HOURLY_ACTIVITY = Table(
    "hourly_activity",
    struct(hour_start=TIMESTAMP, activities=BIGINT, plays=BIGINT, users=BIGINT),
    key=("hour_start",),
)
DAILY_TOP_SONGS = Table(
    "daily_top_songs",
    struct(play_date=DATE, position=INT, song=TEXT, artist=TEXT, plays=BIGINT),
    key=("play_date", "position"),
)
VISITS = Table(
    "visits",
    struct(
        user_id=BIGINT,
        started=TIMESTAMP,
        ended=TIMESTAMP,
        instants=BIGINT,
        plays=BIGINT,
    ),
    key=("user_id", "ended"),
    dated_by="ended",
)
LEVEL_ALERTS = Table(
    "level_alerts",
    struct(user_id=BIGINT, changed_at=TIMESTAMP, old_level=TEXT, new_level=TEXT),
    key=("user_id", "changed_at"),
)
DAILY_SONG_PLAYS = Table(
    "daily_song_plays",
    struct(play_date=DATE, song=TEXT, artist=TEXT, plays=BIGINT),
    key=("play_date", "song", "artist"),
    dated_by="play_date",
)

# Per-stream state tables. A page view that later turns out to be a play gets a second row.
_ACTIVITY_SCHEMA = struct(
    hour=BIGINT, user_id=BIGINT, start_time=TIMESTAMP, played=BOOLEAN
)
_VISITS_STATE = Table("visits_seen", _ACTIVITY_SCHEMA, dated_by="start_time")
_HOURLY_ACTIVITY_STATE = Table(
    "hourly_activity_seen", _ACTIVITY_SCHEMA, dated_by="start_time"
)
_HOURLY_USERS_STATE = Table(
    "hourly_users_seen",
    struct(hour=BIGINT, hour_start=TIMESTAMP, user_id=BIGINT),
    dated_by="hour_start",
)
_TOP_SONGS_STATE = Table(
    "daily_top_songs_seen",
    struct(hour=BIGINT, user_id=BIGINT, start_time=TIMESTAMP, song=TEXT, artist=TEXT),
    dated_by="start_time",
)
_LEVEL_ALERTS_STATE = Table(
    "level_alerts_seen", struct(user_id=BIGINT, ts=BIGINT, level=TEXT), key=("user_id",)
)


def _prepare_activities(records: DataFrame) -> DataFrame:
    events = get_user_events(records).withColumns(
        {"hour": epoch_hour(), "played": is_play()}
    )
    return events.select(_ACTIVITY_SCHEMA.names)


def _update_hourly_activity(
    warehouse: Warehouse, instants: DataFrame, batch: CommitMarker
) -> None:
    """Increment the hourly totals with the activities, plays and users not yet counted."""
    if not (hours := _get_batch_hours(instants)):
        return
    hour_start = to_local_timestamp(F.col("hour") * HOUR_MS)
    user_hour_key = ["user_id", "hour"]
    seen_users = _seen(warehouse, _HOURLY_USERS_STATE, hours, instants, "user_id")
    new_users = filter_new_keys(
        instants.select(user_hour_key).distinct(), seen_users, user_hour_key
    )
    pending_users, pending_activities = warehouse.write(
        Change(_HOURLY_USERS_STATE, new_users.withColumn("hour_start", hour_start)),
        _build_activity_state_change(
            warehouse, _HOURLY_ACTIVITY_STATE, hours, instants
        ),
    )
    existing = warehouse.read(HOURLY_ACTIVITY).withColumn(
        "hour", hours_since_epoch(F.col("hour_start"))
    )
    partial_counts = [
        existing.filter(_in_hours(hours)),
        pending_activities.read().selectExpr(
            "hour", "bigint(is_new) AS activities", "bigint(played) AS plays"
        ),
        pending_users.read().selectExpr("hour", "1L AS users"),
    ]
    totals = (
        union_all(partial_counts)
        .groupBy("hour")
        .agg(*_sum_columns("activities", "plays", "users"))
    )
    totals = totals.withColumn("hour_start", hour_start)
    warehouse.apply(Change(HOURLY_ACTIVITY, totals, replaces="keys"), once=batch)
    warehouse.commit(pending_users, pending_activities, once=batch)


def _prepare_song_plays(records: DataFrame) -> DataFrame:
    plays = filter_plays_with_song_and_artist(get_user_events(records)).withColumn(
        "hour", epoch_hour()
    )
    return plays.select(_TOP_SONGS_STATE.columns)


def _update_top_songs(
    warehouse: Warehouse, plays: DataFrame, batch: CommitMarker
) -> None:
    """Add deduplicated plays to the daily song counts, and merge those into the rankings.

    Counts only increase, so only songs in the previous ranking or in this batch can make the top N.
    """
    if not (hours := _get_batch_hours(plays)):
        return
    key_columns = list(DAILY_SONG_PLAYS.key)
    dates = _hours_to_dates(hours)
    seen_plays = _seen(warehouse, _TOP_SONGS_STATE, hours, plays, "start_time")
    pending_state = warehouse.draft(
        Change(
            _TOP_SONGS_STATE,
            filter_new_keys(plays.distinct(), seen_plays, plays.columns),
        )
    )
    increments = pending_state.read().withColumns(
        {"play_date": F.to_date("start_time"), "gain": F.lit(1)}
    )

    existing = prefilter_by_keys(
        warehouse.read(DAILY_SONG_PLAYS, dates),
        increments.select(key_columns).distinct(),
    )
    counts = (
        union_all([existing, increments])
        .groupBy(key_columns)
        .agg(*_sum_columns("plays", "gain"))
    )
    counts = counts.filter("gain > 0").withColumn(
        "plays", F.zeroifnull("plays") + F.col("gain")
    )
    pending_counts = warehouse.draft(Change(DAILY_SONG_PLAYS, counts, replaces="keys"))

    previous_top_songs = filter_by_dates(
        warehouse.read(DAILY_TOP_SONGS), "play_date", dates
    )
    candidates = (
        union_all([previous_top_songs, pending_counts.read()])
        .groupBy(key_columns)
        .agg(F.max("plays").alias("plays"))
    )
    top_songs = top_n_per_key(
        candidates, ["play_date"], [F.desc("plays"), "song", "artist"], CHART_SIZE
    )
    warehouse.apply(Change(DAILY_TOP_SONGS, top_songs, replaces="keys"), once=batch)
    warehouse.commit(pending_counts, pending_state, once=batch)


def _update_visits(
    warehouse: Warehouse, instants: DataFrame, batch: CommitMarker
) -> None:
    """Merge new activities into each user's visits, and tombstone rows with outdated end times."""
    if not (hours := _get_batch_hours(instants)):
        return
    pending_state = warehouse.draft(
        _build_activity_state_change(warehouse, _VISITS_STATE, hours, instants)
    )
    spans = (
        pending_state.read()
        .groupBy("user_id", time_bucket(F.col("start_time")).alias("cell"))
        .agg(
            F.min("start_time").alias("started"),
            F.max("start_time").alias("ended"),
            F.count_if("is_new").alias("instants"),
            F.count_if("played").alias("plays"),
        )
    )
    changed_visits = (
        with_visit_number(
            union_all(
                [spans, _read_adjacent_visits(warehouse, hours, pending_state.read())]
            )
        )
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("new_end"),
            F.collect_list(F.when(F.isnull("cell"), F.col("ended"))).alias("old_ends"),
            F.count("cell").alias("new_spans"),
            *_sum_columns("instants", "plays"),
        )
        .filter("new_spans > 0")
        .withColumn("ended", F.explode(F.array_union("old_ends", F.array("new_end"))))
    )
    is_superseded = F.col("ended") < F.col("new_end")
    warehouse.apply(
        Change(VISITS, changed_visits, "keys", ("new_end",), is_superseded), once=batch
    )
    warehouse.commit(pending_state, once=batch)


def _read_adjacent_visits(
    warehouse: Warehouse, hours: list[int], instants: DataFrame
) -> DataFrame:
    """Read visits within the inactivity gap of any of `hours`, for the users in `instants`."""
    [min_date] = _hours_to_dates(hours[:1])
    candidates = warehouse.read(
        VISITS, [d for d in warehouse.dates(VISITS) if (min_date - d).days <= 1]
    )
    gap = F.expr(f"INTERVAL {INACTIVITY_GAP_MINUTES} MINUTES")
    hour_range = hours_since_epoch(F.col("started") - gap), hours_since_epoch(
        F.col("ended") + gap
    )
    hours_array = F.expr(f"array({', '.join(map(str, hours))})")
    user_visits = prefilter_by_keys(candidates, instants.select("user_id").distinct())
    return user_visits.filter(
        F.exists(hours_array, lambda hour: hour.between(*hour_range))
    )


def _prepare_level_events(records: DataFrame) -> DataFrame:
    return get_level_events(records).select("user_id", "ts", "level", *ARRIVAL_COLUMNS)


def _emit_level_alerts(
    warehouse: Warehouse, levels: DataFrame, batch: CommitMarker
) -> None:
    """Append the batch's alerts, and save each user's last accepted event as state.

    Events restored from state have null arrival columns, so they sort first. Events are sorted
    only for the few users who have both levels across the state and the batch.
    """
    state = prefilter_by_keys(
        warehouse.read(_LEVEL_ALERTS_STATE), levels.select("user_id").distinct()
    )
    events = union_all([levels, state])
    per_user = events.groupBy("user_id").agg(
        F.max("ts").alias("ts"),
        F.min_by("level", F.struct(-F.col("ts"), *ARRIVAL_COLUMNS)).alias("level"),
        (F.min("level") != F.max("level")).alias("both_levels"),
        F.count("line_no").alias("arrived"),
    )
    batch_users = per_user.filter("arrived > 0")
    pending_state = warehouse.draft(
        Change(_LEVEL_ALERTS_STATE, batch_users, "keys", notes=("both_levels",))
    )
    candidate_users = pending_state.read().filter("both_levels").select("user_id")
    alerts = _detect_level_changes(
        lookup_join(events, candidate_users, ["user_id"], "left_semi")
    )
    warehouse.append(LEVEL_ALERTS, alerts, once=batch)
    warehouse.commit(pending_state, once=batch)


def _detect_level_changes(events: DataFrame) -> DataFrame:
    """Return an alert for each accepted event whose level differs from the previous one's.

    An event is accepted if it arrived before every event with a later timestamp. The first of
    those to arrive is the next accepted event. A running minimum in descending timestamp order
    finds it, which avoids a sequential scan even for the most active users.
    """
    events = first_per_key(events, ["user_id", "ts"])
    event = F.struct(*ARRIVAL_COLUMNS, "ts", "level")
    next_event = F.col("following")
    event_pairs = with_preceding(
        events, ["user_id"], [F.desc("ts")], -epoch_hour(), F.min, event, "following"
    )
    return event_pairs.filter(
        (event < next_event) & (F.col("level") != next_event.level)
    ).select(
        "user_id",
        to_local_timestamp(next_event.ts).alias("changed_at"),
        F.col("level").alias("old_level"),
        next_event.level.alias("new_level"),
    )


def _get_batch_hours(batch: DataFrame) -> list[int]:
    """Collect a batch's distinct epoch hours. The result size is bounded by its time range."""
    return sorted(row.hour for row in batch.select("hour").distinct().collect())


def _hours_to_dates(hours: Sequence[int]) -> list[date]:
    return sorted({date(1970, 1, 1) + timedelta(hour // 24) for hour in hours})


def _in_hours(hours: Sequence[int]) -> Column:
    """Build a predicate on `hour` that is pushed down to Parquet to skip other hours' pages."""
    return F.expr(f"hour IN ({', '.join(map(str, hours))})")


def _seen(
    warehouse: Warehouse, table: Table, hours: list[int], batch: DataFrame, key: str
) -> DataFrame:
    """Read the state for `hours`, prefiltered by the batch's `key` values (others may remain)."""
    dates = _hours_to_dates(hours)
    state = warehouse.read(table, dates).filter(_in_hours(hours))
    if set(dates).isdisjoint(warehouse.dates(table)):
        return state
    return prefilter_by_keys(state, batch.select(key).distinct())


def _build_activity_state_change(
    warehouse: Warehouse, table: Table, hours: list[int], instants: DataFrame
) -> Change:
    """Build a change appending activities that are new (flagged `is_new`) or newly `played`."""
    state = _seen(warehouse, table, hours, instants, "start_time")
    combined = union_all([instants, state.withColumnRenamed("played", "was_played")])
    played = F.bool_or("played")
    was_played = F.bool_or("was_played")
    flagged = combined.groupBy("hour", "user_id", "start_time").agg(
        was_played.isNull().alias("is_new"),
        (played.eqNullSafe(True) & ~was_played.eqNullSafe(True)).alias("played"),
    )
    return Change(table, flagged.filter("is_new OR played"), notes=("is_new",))


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


_PAGE_EVENT_SCHEMA = subset(LOG_RECORDS, "user_id", "ts", "page")
_SONG_EVENT_SCHEMA = subset(LOG_RECORDS, "user_id", "ts", "page", "song", "artist")
_LEVEL_EVENT_SCHEMA = subset(LOG_RECORDS, *ARRIVAL_COLUMNS, "user_id", "ts", "level")

HOURLY_ACTIVITY_STREAM = Stream(
    "count_hours",
    _PAGE_EVENT_SCHEMA,
    _update_hourly_activity,
    prepare=_prepare_activities,
)
TOP_SONGS_STREAM = Stream(
    "rank_songs", _SONG_EVENT_SCHEMA, _update_top_songs, prepare=_prepare_song_plays
)
VISITS_STREAM = Stream(
    "extend_visits", _PAGE_EVENT_SCHEMA, _update_visits, prepare=_prepare_activities
)
LEVEL_ALERTS_STREAM = Stream(
    "raise_alerts",
    _LEVEL_EVENT_SCHEMA,
    _emit_level_alerts,
    prepare=_prepare_level_events,
)
STREAMS = (HOURLY_ACTIVITY_STREAM, TOP_SONGS_STREAM, VISITS_STREAM, LEVEL_ALERTS_STREAM)
