"""Streams that load raw lines, the song catalog, plays and users into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.aggregates import first_by_arrival, latest_value
from playmart.functions.clock import to_local_timestamp
from playmart.functions.values import is_invalid_id, is_play, nan_to_null
from playmart.operators.joins import prefilter_by_keys
from playmart.operators.keyed import upsert
from playmart.plans import staging, star
from playmart.schemas import (
    ARRIVAL_COLUMNS,
    LINES,
    LOG_RECORDS,
    QUARANTINE,
    SONG_RECORDS,
    SONGPLAYS,
    TEXT,
    TIMESTAMP,
    USERS,
    Table,
    struct,
    subset,
)
from playmart.sources.events import get_level_events
from playmart.sources.json_lines import parse_events
from playmart.sources.lines import (
    is_empty_object,
    located,
    assign_line_numbers,
    filter_record_lines,
    with_sequence_number,
)
from playmart.storage.scratch import cached, kept_on_disk
from playmart.storage.tables import Change, CommitMarker
from playmart.storage.warehouse import Warehouse
from playmart.streaming.runner import Stream

EVENTS = Table("events", LOG_RECORDS, key=ARRIVAL_COLUMNS)

# The user dimension plus `level_time`, the latest event time at which the level was seen.
LIVE_USERS = USERS.with_columns(level_time=TIMESTAMP)

_USER_PROFILE_COLUMNS = ("first_name", "last_name", "gender")
_PLAY_COLUMNS = (
    "page",
    "session_id",
    "location",
    "user_agent",
    "song",
    "artist",
    "length",
)
_USER_RECORDS = subset(
    LOG_RECORDS, *ARRIVAL_COLUMNS, "user_id", "ts", "level", *_USER_PROFILE_COLUMNS
)
_PLAY_RECORDS = subset(
    LOG_RECORDS, *ARRIVAL_COLUMNS, "user_id", "ts", "level", *_PLAY_COLUMNS
)
_STAR_RECORDS = subset(LOG_RECORDS, *_PLAY_RECORDS.names, *_USER_PROFILE_COLUMNS)


def _parse_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into events, nulling mistyped fields. Malformed lines get a `reason`."""
    records = parse_events(filter_record_lines(lines).filter(~is_empty_object()))
    is_malformed = F.col("damage") == "malformed"
    return records.withColumns(
        {
            "user_id": F.when(~is_invalid_id(F.col("user_id")), F.col("user_id")),
            "reason": F.when(is_malformed, F.col("damage")),
            "record": F.when(is_malformed, F.col("line")),
        }
    ).drop("line", "damage")


def _ingest_lines(warehouse: Warehouse, parsed: DataFrame, batch: CommitMarker) -> None:
    """Append events and quarantine malformed lines in a single pass over the batch."""
    if warehouse.has_mark(EVENTS, batch):
        return
    change = Change(
        EVENTS, parsed, notes=("reason", "record"), hidden=F.isnotnull("reason")
    )
    pending_events = warehouse.draft(change)
    rejected_lines = staging.rejected(pending_events.read(), "logs").hint("rebalance")
    warehouse.append(QUARANTINE, rejected_lines, once=batch)
    warehouse.commit(pending_events, once=batch)


def _ingest_files(warehouse: Warehouse, lines: DataFrame, batch: CommitMarker) -> None:
    """Ingest raw log files. Line numbering relies on the batch's deterministic partitioning."""
    _ingest_lines(
        warehouse, _parse_lines(assign_line_numbers(with_sequence_number(lines))), batch
    )


def _prepare_songs(records: DataFrame) -> DataFrame:
    return staging.to_staging_songs(staging.drop_empty_song_ids(records))


def _load_catalog(warehouse: Warehouse, songs: DataFrame, batch: CommitMarker) -> None:
    """Insert new artists and songs, committing the artists first."""
    changes = star.new_artists(warehouse, songs), star.new_songs(warehouse, songs)
    warehouse.apply(*changes, once=batch)


def _prepare_plays(records: DataFrame) -> DataFrame:
    plays = staging.to_staging_events(records.filter(is_play()))
    return plays.drop("page", "ts").dropna(subset=SONGPLAYS.key)


def _load_songplays(
    warehouse: Warehouse, plays: DataFrame, batch: CommitMarker
) -> None:
    """Insert new facts, deduplicating against the fact table to catch duplicates of any age."""
    dates = star.get_overlapping_dates(warehouse, plays)
    lookup = star.stored_lookup(warehouse)
    inserts = star.build_songplay_inserts(
        warehouse, plays, lookup, dates, few_instants=True
    )
    warehouse.apply(inserts, once=batch)


def _load_star(warehouse: Warehouse, plays: DataFrame, batch: CommitMarker) -> None:
    """Insert new timestamps, upsert users from their latest play, and commit the new facts last.

    The batch is persisted because Spark would otherwise re-read and clean all its columns on every
    use. Its distinct timestamps are persisted too, as they prefilter the time and fact tables.
    """
    with kept_on_disk(plays), kept_on_disk(
        plays.select("start_time").distinct()
    ) as timestamps:
        dates = star.get_overlapping_dates(warehouse, timestamps)
        lookup = star.stored_lookup(warehouse)
        warehouse.apply(
            star.new_instants(
                warehouse, plays, dates, monday_first=True, few_instants=True
            ),
            _build_user_change(
                warehouse, USERS, star.derive_users_from_plays(plays), ["level"]
            ),
            star.build_songplay_inserts(
                warehouse, plays, lookup, dates, few_instants=True
            ),
            once=batch,
        )


def _aggregate_latest_levels(records: DataFrame) -> DataFrame:
    """Return each user's first profile by arrival order and latest level by event time.

    The state holds one row per user. There is no watermark, so late events are never dropped.
    """
    events = nan_to_null(get_level_events(records), *_USER_PROFILE_COLUMNS)
    return (
        events.groupBy("user_id")
        .agg(
            first_by_arrival(*_USER_PROFILE_COLUMNS).alias("first"),
            latest_value("level").alias("level"),
            to_local_timestamp(F.max("ts")).alias("level_time"),
        )
        .select("user_id", "first.*", "level", "level_time")
    )


def _upsert_users(
    warehouse: Warehouse, changed: DataFrame, batch: CommitMarker
) -> None:
    """Upsert the changed users. A retried batch is recomputed so that Spark saves its state."""
    update_columns = ["level", "level_time"]
    with cached(changed):
        user_change = _build_user_change(
            warehouse, LIVE_USERS, changed, update_columns, newest_by="level_time"
        )
        warehouse.commit(warehouse.draft(user_change), once=batch)


def _build_user_change(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    update_columns: list[str],
    newest_by: str | None = None,
) -> Change:
    """Build an upsert change that writes only the inserted or updated users."""
    existing = prefilter_by_keys(warehouse.read(table), updates.select(*table.key))
    merged = upsert(existing, updates, table.key, update_columns, newest_by)
    return Change(table, merged.filter("action != 'unchanged'"), replaces="keys")


INGEST_FILES = Stream(
    "ingest_files",
    struct(value=TEXT),
    _ingest_files,
    prepare=located,
    file_format="text",
)
INGEST_LINES = Stream("ingest_lines", LINES, _ingest_lines, prepare=_parse_lines)
LOAD_CATALOG = Stream(
    "load_catalog", SONG_RECORDS, _load_catalog, prepare=_prepare_songs
)
LOAD_SONGPLAYS = Stream(
    "load_songplays", _PLAY_RECORDS, _load_songplays, prepare=_prepare_plays
)
LOAD_STAR = Stream("load_star", _STAR_RECORDS, _load_star, prepare=_prepare_plays)
UPSERT_USERS = Stream(
    "upsert_users", _USER_RECORDS, _upsert_users, prepare=_aggregate_latest_levels
)
STREAMS = (
    INGEST_FILES,
    INGEST_LINES,
    LOAD_CATALOG,
    LOAD_SONGPLAYS,
    LOAD_STAR,
    UPSERT_USERS,
)
