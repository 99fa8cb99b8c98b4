"""Bulk load of a full delivery through staging into the star schema.

Events of all page types become facts, users keep their first-seen values, and weekdays are numbered
from Sunday. The load has two phases. `stage` commits the delivery to the staging tables, and
`load_star_schema` needs only those, so it can be called on its own to resume an interrupted load.
Any load that needs the staging tables completes an interrupted load first.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.keyed import empty_dataframe
from playmart.operators.partitions import repartition_if_underparallelized
from playmart.plans import staging, star
from playmart.plans.catalog import build_delivery_lookup
from playmart.schemas import (
    ARTISTS,
    SONG_RECORDS,
    SONGPLAYS,
    SONGS,
    STAGING_EVENTS,
    STAGING_SONGS,
    STAR_TABLES,
    TIME,
    USERS,
    Table,
)
from playmart.session import run_concurrently
from playmart.sources.delimited import parse_delimited
from playmart.sources.json_lines import parse_events, parse_songs
from playmart.sources.lines import (
    read_json_trees,
    filter_record_lines,
    truncate_at_empty_object,
)
from playmart.storage.scratch import materialize
from playmart.storage.tables import Change
from playmart.storage.warehouse import PendingChange, Warehouse


@dataclass(frozen=True)
class BulkOptions:
    """Options for a bulk load.

    `match_in` selects where songs are looked up for plays: in this delivery only, or in the dimension
    tables, which hold every song loaded so far. `zone` is the time zone for stored timestamps.
    """

    match_in: Literal["delivery", "dimensions"] = "delivery"
    zone: str = "UTC"
    on_violation: staging.OnViolation = "quarantine"

    def __post_init__(self):
        staging.check_on_violation(self.on_violation)
        if self.match_in not in ("delivery", "dimensions"):
            raise ValueError(
                f"match_in must be 'delivery' or 'dimensions', not {self.match_in!r}"
            )


DEFAULTS = BulkOptions()


def load_folders(
    warehouse: Warehouse,
    song_folder: str,
    log_folder: str,
    options: BulkOptions = DEFAULTS,
) -> None:
    """Recursively load JSON files from the song and log folders."""
    load_lines(
        warehouse, *read_json_trees(warehouse.spark, song_folder, log_folder), options
    )


def load_lines(
    warehouse: Warehouse,
    song_lines: DataFrame,
    log_lines: DataFrame,
    options: BulkOptions = DEFAULTS,
) -> None:
    """Load raw JSON lines."""
    songs_df, logs_df = run_concurrently(
        warehouse.spark,
        bulk_lines,
        [song_lines, repartition_if_underparallelized(log_lines)],
    )
    stage(warehouse, parse_songs(songs_df), parse_events(logs_df), options)
    load_star_schema(warehouse)


def load_records(
    warehouse: Warehouse,
    song_records: DataFrame,
    log_records: DataFrame,
    options: BulkOptions = DEFAULTS,
    stop_after: Table = SONGPLAYS,
) -> None:
    """Load records that are already parsed."""
    stage(
        warehouse, song_records, repartition_if_underparallelized(log_records), options
    )
    load_star_schema(warehouse, stop_after)


def load_delimited(
    warehouse: Warehouse,
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    escaped: bool = False,
    on_violation: staging.OnViolation = "quarantine",
) -> None:
    """Load pipe-delimited events. The input has no songs, so plays match against the dimensions."""
    options = BulkOptions(match_in="dimensions", on_violation=on_violation)
    events_df = parse_delimited(
        repartition_if_underparallelized(lines), STAGING_EVENTS.schema, columns, escaped
    )
    empty_songs_df = validate_bulk_songs(empty_dataframe(warehouse.spark, SONG_RECORDS))
    _stage(
        warehouse,
        options,
        songs=empty_songs_df,
        delimited=staging.validate_delimited(events_df),
    )
    load_star_schema(warehouse)


def bulk_lines(lines: DataFrame) -> DataFrame:
    """Return the record lines of JSON files, truncating each file at its first empty object."""
    return truncate_at_empty_object(filter_record_lines(lines))


def validate_bulk_songs(df: DataFrame) -> DataFrame:
    """Drop song records with an empty ID and validate the rest for staging."""
    return staging.validate_songs(staging.drop_empty_song_ids(df))


def validate_bulk_events(df: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Drop logged-out events and validate the rest for staging."""
    return staging.validate_events(staging.drop_logged_out(df), time_zone)


def stage(
    warehouse: Warehouse,
    song_records: DataFrame,
    log_records: DataFrame,
    options: BulkOptions = DEFAULTS,
) -> None:
    """Quarantine a delivery's invalid records and overwrite both staging tables with the rest."""
    songs_df = validate_bulk_songs(song_records)
    events_df = validate_bulk_events(log_records, options.zone)
    _stage(warehouse, options, songs=songs_df, logs=events_df)


def load_star_schema(
    warehouse: Warehouse, stop_after: Table = SONGPLAYS, few_instants: bool = False
) -> None:
    """Load the staged delivery into each star schema table that doesn't have it yet.

    Tables are computed concurrently and committed in dependency order: artists, songs, time, users
    and songplays. When plays are matched against the dimensions, artists and songs are committed
    before the rest are computed. See `star.new_instants` for `few_instants`.
    """
    delivery, match_in = staging.get_staged_delivery(warehouse)
    match_in_dimensions = match_in == "dimensions"
    target_tables = STAR_TABLES[: STAR_TABLES.index(stop_after) + 1]
    steps = _build_star_load_steps(
        star.scale_session_for_delivery(warehouse), match_in_dimensions, few_instants
    )

    def prepare_change(table: Table) -> PendingChange:
        return warehouse.draft(steps[table]())

    phases = [(ARTISTS, SONGS), STAR_TABLES] if match_in_dimensions else [STAR_TABLES]
    for tables in phases:
        pending_tables = [
            t
            for t in tables
            if t in target_tables and not warehouse.has_mark(t, delivery)
        ]
        warehouse.commit(
            *run_concurrently(warehouse.spark, prepare_change, pending_tables),
            once=delivery,
        )


def resume_interrupted_load(warehouse: Warehouse) -> None:
    """Finish loading the staged delivery into the star schema if its load was interrupted."""
    if staging.has_pending_delivery(warehouse):
        load_star_schema(warehouse)


def _stage(
    warehouse: Warehouse, options: BulkOptions, **validated_dfs: DataFrame
) -> None:
    """Stage a delivery and persist its match mode, so that a restart uses the same mode."""
    star.create_tables(warehouse)
    resume_interrupted_load(warehouse)
    staging.stage(
        warehouse, options.on_violation, label=options.match_in, **validated_dfs
    )


def _build_star_load_steps(
    warehouse: Warehouse, match_in_dimensions: bool, few_instants: bool
) -> dict[Table, Callable[[], Change]]:
    """Map each star schema table to a function that computes its inserts from the staged delivery."""
    songs_df = warehouse.read(STAGING_SONGS)
    events_df = warehouse.read(STAGING_EVENTS)
    dates = star.get_overlapping_dates(warehouse, events_df)

    def build_fact_inserts() -> Change:
        if match_in_dimensions:
            lookup_df = star.stored_lookup(warehouse)
        else:
            lookup_df = materialize(build_delivery_lookup(songs_df), "lookup")
        user_events_df = events_df.filter(F.col("user_id") != 0)
        return star.build_songplay_inserts(
            warehouse, user_events_df, lookup_df, dates, few_instants
        )

    return {
        ARTISTS: partial(star.new_artists, warehouse, songs_df),
        SONGS: partial(star.new_songs, warehouse, songs_df),
        TIME: partial(
            star.new_instants, warehouse, events_df, dates, few_instants=few_instants
        ),
        USERS: partial(star.new_users, warehouse, events_df),
        SONGPLAYS: build_fact_inserts,
    }
