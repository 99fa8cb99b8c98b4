"""Incremental plays-only load: the song catalog first, then the song plays in the log files.

Only the first record of each song file is used, song ids are looked up in the dimension tables,
each user's level comes from their latest play, and weekdays are numbered from Monday. Loaded files
are tracked in the warehouse with a content hash, so a rerun or a resumed run only processes new,
appended or rewritten files. Existing fact rows are never updated.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from playmart.functions.values import is_play
from playmart.operators.joins import lookup_join
from playmart.operators.keyed import union_all
from playmart.operators.partitions import repartition_if_underparallelized
from playmart.operators.sequences import with_position
from playmart.plans import bulk, staging, star
from playmart.schemas import (
    ARRIVAL_COLUMNS,
    BIGINT,
    STAGING_EVENTS,
    STAGING_SONGS,
    TEXT,
    Table,
    struct,
)
from playmart.session import run_concurrently
from playmart.sources.json_lines import parse_events, parse_songs
from playmart.sources.lines import (
    first_of_each_file,
    in_json_file,
    read_json_trees,
    filter_record_lines,
)
from playmart.storage.scratch import kept_on_disk, materialize
from playmart.storage.tables import Change
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOADED_FILES = Table(
    "loaded_files",
    struct(source=TEXT, file_path=TEXT, last_line=BIGINT, content_hash=BIGINT),
    key=("source", "file_path"),
)


@dataclass(frozen=True)
class PlaysOptions:
    """Options for a plays-only load.

    Log files are committed in path order, in batches of `files_per_commit`, or in a single batch
    if it is unset. Files whose path sorts at or after `stop_before` are deferred to a later run.
    """

    files_per_commit: int | None = None
    stop_before: str | None = None
    on_violation: staging.OnViolation = "quarantine"

    def __post_init__(self):
        staging.check_on_violation(self.on_violation)
        if self.files_per_commit is not None and self.files_per_commit < 1:
            raise ValueError("files_per_commit must be at least 1")


DEFAULTS = PlaysOptions()


class Progress(NamedTuple):
    """Processed and total file counts for a source, including files loaded by previous runs."""

    processed: int
    found: int


def load_folders(
    warehouse: Warehouse,
    song_folder: str,
    log_folder: str,
    options: PlaysOptions = DEFAULTS,
) -> dict[str, Progress]:
    """Recursively load the JSON files in the song and log folders."""
    song_lines, log_lines = read_json_trees(warehouse.spark, song_folder, log_folder)
    # Numbering lines across many small files needs a shuffle; persist it for hashing and staging.
    with kept_on_disk(song_lines):
        return load_lines(warehouse, song_lines, log_lines, options)


def load_lines(
    warehouse: Warehouse,
    song_lines: DataFrame,
    log_lines: DataFrame,
    options: PlaysOptions = DEFAULTS,
) -> dict[str, Progress]:
    """Load raw JSON lines, parsing only the files that still need to be loaded."""

    def parse_first_song_per_file(lines: DataFrame) -> DataFrame:
        return parse_songs(first_of_each_file(filter_record_lines(lines)))

    def parse_plays(lines: DataFrame) -> DataFrame:
        # A malformed line may have been a play, so keep it to be quarantined.
        return parse_events(filter_record_lines(lines)).filter(
            is_play() | (F.col("damage") == "malformed")
        )

    songs, logs = (lines.filter(in_json_file()) for lines in (song_lines, log_lines))
    sources = _Source("songs", songs, parse_first_song_per_file), _Source(
        "logs", logs, parse_plays, options
    )
    return _load(warehouse, *sources, options.on_violation)


def load_records(
    warehouse: Warehouse,
    song_records: DataFrame,
    log_records: DataFrame,
    options: PlaysOptions = DEFAULTS,
) -> dict[str, Progress]:
    """Load records that are already parsed."""
    songs = _Source("songs", song_records, first_of_each_file)
    logs = _Source(
        "logs", log_records, lambda records: records.filter(is_play()), options
    )
    return _load(warehouse, songs, logs, options.on_violation)


def validate_plays(records: DataFrame) -> DataFrame:
    """Validate plays for staging, treating 0 as a valid user id."""
    return staging.validate_events(records, zero_is_user=True)


class _Source(NamedTuple):
    """A source's input rows, the function that extracts its `records`, and its load options."""

    name: str
    rows: DataFrame
    records: Callable[[DataFrame], DataFrame]
    options: PlaysOptions = DEFAULTS


class _FileTracker:
    """Tracks which of a source's files are already loaded and which are pending."""

    def __init__(self, warehouse: Warehouse, source: _Source):
        self._warehouse = warehouse
        self._name = source.name
        self._files = materialize(
            _get_file_states(source, warehouse.read(LOADED_FILES)), "files"
        )
        self._groups = _group_files_by_commit(
            self._files, source.options.files_per_commit
        )
        self.last_path = max((group.last for group in self._groups), default=None)

    def load(
        self, rows: DataFrame, build_changes: Callable[[DataFrame], list[Change]]
    ) -> Progress:
        """Apply the changes for each pending group's `rows`, then mark its files as loaded.

        An interruption between the two steps reprocesses one group, which is safe because every
        write is keyed and therefore idempotent.
        """
        name = self._name
        total_files = sum(group.files for group in self._groups)
        loaded_groups = [group for group in self._groups if group.state == "loaded"]
        processed = sum(group.files for group in loaded_groups)
        logger.info(
            "%s: %d files found, %d of them loaded and unchanged",
            name,
            total_files,
            processed,
        )

        for group in (group for group in self._groups if group.state == "due"):
            in_group = F.col("file_path").between(group.first, group.last)
            group_rows = rows.filter(in_group)
            files = self._files.filter(in_group)
            if any(loaded_group.last > group.first for loaded_group in loaded_groups):
                files = materialize(files.filter("state = 'due'"), "files")
                group_rows = lookup_join(group_rows, files, ["file_path"], "left_semi")
            self._warehouse.apply(
                *build_changes(group_rows), Change(LOADED_FILES, files, replaces="keys")
            )
            processed += group.files
            logger.info("%s: %d of %d files processed", name, processed, total_files)
        return Progress(processed, total_files)


def _load(
    warehouse: Warehouse,
    songs: _Source,
    logs: _Source,
    on_violation: staging.OnViolation,
) -> dict[str, Progress]:
    star.create_tables(warehouse)
    bulk.resume_interrupted_load(warehouse)
    song_tracker, log_tracker = run_concurrently(
        warehouse.spark, partial(_FileTracker, warehouse), [songs, logs]
    )

    def build_catalog_changes(rows: DataFrame) -> list[Change]:
        staging.stage(
            warehouse, on_violation, songs=staging.validate_songs(songs.records(rows))
        )
        staged = warehouse.read(STAGING_SONGS)
        return [star.new_artists(warehouse, staged), star.new_songs(warehouse, staged)]

    def build_play_changes(rows: DataFrame) -> list[Change]:
        def stage_plays() -> None:
            staging.stage(
                warehouse, on_violation, logs=validate_plays(logs.records(rows))
            )

        steps = [stage_plays, partial(star.stored_lookup, warehouse)]
        _, lookup = run_concurrently(warehouse.spark, call, steps)
        staged = warehouse.read(STAGING_EVENTS).dropna(subset="start_time")
        dates = star.get_overlapping_dates(warehouse, staged)
        return [
            star.new_instants(warehouse, staged, dates, monday_first=True),
            star.build_user_upserts(warehouse, staged, log_tracker.last_path),
            star.build_songplay_inserts(warehouse, staged, lookup, dates),
        ]

    return {
        "songs": song_tracker.load(songs.rows, build_catalog_changes),
        "logs": log_tracker.load(
            repartition_if_underparallelized(logs.rows), build_play_changes
        ),
    }


def _get_file_states(source: _Source, loaded_files: DataFrame) -> DataFrame:
    """Return a `LOADED_FILES` row for each input file, plus its state: `loaded`, `due` or `later`.

    A single shuffle both aggregates each file's rows and matches it to its `loaded_files` entry.
    """
    row_hashes = source.rows.select(
        *ARRIVAL_COLUMNS, F.xxhash64(*source.rows.columns).alias("row_hash")
    )
    tracked_files = loaded_files.filter(F.col("source") == source.name).drop("source")
    last_line = F.max("line_no")
    content_hash = F.bit_xor("row_hash")
    is_loaded = (last_line == F.max("last_line")) & (
        content_hash == F.max("content_hash")
    )
    is_deferred = F.col("file_path") >= F.lit(source.options.stop_before)
    state = F.when(is_loaded, "loaded").when(is_deferred, "later").otherwise("due")
    files = (
        union_all([row_hashes, tracked_files])
        .groupBy(F.lit(source.name).alias("source"), "file_path")
        .agg(
            last_line.alias("last_line"),
            content_hash.alias("content_hash"),
            state.alias("state"),
        )
    )
    # Tracked files that are absent from this delivery have no rows, so their hash is null.
    return files.dropna(subset="content_hash")


def _group_files_by_commit(files: DataFrame, files_per_commit: int | None) -> list[Row]:
    """Group pending files by commit and the rest by state, as sorted (first, last, state, files)."""
    group_keys = [F.col("state")]
    if files_per_commit:
        files = with_position(files, ["state"], ["file_path"], "file_no")
        commit_no = F.ceil(F.col("file_no") / files_per_commit)
        group_keys.append(F.when(F.col("state") == "due", commit_no))
    groups = files.groupBy(group_keys).agg(
        F.min("file_path").alias("first"),
        F.max("file_path").alias("last"),
        F.count("*").alias("files"),
    )
    return sorted(groups.select("first", "last", "state", "files").collect())
