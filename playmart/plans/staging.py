"""Validate incoming records and route them to the staging and quarantine tables.

A validated record has the columns of its staging table plus three more: `fits` (whether it can be
staged), `reason` (why it is quarantined, or null) and `record` (its raw text, if quarantined).
A record that is only missing a key is both staged and quarantined, since tables that don't need
that key can still use it.
"""

import uuid
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import to_local_timestamp
from playmart.functions.values import (
    first_matching_label,
    id_number,
    is_invalid_id,
    is_empty,
    is_known,
    is_missing,
    exceeds_max_length,
    nan_to_null,
)
from playmart.operators.keyed import union_all, filter_new_keys
from playmart.schemas import (
    ARRIVAL_COLUMNS,
    EVENT_TEXT_LIMITS,
    QUARANTINE,
    SONG_TEXT_LIMITS,
    SONGPLAYS,
    STAGING_EVENTS,
    STAGING_SONGS,
)
from playmart.sources.delimited import to_delimited_line, parse_delimited
from playmart.sources.json_lines import to_json_line
from playmart.storage.tables import Change, CommitMarker
from playmart.storage.warehouse import Warehouse

OnViolation = Literal["quarantine", "raise"]

_WRITER = "staging"
_VALIDATION_COLUMNS = ("fits", "reason", "record")
_STAGING_TABLE_BY_SOURCE = {
    "songs": STAGING_SONGS,
    "logs": STAGING_EVENTS,
    "delimited": STAGING_EVENTS,
}


class DeliveryError(ValueError):
    """Raised when a delivery contains invalid records and `on_violation` is `raise`."""


def drop_empty_song_ids(records: DataFrame) -> DataFrame:
    """Drop songs with an empty id. Null ids are kept so that their artists are still loaded."""
    return records.filter(~is_empty(F.col("song_id")))


def drop_logged_out(records: DataFrame) -> DataFrame:
    """Drop events with an empty user id. Null ids are kept so that they get reported."""
    return records.filter(~is_empty(F.col("user_id")))


def to_staging_songs(records: DataFrame) -> DataFrame:
    """Rename song columns to match staging and replace NaN with null, without validating."""
    renames = {
        f"artist_{name}": name for name in ("name", "location", "latitude", "longitude")
    }
    return nan_to_null(
        records.withColumnsRenamed(renames), *STAGING_SONGS.value_columns
    )


def to_staging_events(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Cast log records to the staging types and replace NaN with null, without validating."""
    casts = {
        "start_time": to_local_timestamp(F.col("ts"), zone),
        "user_id": id_number(F.col("user_id")),
    }
    return nan_to_null(records.withColumns(casts), *STAGING_EVENTS.value_columns)


def validate_songs(records: DataFrame) -> DataFrame:
    """Convert song records to staging rows, validating text lengths, song id and artist id."""
    validated = _with_validation_result(
        records,
        _build_length_checks(SONG_TEXT_LIMITS),
        _build_missing_value_checks("song_id", "artist_id"),
    )
    return to_staging_songs(validated).select(
        *STAGING_SONGS.columns, *_VALIDATION_COLUMNS
    )


def validate_events(
    records: DataFrame, zone: str = "UTC", zero_is_user: bool = False
) -> DataFrame:
    """Convert log records to staging rows, validating text lengths and both fact key columns."""
    user_id = F.col("user_id")
    blocking_checks = {
        "mistyped_user_id": is_invalid_id(user_id)
    } | _build_length_checks(EVENT_TEXT_LIMITS)
    is_missing_ts = to_local_timestamp(F.col("ts"), zone).isNull()
    nonblocking_checks = {
        "missing_ts": is_missing_ts,
        "missing_user_id": ~is_known(user_id),
    }
    if not zero_is_user:
        nonblocking_checks["zero_user_id"] = id_number(user_id) == 0
    validated = _with_validation_result(records, blocking_checks, nonblocking_checks)
    return to_staging_events(validated, zone).select(
        *STAGING_EVENTS.columns, *_VALIDATION_COLUMNS
    )


def validate_delimited(parsed: DataFrame) -> DataFrame:
    """Convert parsed pipe-delimited events to staging rows, validating them like log records.

    A parseable line is quarantined in canonical form, with all fields escaped and in schema order,
    so it can be parsed again regardless of its delivery's column layout.
    """
    nonblocking_checks = {
        "missing_ts": F.isnull("start_time"),
        "missing_user_id": F.isnull("user_id"),
        "zero_user_id": F.col("user_id") == 0,
    }
    canonical_line = to_delimited_line(STAGING_EVENTS.value_columns)
    line = F.when(F.isnull("reason"), canonical_line).otherwise(F.col("line"))
    records = parsed.withColumn("line", line).withColumnRenamed("reason", "damage")
    validated = _with_validation_result(
        records, _build_length_checks(EVENT_TEXT_LIMITS), nonblocking_checks
    )
    cleaned = nan_to_null(validated, *STAGING_EVENTS.value_columns)
    return cleaned.select(*STAGING_EVENTS.columns, *_VALIDATION_COLUMNS)


def stage(
    warehouse: Warehouse,
    on_violation: OnViolation = "quarantine",
    label: str = "",
    **screened: DataFrame,
) -> list[DataFrame]:
    """Overwrite the staging table of each source (e.g. `songs`) and quarantine invalid records.

    Records are parsed and written in a single pass, and quarantine rows are read from the written
    files before they are committed. A delivery with a `label` is intended for the star schema and
    cannot be overwritten until it is loaded. Returns each source's validated records as written.
    """
    if has_pending_delivery(warehouse):
        raise RuntimeError(
            "A stopped bulk load still needs the staging tables; finish it first."
        )
    pending_writes = warehouse.write(
        *(
            Change(
                _STAGING_TABLE_BY_SOURCE[source],
                df,
                "all",
                notes=_VALIDATION_COLUMNS,
                hidden=~F.col("fits"),
            )
            for source, df in screened.items()
        )
    )
    written = [pending_write.read() for pending_write in pending_writes]
    invalid_records = union_all(map(rejected, written, screened))
    if on_violation == "raise":
        _raise_on_invalid_records(invalid_records)
    else:
        warehouse.apply(build_quarantine_inserts(warehouse, invalid_records))
    warehouse.commit(*pending_writes, once=(_WRITER, f"{uuid.uuid4().hex} {label}"))
    return written


def get_staged_delivery(warehouse: Warehouse) -> tuple[CommitMarker, str]:
    """Return the commit marker and label of the songs and events last staged together."""
    songs_marker, events_marker = (
        warehouse.last_mark(t, _WRITER) for t in (STAGING_SONGS, STAGING_EVENTS)
    )
    if songs_marker is None or songs_marker != events_marker:
        raise RuntimeError(
            "Staging doesn't hold one whole delivery; run the load from the start."
        )
    return (_WRITER, songs_marker), songs_marker.partition(" ")[2]


def has_pending_delivery(warehouse: Warehouse) -> bool:
    """Return whether staging holds a complete, labelled delivery not yet in the fact table."""
    songs_marker, events_marker, facts_marker = (
        warehouse.last_mark(table, _WRITER)
        for table in (STAGING_SONGS, STAGING_EVENTS, SONGPLAYS)
    )
    return songs_marker == events_marker != facts_marker and bool(
        songs_marker and songs_marker.partition(" ")[2]
    )


def stage_delimited(
    warehouse: Warehouse,
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    escaped: bool = False,
) -> DataFrame:
    """Overwrite the staged events with pipe-delimited lines parsed by `parse_delimited`.

    Returns one row per line, with its staged values or the `reason` it was quarantined.
    """
    is_valid = F.isnull("reason")
    parsed = parse_delimited(lines, STAGING_EVENTS.schema, columns, escaped)
    validated = parsed.withColumns(
        {"fits": is_valid, "record": F.when(~is_valid, F.col("line"))}
    )
    [written] = stage(warehouse, delimited=validated)
    return written.select(*STAGING_EVENTS.columns, "reason")


def rejected(screened: DataFrame, source: str) -> DataFrame:
    """Return quarantine rows for the validated records with a non-null `reason`."""
    invalid_records = screened.dropna(subset="reason").withColumn(
        "source", F.lit(source)
    )
    return invalid_records.select(QUARANTINE.columns)


def reject_songs_missing_value(records: DataFrame, column: str) -> DataFrame:
    """Return quarantine rows for the song records with a missing value in `column`."""
    return rejected(
        _with_validation_result(records, _build_missing_value_checks(column), {}),
        "songs",
    )


def build_quarantine_inserts(
    warehouse: Warehouse, invalid_records: DataFrame
) -> Change:
    """Build inserts for records not already quarantined, rebalanced to avoid small files."""
    new_records = filter_new_keys(
        invalid_records, warehouse.read(QUARANTINE), QUARANTINE.columns
    )
    return Change(QUARANTINE, new_records.hint("rebalance"))


def summarize_quarantine(warehouse: Warehouse) -> DataFrame:
    """Return the record count, file count and first occurrence for each source and reason."""
    grouped = warehouse.read(QUARANTINE).groupBy("source", "reason")
    summary = grouped.agg(
        F.count("*").alias("records"),
        F.count_distinct("file_path").alias("files"),
        F.min(F.struct(*ARRIVAL_COLUMNS)).alias("first"),
    )
    return summary.select("source", "reason", "records", "files", "first.*")


def check_on_violation(value: str) -> None:
    """Fail fast on an unsupported `on_violation` value."""
    if value not in ("quarantine", "raise"):
        raise ValueError(f"on_violation must be 'quarantine' or 'raise', not {value!r}")


def _raise_on_invalid_records(invalid_records: DataFrame) -> None:
    if counts := sorted(invalid_records.groupBy("source", "reason").count().collect()):
        summary = ", ".join(
            f"{count} {reason} in {source}" for source, reason, count in counts
        )
        raise DeliveryError(f"Unusable records: {summary}")


def _build_length_checks(limits: dict[str, int]) -> dict[str, Column]:
    return {
        f"too_long_{name}": exceeds_max_length(F.col(name), limit)
        for name, limit in limits.items()
    }


def _build_missing_value_checks(*columns: str) -> dict[str, Column]:
    return {f"missing_{name}": is_missing(F.col(name)) for name in columns}


def _with_validation_result(
    records: DataFrame,
    blocking_checks: dict[str, Column],
    nonblocking_checks: dict[str, Column],
) -> DataFrame:
    """Add the validation columns. Any failed check sets `reason`; only blocking ones prevent staging.

    Records parsed from JSON already have `line` and `damage`; others are serialized to a JSON line.
    """
    blocking_reason = first_matching_label(blocking_checks)
    if "damage" in records.columns:
        blocking_reason = F.coalesce("damage", blocking_reason)
        raw_line = F.col("line")
    else:
        raw_line = to_json_line(records.columns)
    return (
        records.withColumn("misfit", blocking_reason)
        .withColumn(
            "reason",
            F.coalesce(
                "misfit",
                *(F.when(cond, name) for name, cond in nonblocking_checks.items()),
            ),
        )
        .withColumns(
            {
                "fits": F.isnull("misfit"),
                "record": F.when(F.isnotnull("reason"), raw_line),
            }
        )
    )
