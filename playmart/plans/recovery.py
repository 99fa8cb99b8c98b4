"""Correct quarantined records, reload the valid ones, and remove them from quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import id_number, exceeds_max_length
from playmart.operators.keyed import last_per_key, union_all, filter_new_keys
from playmart.plans import bulk, staging
from playmart.schemas import (
    ARRIVAL_COLUMNS,
    EVENT_TEXT_LIMITS,
    LOG_RECORDS,
    QUARANTINE,
    SONG_RECORDS,
    SONG_TEXT_LIMITS,
    STAGING_EVENTS,
    TEXT,
)
from playmart.session import run_concurrently
from playmart.sources.delimited import PARSE_ERROR_REASONS, parse_delimited
from playmart.sources.json_lines import parse_events, parse_songs
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

_SCHEMA_BY_SOURCE = {"songs": SONG_RECORDS, "logs": LOG_RECORDS}


def read_quarantined_songs(warehouse: Warehouse) -> DataFrame:
    """Parse quarantined song records from their raw lines, including `line` and `damage`."""
    return parse_songs(_read_quarantined_lines(warehouse, "songs"))


def read_quarantined_events(warehouse: Warehouse) -> DataFrame:
    """Parse quarantined log records from their raw lines, including `line` and `damage`."""
    return parse_events(_read_quarantined_lines(warehouse, "logs"))


def read_quarantined_delimited(warehouse: Warehouse) -> DataFrame:
    """Return the quarantined pipe-delimited events, excluding those with parse errors."""
    lines = _read_quarantined_lines(warehouse, "delimited").filter(
        ~F.col("reason").isin(*PARSE_ERROR_REASONS)
    )
    return parse_delimited(lines, STAGING_EVENTS.schema, escaped=True)


def reload(
    warehouse: Warehouse,
    song_records: DataFrame,
    log_records: DataFrame,
    zone: str = "UTC",
    delimited: DataFrame | None = None,
) -> None:
    """Bulk-load the corrected records that now pass validation and remove them from quarantine.

    Records are identified by file path and line number, and any with `damage` still set are invalid.
    Their original delivery is no longer in staging, so song ids are looked up in the dimension
    tables. An interrupted load is resumed first. The quarantine is updated last, so after a failure
    the records are still quarantined and can safely be reloaded.
    """
    validated = {
        "songs": bulk.validate_bulk_songs(song_records),
        "logs": bulk.validate_bulk_events(log_records, zone),
    }
    if delimited is not None:
        validated["delimited"] = staging.validate_delimited(delimited)

    def materialize_source(source: str) -> DataFrame:
        return materialize(
            validated[source].withColumn("source", F.lit(source)), "screened"
        )

    songs, *events = run_concurrently(
        warehouse.spark, materialize_source, list(validated)
    )
    bulk.resume_interrupted_load(warehouse)
    valid_by_source = {
        "songs": _filter_valid(songs),
        "logs": _filter_valid(union_all(events)),
    }
    staging.stage(warehouse, label="dimensions", **valid_by_source)
    # There are few records, but they can be spread across every date partition.
    bulk.load_star_schema(warehouse, few_instants=True)

    # A rewritten file can leave two records with the same line number, only one of them valid.
    record_key = ["source", *ARRIVAL_COLUMNS]
    results = (
        union_all([songs, *events])
        .groupBy(record_key)
        .agg(F.max("reason").alias("reason"))
    )
    warehouse.replace(
        QUARANTINE,
        filter_new_keys(warehouse.read(QUARANTINE), _filter_valid(results), record_key),
    )


def reload_corrected(
    warehouse: Warehouse, corrections: DataFrame, zone: str = "UTC"
) -> None:
    """Apply producer-supplied corrections to the quarantined records and reload them."""
    songs = apply_corrections(read_quarantined_songs(warehouse), corrections, "songs")
    reload(
        warehouse,
        songs,
        apply_corrections(read_quarantined_events(warehouse), corrections, "logs"),
        zone,
    )


def apply_corrections(
    records: DataFrame, corrections: DataFrame, source: str
) -> DataFrame:
    """Apply the latest correction for each field to `songs` or `logs` records.

    A correction (correction_id, source, file_path, line_no, column_name, new_value) can set or
    clear a text field or `ts`, which accepts 1 to 18 digits. Any other correction is ignored.
    """
    fields = [
        field
        for field in _SCHEMA_BY_SOURCE[source]
        if field.name not in ARRIVAL_COLUMNS
    ]
    correctable_columns = [
        field.name for field in fields if field.name == "ts" or field.dataType == TEXT
    ]
    applicable = corrections.filter(
        (F.col("source") == source) & F.col("column_name").isin(correctable_columns)
    )
    latest = last_per_key(
        applicable, [*ARRIVAL_COLUMNS, "column_name"], ["correction_id"]
    )
    entries = F.collect_list(F.struct("column_name", "new_value"))
    corrections_by_record = latest.groupBy(*ARRIVAL_COLUMNS).agg(
        F.map_from_entries(entries).alias("new")
    )

    def get_corrected_value(name: str) -> Column:
        new_value = (
            id_number(F.col("new")[name]) if name == "ts" else F.col("new")[name]
        )
        return F.when(F.map_contains_key("new", name), new_value).otherwise(F.col(name))

    joined = records.join(corrections_by_record, list(ARRIVAL_COLUMNS), "left")
    return joined.withColumns(
        {name: get_corrected_value(name) for name in correctable_columns}
    ).drop("new")


def reload_without_long_text(warehouse: Warehouse, zone: str = "UTC") -> None:
    """Reload records that only failed length checks, replacing the overlong values with null.

    A play shouldn't be missing from the charts because its user's surname is too long. Values are
    not truncated, since a truncated title or id could collide with another.
    """
    songs = _clear_overlong_text(read_quarantined_songs(warehouse), SONG_TEXT_LIMITS)
    events = _clear_overlong_text(read_quarantined_events(warehouse), EVENT_TEXT_LIMITS)
    delimited = _clear_overlong_text(
        read_quarantined_delimited(warehouse), EVENT_TEXT_LIMITS
    )
    reload(warehouse, songs, events, zone, delimited)


def _read_quarantined_lines(warehouse: Warehouse, source: str) -> DataFrame:
    quarantined = warehouse.read(QUARANTINE).filter(F.col("source") == source)
    return quarantined.select(*ARRIVAL_COLUMNS, F.col("record").alias("line"), "reason")


def _filter_valid(validated: DataFrame) -> DataFrame:
    return validated.filter(F.isnull("reason"))


def _clear_overlong_text(records: DataFrame, limits: dict[str, int]) -> DataFrame:
    cleaned_columns = {
        c: F.when(~exceeds_max_length(F.col(c), limit), F.col(c))
        for c, limit in limits.items()
    }
    return records.withColumns(cleaned_columns)
