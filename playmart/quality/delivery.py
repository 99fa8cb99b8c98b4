"""Checks for rejected, dropped and late-arriving records, run before or alongside a load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.aggregates import sum_where
from playmart.functions.clock import valid_millis, to_local_timestamp
from playmart.functions.values import (
    NAN_TEXT,
    first_matching_label,
    id_number,
    is_invalid_id,
    is_empty,
    exceeds_max_length,
    is_play,
)
from playmart.operators.dates import collect_distinct_dates, filter_by_dates
from playmart.operators.keyed import union_all
from playmart.plans.staging import drop_logged_out, drop_empty_song_ids
from playmart.schemas import (
    ARRIVAL_COLUMNS,
    EVENT_TEXT_LIMITS,
    SONG_TEXT_LIMITS,
    SONGPLAYS,
    struct,
)
from playmart.sources.events import get_user_events
from playmart.sources.json_lines import with_parsed_json
from playmart.sources.lines import (
    union_with_source,
    in_json_file,
    is_blank,
    is_empty_object,
    with_stop_line,
)


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """The lines that a bulk load doesn't read as a record, each with the first reason that fits."""
    reason = first_matching_label(
        {
            "ignored_file": ~in_json_file(),
            "after_stop": F.col("line_no") > F.col("stop_line"),
            "empty_object": is_empty_object(),
            "blank": is_blank(),
            "malformed": F.isnull("object"),
        }
    )
    parsed = with_parsed_json(with_stop_line(lines), "object", F.col("line"), struct())
    return parsed.select(*ARRIVAL_COLUMNS, reason.alias("reason"), "line").dropna(
        subset="reason"
    )


def find_missing_values(song_records: DataFrame, log_records: DataFrame) -> DataFrame:
    """Return one row per record and key column that would be null after cleaning."""

    def check_text(name: str) -> Column:
        return first_matching_label(
            {"missing": F.isnull(name), "nan_text": F.col(name) == NAN_TEXT}
        )

    song_checks = {
        "song_id": check_text("song_id"),
        "artist_id": check_text("artist_id"),
    }
    log_checks = {
        "ts": F.when(valid_millis(F.col("ts")).isNull(), "missing"),
        "user_id": check_text("user_id"),
    }
    return union_with_source(
        songs=_explode_violations(drop_empty_song_ids(song_records), song_checks),
        logs=_explode_violations(drop_logged_out(log_records), log_checks),
    ).drop("value")


def find_invalid_values(song_records: DataFrame, log_records: DataFrame) -> DataFrame:
    """Return one row per record and column whose value is too long or has the wrong type."""

    def check_lengths(limits: dict[str, int]) -> dict[str, Column]:
        return {
            n: F.when(exceeds_max_length(F.col(n), limit), "too_long")
            for n, limit in limits.items()
        }

    user_id_check = {"user_id": F.when(is_invalid_id(F.col("user_id")), "not_integer")}
    return union_with_source(
        songs=_explode_violations(song_records, check_lengths(SONG_TEXT_LIMITS)),
        logs=_explode_violations(
            log_records, check_lengths(EVENT_TEXT_LIMITS) | user_id_check
        ),
    )


def reconcile_files(log_records: DataFrame, songplays: DataFrame) -> DataFrame:
    """Count the records per log file that a bulk load adds to `songplays` or skips, by reason.

    Duplicates are aggregated per file first, so each key has at most one row per file. Each key is
    attributed to the first file that contains it. Existing facts have a null path and sort first.
    """
    user_id = id_number(F.col("user_id"))
    start_time = to_local_timestamp(F.col("ts"))
    is_valid = (user_id != 0) & start_time.isNotNull()
    for name, limit in EVENT_TEXT_LIMITS.items():
        is_valid &= ~exceeds_max_length(F.col(name), limit)
    records = log_records.select(
        "file_path",
        is_empty(F.col("user_id")).alias("logged_out"),
        F.when(is_valid, start_time).alias("start_time"),
        F.when(is_valid, user_id).alias("user_id"),
    )
    dates = collect_distinct_dates(
        log_records.select(start_time.alias("start_time")), "start_time"
    )
    stored_keys = filter_by_dates(songplays, "start_time", dates).select(*SONGPLAYS.key)
    key_counts = union_all([records, stored_keys]).groupBy(records.columns).count()

    has_key = F.isnotnull("user_id")
    is_stored = F.isnull("owner")
    # Partition null-key records by file so they aren't all shuffled to a single task.
    key_window = Window.partitionBy(
        *SONGPLAYS.key, F.when(~has_key, F.col("file_path"))
    )
    ordered_window = key_window.orderBy(F.asc_nulls_first("file_path"))
    attributed = key_counts.withColumn(
        "owner", F.first("file_path").over(ordered_window)
    )
    added_count = F.count_if(has_key & (F.col("owner") == F.col("file_path")))
    return (
        attributed.dropna(subset="file_path")
        .groupBy("file_path")
        .agg(
            F.sum("count").alias("records"),
            sum_where(F.col("logged_out")).alias("logged_out"),
            sum_where(~has_key & ~F.col("logged_out")).alias("rejected"),
            sum_where(is_stored).alias("already_stored"),
            (sum_where(has_key & ~is_stored) - added_count).alias("duplicate"),
            added_count.alias("added"),
        )
    )


def find_plays_dropped_for_page_views(log_records: DataFrame) -> DataFrame:
    """Return plays a bulk load drops because an earlier page view has the same user and time."""
    arrival = F.struct(*ARRIVAL_COLUMNS)
    events_by_key = (
        get_user_events(log_records)
        .groupBy("start_time", "user_id")
        .agg(
            F.min_by("page", arrival).alias("page"),
            F.min_by(F.struct("song", "artist"), F.when(is_play(), arrival)).alias(
                "play"
            ),
            F.count_if(is_play()).alias("plays"),
        )
    )
    return events_by_key.filter(~is_play() & (F.col("plays") > 0)).select(
        "start_time", "user_id", F.col("page").alias("kept_page"), "play.*", "plays"
    )


def count_late_arrivals(log_records: DataFrame) -> DataFrame:
    """Count records by event date and days late, with the cumulative share per event date.

    The arrival date is parsed from the file path.
    """
    file_date = F.regexp_extract("file_path", "[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
    delay_counts = (
        log_records.groupBy(
            "file_path", F.to_date(to_local_timestamp(F.col("ts"))).alias("event_date")
        )
        .count()
        .filter(F.col("event_date").isNotNull() & (F.year(file_date) > 0))
        .groupBy("event_date", F.datediff(file_date, "event_date").alias("days_late"))
        .agg(F.sum("count").alias("records"))
    )
    window = Window.partitionBy("event_date")
    share = F.sum("records").over(window.orderBy("days_late")) / F.sum("records").over(
        window
    )
    return delay_counts.withColumn("complete_share", share)


def count_missing_events(log_records: DataFrame) -> DataFrame:
    """Count missing events by session start date.

    The app numbers each session's events from 0, whether or not the user is logged in, so a gap in
    the sequence indicates a lost or late event. Events missing from the end can't be detected.
    """
    sequence_number = F.col("item_in_session")
    sessions = (
        log_records.filter(F.isnotnull("session_id") & (sequence_number >= 0))
        .groupBy("session_id")
        .agg(
            F.to_date(to_local_timestamp(F.min(valid_millis(F.col("ts"))))).alias(
                "session_date"
            ),
            F.count_distinct(sequence_number).alias("received"),
            (F.max(sequence_number).cast("bigint") + 1).alias("sent"),
        )
    )
    missing_count = F.col("sent") - F.col("received")
    return sessions.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        F.count_if(missing_count > 0).alias("incomplete_sessions"),
        F.sum("received").alias("received_events"),
        F.sum(missing_count).alias("missing_events"),
        (F.sum(missing_count) / F.sum("sent")).alias("missing_share"),
    )


def _explode_violations(records: DataFrame, reasons: dict[str, Column]) -> DataFrame:
    """Return one row per record and column with a non-null reason, in a single pass."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            reason.alias("reason"),
            F.col(name).cast("string").alias("value"),
        )
        for name, reason in reasons.items()
    ]
    violations = records.filter(F.coalesce(*reasons.values()).isNotNull())
    return violations.select(*ARRIVAL_COLUMNS, F.inline(F.array(*checks))).dropna(
        subset="reason"
    )
