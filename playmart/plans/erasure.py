"""Erase user data from every table in a warehouse.

The requested user IDs and potentially orphaned timestamps are checkpointed before any deletion,
so an interrupted run can resume even after its source rows have been deleted.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.clock import to_epoch_millis, to_local_timestamp
from playmart.functions.values import id_number
from playmart.operators.dates import collect_distinct_dates
from playmart.operators.joins import lookup_join
from playmart.operators.keyed import union_all, filter_new_keys
from playmart.plans.maintenance import rewrite_table
from playmart.plans.staging import to_staging_events
from playmart.schemas import (
    BIGINT,
    SONGPLAYS,
    TEXT,
    TIME,
    TIMESTAMP,
    USERS,
    Table,
    struct,
)
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

_ERASURE_REQUESTS = Table("erasure_requests", struct(user_id=BIGINT))
_ERASURE_TIMESTAMPS = Table("erasure_instants", struct(start_time=TIMESTAMP))

_RAW_USER_ID_PATTERN = r'"(?:userId|user_id)"\s*:\s*"?([0-9]+)\s*[",}]'


def find_inactive_users(
    warehouse: Warehouse, log_records: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the IDs of existing users with no facts or log records at or after `cutoff`."""
    existing = union_all(
        warehouse.read(table).select(*table.key) for table in (SONGPLAYS, USERS)
    )
    incoming = to_staging_events(log_records).select(*SONGPLAYS.key)
    is_recent = F.col("start_time") >= to_local_timestamp(
        F.lit(to_epoch_millis(cutoff))
    )
    return (
        union_all([existing.withColumn("is_stored", F.lit(True)), incoming])
        .groupBy("user_id")
        .agg(
            F.bool_or("is_stored").alias("is_stored"),
            F.count_if(is_recent).alias("recent"),
        )
        .filter("user_id IS NOT NULL AND is_stored AND recent = 0")
        .select("user_id")
    )


def erase(warehouse: Warehouse, user_ids: DataFrame) -> list[str]:
    """Delete the given users' facts, then the time rows this orphans, then their remaining rows.

    Covers every table with a `user_id`, and quarantined raw records that reference the user.
    Adopted files and streaming checkpoints are not modified. Pending requests from an interrupted
    run are also processed, so passing an empty `user_ids` resumes that run.

    Returns the superseded folders, which may contain erased rows until a retention job removes them.
    """
    users = _checkpoint_values(warehouse, _ERASURE_REQUESTS, user_ids)
    user_facts = lookup_join(warehouse.read(SONGPLAYS), users, USERS.key, "left_semi")
    timestamps = _checkpoint_values(warehouse, _ERASURE_TIMESTAMPS, user_facts)
    _delete_matching_rows(warehouse, SONGPLAYS, F.col("user_id"), users)

    remaining_facts = warehouse.read(
        SONGPLAYS, collect_distinct_dates(timestamps, "start_time")
    )
    orphaned = materialize(
        filter_new_keys(timestamps, remaining_facts, TIME.key), "idle-instants"
    )
    _delete_matching_rows(warehouse, TIME, F.col("start_time"), orphaned)
    for name, table in warehouse.tables().items():
        if (
            name not in (SONGPLAYS.name, _ERASURE_REQUESTS.name)
            and (user_id := _get_user_id_column(table)) is not None
        ):
            _delete_matching_rows(warehouse, table, user_id, users)
    warehouse.drop(_ERASURE_TIMESTAMPS)
    warehouse.drop(_ERASURE_REQUESTS)
    return warehouse.unused_folders()


def _checkpoint_values(warehouse: Warehouse, table: Table, df: DataFrame) -> DataFrame:
    """Persist and return the distinct values in `df` plus any left by an interrupted run."""
    values = df.select(table.columns).dropna().union(warehouse.read(table))
    warehouse.replace(table, values.distinct())
    return warehouse.read(table)


def _delete_matching_rows(
    warehouse: Warehouse, table: Table, key: Column, delete_keys: DataFrame
) -> None:
    """Delete the rows whose `key` appears in the single-column DataFrame `delete_keys`."""

    def join_on_key(df: DataFrame, how: str = "left_anti") -> DataFrame:
        return lookup_join(
            df.withColumn("_key", key), delete_keys.toDF("_key"), ["_key"], how
        )

    rewrite_table(
        warehouse, table, join_on_key(warehouse.read(table), "left_semi"), join_on_key
    )


def _get_user_id_column(table: Table) -> Column | None:
    """Return an expression that extracts each row's user ID, or None if the table has none."""
    if "user_id" in table.columns:
        is_text = table.schema["user_id"].dataType == TEXT
        return id_number(F.col("user_id")) if is_text else F.col("user_id")
    for raw_text in (
        F.col(name) for name in ("record", "line") if name in table.columns
    ):
        candidate_ids = [
            F.get_json_object(raw_text, "$.userId"),
            F.regexp_extract(raw_text, _RAW_USER_ID_PATTERN, 1),
            F.when(
                ~raw_text.startswith("{"), F.split_part(raw_text, F.lit("|"), F.lit(2))
            ),
        ]
        return F.coalesce(*map(id_number, candidate_ids))
    return None
