"""Star schema maintenance: compaction, repairs, song ID backfills and denormalization."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import is_known
from playmart.operators.dates import collect_distinct_dates
from playmart.operators.joins import lookup_join
from playmart.operators.keyed import first_per_key, union_all, filter_new_keys
from playmart.plans import star
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS, Table
from playmart.storage.scratch import materialize
from playmart.storage.tables import Change
from playmart.storage.warehouse import Warehouse

QUARANTINED_SONGPLAYS = Table("quarantined_songplays", SONGPLAYS.schema)

_SONG_TEXT_COLUMNS = ["song", "artist"]
_ID_COLUMNS = ["song_id", "artist_id"]


def compact(warehouse: Warehouse, dates: Collection[date] | None = None) -> DataFrame:
    """Deduplicate facts by key, optionally only on `dates`, and reconcile row counts per date.

    Rows with a null key are quarantined. Among duplicates, a row with a song ID is preferred.
    The remaining columns break ties deterministically, so a retried task picks the same row.
    """
    before = warehouse.read(SONGPLAYS, dates)
    has_null_key = F.isnull("start_time") | F.isnull("user_id")
    non_key_columns = [name for name in SONGPLAYS.columns if name not in SONGPLAYS.key]
    order_by = [F.isnull("song_id"), *map(F.asc_nulls_last, non_key_columns)]
    scope = "all" if dates is None else " ".join(map(str, sorted(dates)))
    deduplicated = first_per_key(before.filter(~has_null_key), SONGPLAYS.key, order_by)
    warehouse.apply(
        Change(QUARANTINED_SONGPLAYS, before.filter(has_null_key).hint("rebalance")),
        Change(SONGPLAYS, deduplicated, "all" if dates is None else dates),
        once=("compaction", f"{warehouse.version(SONGPLAYS)} {scope}"),
    )

    snapshots = before.withColumn("after", F.lit(False)).unionByName(
        warehouse.read(SONGPLAYS, dates).withColumn("after", F.lit(True))
    )
    rows_before = F.count_if(~F.col("after"))
    rows_after = F.count_if("after")
    return snapshots.groupBy(F.to_date("start_time").alias("event_date")).agg(
        rows_before.alias("rows_before"),
        F.count_if(has_null_key).alias("quarantined"),
        (rows_before - F.count_if(has_null_key) - rows_after).alias("removed"),
        rows_after.alias("rows_after"),
    )


def merge_files(warehouse: Warehouse, table: Table) -> None:
    """Compact the small files left by repeated appends, without changing any rows.

    For a date-partitioned table, only partitions with more than one write are rewritten.
    """
    if not warehouse.is_stored_by_date(table):
        warehouse.replace(table, warehouse.read(table).hint("rebalance"))
    elif dates := warehouse.scattered_dates(table):
        warehouse.apply(Change(table, warehouse.read(table, dates), replaces=dates))


def rewrite_table(
    warehouse: Warehouse,
    table: Table,
    affected_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite a table with `transform`, limited to the partitions of `affected_df` if possible."""
    dates = None
    if warehouse.is_stored_by_date(table):
        days = [
            day
            for (day,) in affected_df.select(F.to_date(table.dated_by))
            .distinct()
            .collect()
        ]
        dates = None if None in days else days
    if dates != [] and not warehouse.is_unwritten(table):
        warehouse.apply(
            Change(table, transform(warehouse.read(table, dates)), dates or "all")
        )


def backfill(warehouse: Warehouse, songs: DataFrame) -> DataFrame:
    """Backfill IDs on existing plays from the staged `songs`, and return the updated facts.

    Facts have no song length, so a title and artist must match exactly one pair of IDs. The
    referenced songs and artists are committed first, so readers never see an orphaned foreign key.
    If the fact table is partitioned by date, only the affected partitions are rewritten.
    """
    songs = songs.filter(is_known(F.col("song_id")) & is_known(F.col("artist_id")))
    matches = materialize(
        _find_backfill_matches(warehouse.read(SONGPLAYS), songs), "late-songs"
    )

    dates = None
    if warehouse.is_stored_by_date(SONGPLAYS) and matches.filter("undated").isEmpty():
        dates = collect_distinct_dates(
            matches.select(F.explode("dates").alias("day")), "day"
        )
    facts = warehouse.read(SONGPLAYS, dates)
    new_ids = {
        c: F.when(F.col("filled"), F.col("match")[c]).otherwise(F.col(c))
        for c in _ID_COLUMNS
    }
    backfilled = (
        lookup_join(
            facts, matches.select(*_SONG_TEXT_COLUMNS, "match"), _SONG_TEXT_COLUMNS
        )
        .withColumn("filled", F.isnull("song_id") & F.isnotnull("match"))
        .withColumns(new_ids)
    )
    *_, rewritten = warehouse.apply(
        *_build_catalog_inserts(warehouse, songs, matches.select("match.*")),
        Change(
            SONGPLAYS, backfilled, "all" if dates is None else dates, notes=("filled",)
        ),
    )
    return (
        rewritten.read()
        .filter("filled")
        .select(*SONGPLAYS.key, *_SONG_TEXT_COLUMNS, *_ID_COLUMNS)
    )


def complete_dimensions(warehouse: Warehouse) -> None:
    """Insert an inferred dimension member for each orphaned foreign key.

    Reports join facts to dimensions and would otherwise silently drop those facts. Each new row
    takes the available attributes, such as the song title, from the earliest fact that references
    it; its other columns are null.
    """
    facts = warehouse.read(SONGPLAYS)
    song_artist_ids = warehouse.read(SONGS).select("artist_id")

    def infer_members(
        table: Table, source_df: DataFrame, **column_mapping: str
    ) -> Change:
        candidates = source_df.dropna(subset=table.key).select(
            *table.key,
            "start_time",
            *(F.col(old).alias(new) for new, old in column_mapping.items()),
        )
        order_by = [F.asc_nulls_last(name) for name in ("start_time", *column_mapping)]
        existing = warehouse.read(table)
        missing = filter_new_keys(
            first_per_key(candidates, table.key, order_by), existing, table.key
        )
        return Change(table, missing.to(table.schema))

    warehouse.apply(
        infer_members(ARTISTS, union_all([facts, song_artist_ids]), name="artist"),
        infer_members(SONGS, facts, title="song", artist_id="artist_id"),
        star.new_instants(warehouse, facts),
        infer_members(USERS, facts, level="level"),
    )


def denormalize_songplays(warehouse: Warehouse) -> DataFrame:
    """Return one row per fact, enriched with its user, song, artist and time attributes."""
    fact_cols = [
        "start_time",
        "user_id",
        "session_id",
        "level",
        "location",
        "song_id",
        "artist_id",
    ]
    users = warehouse.read(USERS).select("user_id", "gender")
    songs = warehouse.read(SONGS).select("song_id", "title", "duration")
    artists = warehouse.read(ARTISTS).select(
        "artist_id",
        F.col("name").alias("artist_name"),
        F.col("location").alias("artist_location"),
    )
    time = warehouse.read(TIME).select(
        "start_time", "year", "month", "day", "hour", "weekday"
    )

    # The time dimension grows with the fact table and is the most likely to need a shuffle, so join
    # it while rows are still narrow. Page views and unmatched plays, often most facts, have null IDs.
    wide_df = facts = warehouse.read(SONGPLAYS).select(fact_cols)
    for dim in (time, users, songs, artists):
        wide_df = lookup_join(
            wide_df, dim, dim.columns[:1], sampled=facts, spread_by=fact_cols
        )
    dim_cols = [
        name for dim in (users, songs, artists, time) for name in dim.columns[1:]
    ]
    return wide_df.select(*fact_cols, *dim_cols)


def _find_backfill_matches(songplays: DataFrame, songs: DataFrame) -> DataFrame:
    """Return the IDs (`match`) and play dates of each unresolved song with a unique match."""
    unresolved = (
        songplays.filter(F.isnull("song_id"))
        .select(*_SONG_TEXT_COLUMNS, F.to_date("start_time").alias("day"))
        .distinct()
        .groupBy(_SONG_TEXT_COLUMNS)
        .agg(
            F.collect_list("day").alias("dates"),
            F.bool_or(F.isnull("day")).alias("undated"),
        )
    )
    ids = F.struct(*_ID_COLUMNS)
    return (
        songs.groupBy(F.col("title").alias("song"), F.col("name").alias("artist"))
        .agg(F.min(ids).alias("match"), F.max(ids).alias("other"))
        .filter(F.col("match") == F.col("other"))
        .join(unresolved, _SONG_TEXT_COLUMNS)
        .drop("other")
    )


def _build_catalog_inserts(
    warehouse: Warehouse, songs: DataFrame, ids: DataFrame
) -> list[Change]:
    """Build inserts for the new artists and songs referenced by `ids`, as a regular load would."""
    new_songs = star.new_songs(warehouse, songs).rows
    new_songs = new_songs.join(ids.select("song_id").distinct(), "song_id", "left_semi")
    artist_ids = ids.select("artist_id").union(new_songs.select("artist_id")).distinct()
    new_artists = star.new_artists(warehouse, songs).rows.join(
        artist_ids, "artist_id", "left_semi"
    )
    return [Change(ARTISTS, new_artists), Change(SONGS, new_songs)]
