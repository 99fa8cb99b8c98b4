"""Deduplicate catalog entries that describe the same recording under different song ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import nan_to_null
from playmart.operators.joins import lookup_join, skew_join
from playmart.operators.keyed import filter_new_keys
from playmart.plans.maintenance import rewrite_table
from playmart.schemas import SONGPLAYS, SONGS, TEXT, Table, struct
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

MERGED_SONGS = Table(
    "merged_songs", struct(song_id=TEXT, kept_song_id=TEXT), key=("song_id",)
)

_RECORDING_KEY = ["title", "artist_id", "duration"]


def find_duplicate_songs(songs: DataFrame) -> DataFrame:
    """Map each duplicate `song_id` to `kept_song_id`, the lowest id with its title, artist and duration."""
    candidates = nan_to_null(songs, *_RECORDING_KEY).dropna(subset=_RECORDING_KEY)
    canonical_ids = candidates.groupBy(_RECORDING_KEY).agg(
        F.min("song_id").alias("kept_song_id")
    )
    joined = skew_join(candidates, canonical_ids, _RECORDING_KEY)
    return joined.filter("song_id != kept_song_id").select(MERGED_SONGS.columns)


def merge_songs(warehouse: Warehouse) -> DataFrame:
    """Remap plays to canonical song ids, delete the duplicate songs, and return the id mapping.

    The `merged_songs` table maps every id ever removed to its canonical id. Songs are deleted last,
    so fact rows are never orphaned and a rerun after an interruption finds the same duplicates.
    """
    id_mapping = materialize(find_duplicate_songs(warehouse.read(SONGS)), "moves")
    if id_mapping.isEmpty():
        return id_mapping

    def remap_song_ids(df: DataFrame, column: str = "song_id") -> DataFrame:
        joined = lookup_join(df, id_mapping.toDF(column, "new_id"), [column])
        return joined.withColumn(column, F.coalesce("new_id", column)).select(
            df.columns
        )

    prior_merges = filter_new_keys(
        remap_song_ids(warehouse.read(MERGED_SONGS), "kept_song_id"),
        id_mapping,
        SONGS.key,
    )
    warehouse.replace(MERGED_SONGS, prior_merges.union(id_mapping))
    affected_plays = lookup_join(
        warehouse.read(SONGPLAYS), id_mapping, SONGS.key, "left_semi"
    )
    rewrite_table(warehouse, SONGPLAYS, affected_plays, remap_song_ids)
    warehouse.replace(
        SONGS, filter_new_keys(warehouse.read(SONGS), id_mapping, SONGS.key)
    )
    return id_mapping
