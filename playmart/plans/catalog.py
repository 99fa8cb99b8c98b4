"""Resolve song IDs for play events by exact match on title, artist name and duration."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.values import nan_to_null
from playmart.operators.joins import skew_join
from playmart.operators.keyed import first_per_key
from playmart.operators.sparse import sparse_lookup_join
from playmart.schemas import ARRIVAL_COLUMNS, DOUBLE, TEXT, Table, struct
from playmart.storage.scratch import materialize

# Lookup tables are unique on this join key, which uses the play events' column names.
MATCH_KEY = ("song", "artist", "length")

SONG_LOOKUP = Table(
    "song_lookup",
    struct(song=TEXT, artist=TEXT, length=DOUBLE, song_id=TEXT, artist_id=TEXT),
    key=MATCH_KEY,
)


def join_songs_with_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Inner join songs to artists, adding the artist's `name`."""
    return skew_join(songs, artists.select("artist_id", "name"), ["artist_id"])


def build_delivery_lookup(staged_songs: DataFrame) -> DataFrame:
    """Build a song lookup from one delivery, keeping the first record per match key.

    The artist name comes from the song record itself.
    """
    songs = _filter_complete_match_keys(staged_songs.dropna(subset="song_id"))
    return first_per_key(songs, MATCH_KEY).select(*MATCH_KEY, "song_id", "artist_id")


def build_dimension_lookup(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Build a lookup from the song and artist dimensions, keeping the lowest ID per match key.

    `candidates` counts the songs that share the match key.
    """
    min_ids = F.min(F.struct("song_id", "artist_id"))
    return (
        _filter_complete_match_keys(join_songs_with_artists(songs, artists))
        .groupBy(*MATCH_KEY)
        .agg(min_ids.alias("ids"), F.count("*").alias("candidates"))
        .select(*MATCH_KEY, "ids.*", "candidates")
    )


def with_song_ids(
    plays: DataFrame,
    lookup: DataFrame,
    sampled: DataFrame | None = None,
    alike_by: Sequence[str] = (),
) -> DataFrame:
    """Left join plays to a materialized song lookup, returning one row per play."""
    return sparse_lookup_join(plays, lookup, MATCH_KEY, sampled, alike_by)


def resolve_plays(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return the catalog IDs and the number of matching songs for each incoming play."""
    lookup = materialize(build_dimension_lookup(songs, artists), "lookup")
    resolved = with_song_ids(plays.select(*ARRIVAL_COLUMNS, *MATCH_KEY), lookup)
    candidate_count = F.zeroifnull("candidates").alias("candidates")
    return resolved.select(*ARRIVAL_COLUMNS, "song_id", "artist_id", candidate_count)


def _filter_complete_match_keys(songs: DataFrame) -> DataFrame:
    """Drop songs with a null or NaN in the match key, since Spark would join NaN to NaN."""
    renamed = songs.withColumnsRenamed(
        {"title": "song", "name": "artist", "duration": "length"}
    )
    return nan_to_null(renamed, *MATCH_KEY).dropna(subset=MATCH_KEY)
