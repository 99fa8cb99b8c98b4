"""Tests that fuzzy matching does not duplicate a play's text for each segment of its title."""

from hashlib import sha512

from playmart.quality.matching import find_fuzzy_matches
from playmart.schemas import LOG_RECORDS, SONG_RECORDS
from tests.helpers import (
    create_df,
    add_file_positions,
    make_play,
    collect_sorted_rows,
    make_song,
)
from tests.shuffles import run_with_shuffle_bytes


def test_shuffle_size_is_bounded_for_unmatched_titles(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Synthetic titles that don't compress, plus one deliberate misspelling.
    titles = [sha512(bytes(n)).hexdigest() for n in range(2000)]
    logs_df = create_df(
        spark,
        LOG_RECORDS,
        add_file_positions(make_play(song=text) for text in [*titles, "titel"]),
    )
    songs_df = create_df(spark, SONG_RECORDS, add_file_positions([make_song()]))
    actual, shuffle_bytes = run_with_shuffle_bytes(
        spark,
        lambda: collect_sorted_rows(
            find_fuzzy_matches(logs_df, songs_df), "song", "song_id", "edits"
        ),
    )
    assert actual == [
        *((title, None, None) for title in sorted(titles)),
        ("titel", "S1", 2),
    ]
    assert shuffle_bytes < 8 * sum(map(len, titles))
