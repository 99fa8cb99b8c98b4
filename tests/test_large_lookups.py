"""Test that only events that may match are shuffled when the catalog is too large to broadcast."""

import pytest
from pyspark.sql import functions as F

from playmart.plans.catalog import MATCH_KEY, with_song_ids
from playmart.storage.scratch import materialize
from tests.helpers import assert_same_rows
from tests.shuffles import run_with_shuffle_bytes

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def lookup(spark):
    key_exprs = "md5(string(id)) AS song", "'Band' AS artist", "200D AS length"
    songs_df = spark.range(2000).selectExpr(
        *key_exprs, "string(id) AS song_id", "'A1' AS artist_id"
    )
    return materialize(songs_df, "lookup")


@pytest.fixture(scope="module")
def events(spark):
    """Return synthetic events: 50% are page views, and 10% of the plays match the catalog."""
    key_exprs = (
        "if(id % 2 = 0, md5(string(id)), NULL) AS song",
        "'Band' AS artist",
        "200D AS length",
    )
    df = spark.range(0, 20_000, numPartitions=8)
    return df.selectExpr(*key_exprs, "id", "sha2(string(id), 512) AS user_agent")


@pytest.mark.parametrize("threshold", ["32k", "-1"])
def test_page_views_do_not_cause_null_key_skew(configure, events, lookup, threshold):
    configure(BROADCAST_THRESHOLD_KEY, threshold)
    joined_df = with_song_ids(events, lookup)
    assert_same_rows(joined_df, events.join(lookup, list(MATCH_KEY), "left"))
    views_pdf = (
        joined_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .query("song.isna()")
    )
    assert views_pdf.task.value_counts().max() == 10_000 / 8


def test_unmatched_plays_are_not_shuffled(spark, configure, events, lookup):
    configure(BROADCAST_THRESHOLD_KEY, "32k")
    result, shuffle_bytes = run_with_shuffle_bytes(
        spark, with_song_ids(events, lookup).toArrow
    )
    assert len(result) == 20_000 and shuffle_bytes < 40 * len(result)
