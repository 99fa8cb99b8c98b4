"""Tests that denormalizing songplays avoids partition skew when most song and artist IDs are null."""

from pyspark.sql import functions as F

from playmart.plans import maintenance
from playmart.schemas import SONGPLAYS, STAR_TABLES
from playmart.sources.dataset import open_job_warehouse
from tests.helpers import NOON_MS, millis_to_datetime, write_dataset


def test_null_join_keys_do_not_cause_partition_skew(spark, configure, tmp_path):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    facts = [
        {"start_time": millis_to_datetime(NOON_MS + n), "user_id": n}
        for n in range(2000)
    ]
    facts.append({"song_id": "S1", "artist_id": "A1"})
    data_dir = write_dataset(
        tmp_path,
        fact_songplays=facts,
        dim_songs=[{"song_id": "S1", "title": "Title"}],
        dim_artists=[{"artist_id": "A1", "name": "Band"}],
    )
    warehouse = open_job_warehouse(spark, data_dir, None, *STAR_TABLES)
    wide_df = maintenance.denormalize_songplays(warehouse).withColumn(
        "task", F.spark_partition_id()
    )
    wide_pdf = wide_df.toPandas()
    assert len(wide_pdf) == warehouse.read(SONGPLAYS).count()
    assert wide_pdf[["title", "artist_name"]].dropna(how="all").values.tolist() == [
        ["Title", "Band"]
    ]
    assert wide_pdf.task.value_counts().max() < len(facts) / 4
