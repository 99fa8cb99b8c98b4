"""Test that larger input batches increase the task count rather than the task size."""

from pyspark.sql import functions as F

from playmart.operators.arranged import get_new_records_by_date
from playmart.operators.keyed import empty_dataframe, union_all
from playmart.operators.partitions import scale_session_for_rows
from playmart.plans import bulk, recovery
from playmart.schemas import LOG_RECORDS, SONG_RECORDS, SONGPLAYS, STAGING_EVENTS, TIME
from tests.helpers import NOON_MS
from tests.task_metrics import run_with_stage_metrics


def generate_events(spark, num_rows: int, tasks: int):
    """Generate synthetic events for a single day, each with a unique key."""
    return spark.range(0, num_rows, numPartitions=tasks).selectExpr(
        "timestampadd(MILLISECOND, id, TIMESTAMP_NTZ'2020-11-01') AS start_time",
        "id + 1 AS user_id",
        "'a.json' AS file_path",
        "id AS line_no",
    )


def rows_per_task(df) -> list[int]:
    partition_ids_df = df.select(F.spark_partition_id().alias("task"))
    return [row["count"] for row in partition_ids_df.groupBy("task").count().collect()]


def test_fact_sort_bounds_task_size_despite_low_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    events_df = generate_events(spark, 1_500_000, tasks=8)
    task_sizes = rows_per_task(
        get_new_records_by_date(
            events_df, events_df.filter("id < 10"), ["start_time", "user_id"]
        )
    )
    assert sum(task_sizes) == 1_499_990 and max(task_sizes) < 700_000


def test_staging_read_bounds_task_size_regardless_of_compression(spark, warehouse):
    events_df = union_all(
        [
            empty_dataframe(spark, STAGING_EVENTS.schema),
            generate_events(spark, 600_000, tasks=1),
        ]
    )
    warehouse.replace(STAGING_EVENTS, events_df)
    staged_df = warehouse.read(STAGING_EVENTS)
    assert staged_df.sparkSession is spark
    assert sorted(rows_per_task(staged_df)) == [100_000, 250_000, 250_000]


def test_load_and_reload_distribute_plays_across_tasks(spark, warehouse, configure):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Synthetic songs and plays. The first play is quarantined because its gender is too long.
    position_exprs = "'a.json' AS file_path", "id AS line_no"
    id_exprs = "string(id) AS song_id", "'A1' AS artist_id"
    songs_df = spark.range(1000).selectExpr(
        *position_exprs,
        *id_exprs,
        "string(id) AS title",
        "'Band' AS artist_name",
        "200D AS duration",
    )
    logs_df = spark.range(600_000).selectExpr(
        *position_exprs,
        f"{NOON_MS} + id * 4000 AS ts",
        "string(id % 100 + 1) AS user_id",
        "if(id = 0, 'too long', 'F') AS gender",
        "string(id % 1000) AS song",
        "'Band' AS artist",
        "200D AS length",
    )
    songs_df = union_all([empty_dataframe(spark, SONG_RECORDS), songs_df])
    logs_df = union_all([empty_dataframe(spark, LOG_RECORDS), logs_df])

    def load_and_reload() -> None:
        bulk.load_records(warehouse, songs_df, logs_df)
        recovery.reload_without_long_text(warehouse)

    _, stages = run_with_stage_metrics(spark, load_and_reload)
    matched_df = warehouse.read(SONGPLAYS).filter("song_id = song")
    assert matched_df.count() == warehouse.read(TIME).count() == 600_000
    assert 0 < max(stage.most_fetched_rows for stage in stages) < 300_000
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"


def test_enrichment_join_scales_task_count_with_input_size(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    events_df = generate_events(spark, 600_000, tasks=8)
    known_users_df = spark.range(1, 1001, numPartitions=2).selectExpr(
        "id AS user_id", "true AS is_known"
    )

    def enrich(new_df):
        return new_df.join(known_users_df, "user_id", "left").withColumn(
            "task", F.spark_partition_id()
        )

    facts_df = get_new_records_by_date(
        events_df, events_df.limit(0), ["start_time", "user_id"], enrich
    )
    task_stats = (
        facts_df.groupBy("task").agg(F.count("*"), F.count("is_known")).collect()
    )
    _, task_sizes, match_counts = zip(*task_stats)
    assert (sum(task_sizes), sum(match_counts)) == (600_000, 1000) and max(
        task_sizes
    ) < 300_000


def test_scaled_session_preserves_finer_partition_settings(spark, configure):
    settings = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    }
    for name, value in settings.items():
        configure(name, value)
    scaled_session = scale_session_for_rows(spark, count=100, rows_per_task=10)
    assert {name: scaled_session.conf.get(name) for name in settings} == settings
