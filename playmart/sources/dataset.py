"""Access to datasets: directories holding a delivery and a star schema as `NAME.parquet` tables."""

from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.schemas import Table
from playmart.storage.scratch import scratch_path
from playmart.storage.warehouse import Warehouse

# Maps each star table to its name in a dataset.
STORED_NAMES = {
    "artists": "dim_artists",
    "songs": "dim_songs",
    "time": "dim_time",
    "users": "dim_users",
    "songplays": "fact_songplays",
}

TABLE_SCHEMAS = {
    "log_records": schemas.LOG_RECORDS,
    "song_records": schemas.SONG_RECORDS,
    "log_lines": schemas.LINES,
    "song_lines": schemas.LINES,
    "delimited_lines": schemas.LINES,
    "record_corrections": schemas.RECORD_CORRECTIONS,
    **{STORED_NAMES[table.name]: table.schema for table in schemas.STAR_TABLES},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table. An explicit schema avoids a Spark job to read the Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named dataset tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def open_job_warehouse(
    spark: SparkSession, data_dir: str, location: str | None, *seed_tables: Table
) -> Warehouse:
    """Open a job's output warehouse at `location`, defaulting to a scratch directory.

    Any of `seed_tables` missing from the warehouse is initialized with a copy from the dataset.
    """
    warehouse = Warehouse(spark, location or scratch_path(spark, "warehouse"))
    for table in seed_tables:
        warehouse.create(table, adopt=_table_path(data_dir, STORED_NAMES[table.name]))
    return warehouse


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"
