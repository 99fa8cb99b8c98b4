"""Export the star schema as plain Parquet folders for external consumers."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import STAR_TABLES
from playmart.session import run_concurrently
from playmart.storage.files import Folder
from playmart.storage.warehouse import Warehouse


def export_star(warehouse: Warehouse, location: str) -> list[str]:
    """Write a snapshot of each star schema table to `location/NAME`, replacing any previous export.

    All five tables are written to temporary folders and then renamed, so a failed write leaves the
    previous export intact. Old folders are renamed rather than deleted. Returns the paths of all
    leftover folders for a retention job to remove.
    """
    root = Folder(warehouse.spark, location)
    run_id = uuid.uuid4().hex[:12]
    # Loads commit parent tables first, so reading them last preserves referential integrity.
    tables = {table.name: warehouse.read(table) for table in reversed(STAR_TABLES)}

    def write_table(name: str) -> None:
        tables[name].write.parquet((root / f"_export-{run_id}-new-{name}").path)

    run_concurrently(warehouse.spark, write_table, list(tables))
    for name in reversed(tables):
        if root.has(name):
            root.rename(name, f"_export-{run_id}-old-{name}")
        root.rename(f"_export-{run_id}-new-{name}", name)
    return [(root / name).path for name in root.names("_export-*")]


def read_export(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read an exported table as plain Parquet, as an external consumer would."""
    return spark.read.parquet(f"{location}/{table_name}")
