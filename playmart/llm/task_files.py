"""Task-side file I/O on shared storage, for formats that have no Spark writer.

Each task attempt writes to a unique file name and returns that name as a row. The rows form a
Parquet manifest, which Spark commits only for successful attempts. Readers use the manifest, so
they never see orphaned files from failed or speculative tasks.
"""

import io
import re
import uuid
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.storage.files import Folder

_MANIFEST_DIR = "manifest"
_BUFFER_BYTES = 1 << 20


def get_attempt_file_name() -> str:
    """Return a file name unique to the current task attempt."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"


def create(uri: str) -> pa.NativeFile:
    """Open a new file for writing."""
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(dirname(path))
    return filesystem.open_output_stream(path, None, _BUFFER_BYTES)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map if it is local and range reads otherwise."""
    filesystem, path = _resolve_uri(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return (pa.memory_map if is_local else filesystem.open_input_file)(path)


def open_stream(uri: str) -> io.BufferedReader:
    """Open a file for sequential reading, decompressing it based on its extension."""
    filesystem, path = _resolve_uri(uri)
    return io.BufferedReader(filesystem.open_input_stream(path), _BUFFER_BYTES)


def commit_manifest(entries: DataFrame, path: str) -> DataFrame:
    """Run the write job, then commit and return its manifest. Fails if a manifest already exists."""
    entries.write.parquet(f"{path}/{_MANIFEST_DIR}")
    return entries.sparkSession.read.schema(entries.schema).parquet(
        f"{path}/{_MANIFEST_DIR}"
    )


def has_manifest(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a manifest."""
    return Folder(spark, path).has(_MANIFEST_DIR)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest under `path`, adding a `uri` that tasks can open for each `name`."""
    uri = F.concat(F.lit(f"{Folder(spark, path).uri}/"), "name")
    return spark.read.parquet(f"{path}/{_MANIFEST_DIR}").withColumn("uri", uri)


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing into as many partitions as it has rows."""
    return files.repartition(max(files.count(), 1))


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
