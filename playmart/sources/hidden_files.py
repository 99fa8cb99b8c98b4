"""Read files that Spark skips because a file or directory name starts with `_` or a dot."""

import io
import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from playmart.storage.files import Folder

# Spark still reads `_` names that contain `=`, and directories named like Parquet summary files.
_SPARK_HIDDEN_PATH_PATTERN = re.compile(
    r"/\.|/_(?!(common_)?metadata[^/]*/)[^/=]*(/|\Z)"
)
_WRITER_ARTIFACT_PATTERN = re.compile(r"/_temporary/|/_SUCCESS\Z|/\.[^/]*\.crc\Z")

_FILES_PER_TASK = 64
_BATCH_CHARACTERS = 4 << 20


def hidden_files(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Recursively list the files matching `glob` that Spark would skip.

    Hadoop success markers, checksums and temporary output are not data, so they are excluded.
    """
    return sorted(
        root + path
        for root, paths in Folder(spark, folder).trees().items()
        for path in paths
        if _SPARK_HIDDEN_PATH_PATTERN.search(path)
        and not _WRITER_ARTIFACT_PATTERN.search(path)
        and fnmatchcase(path.rpartition("/")[2], glob)
    )


def read_hidden_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read files as (file_path, line_no, line), splitting lines like Spark's text reader.

    Tasks open the files with Arrow, which supports mounted paths, HDFS and common object stores.
    """

    # A nested function is pickled by value, so executors don't need this library installed.
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            fs, fs_path = FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", path), safe="/:@")
            )
            with io.TextIOWrapper(
                fs.open_input_stream(fs_path), "utf-8-sig", "replace"
            ) as stream:
                start_line = 1
                while lines := [
                    line.rstrip("\n") for line in stream.readlines(_BATCH_CHARACTERS)
                ]:
                    line_numbers = range(start_line, start_line + len(lines))
                    columns = {
                        "file_path": [path] * len(lines),
                        "line_no": line_numbers,
                        "line": lines,
                    }
                    yield pa.record_batch(columns)
                    start_line = line_numbers.stop

    num_tasks = max(
        len(paths) // _FILES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    paths_df = spark.createDataFrame(pa.table({"path": paths})).repartition(
        min(num_tasks, len(paths))
    )
    return paths_df.mapInArrow(
        read_partition, "file_path string, line_no long, line string"
    )
