"""Run a stream on a landing folder, or replay a stored dataset through it."""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.sources.hidden_files import hidden_files
from playmart.storage.files import Folder
from playmart.storage.tables import CommitMarker
from playmart.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PATH_SAMPLE_SIZE = 1000


@dataclass(frozen=True)
class Stream:
    """A streaming job that updates warehouse tables from incoming files with the given `schema`.

    `prepare` transforms the streaming DataFrame and may be stateful. `apply` then writes each
    micro-batch. After a failure Spark retries the same batch with the same commit marker, so
    `apply` must be idempotent.
    """

    name: str
    schema: StructType
    apply: Callable[[Warehouse, DataFrame, CommitMarker], None]
    prepare: Callable[[DataFrame], DataFrame]
    file_format: str = "parquet"


def start(
    stream: Stream,
    warehouse: Warehouse,
    landing_path: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
    merge: bool = True,
) -> StreamingQuery:
    """Start or resume a stream that reads files recursively from `landing_path` in arrival order.

    The query polls at `trigger_interval`, such as "1 minute", or stops once it has caught up if no
    interval is given. `files_per_batch` splits a backlog into micro-batches, oldest files first,
    so a failure only repeats one batch. `merge` compacts the stream's tables as small writes
    accumulate. Spark's file source skips names that begin with `_` or a dot; any such files
    present at startup are logged.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream.apply(warehouse, batch_df, (stream.name, batch_id))
        for table in warehouse.tables().values() if merge else ():
            if warehouse.has_mark(table, (stream.name, batch_id)):
                warehouse.merge_small_writes(table)

    for path in hidden_files(warehouse.spark, landing_path):
        logger.warning(
            "Skipping %s for its hidden name; only a batch load can read it", path
        )
    reader = warehouse.spark.readStream.format(stream.file_format).schema(stream.schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream_df = stream.prepare(reader.load(landing_path, recursiveFileLookup=True))
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option(
            "checkpointLocation", f"{warehouse.stream_path(stream.name)}/checkpoint"
        )
        .trigger(**trigger)
        .start()
    )


def replay(stream: Stream, warehouse: Warehouse, df: DataFrame, waves: int = 2) -> None:
    """Backfill a stream's tables from a stored dataset, as if its files arrived in path order.

    A stored table's files are unordered, so the columns the stream reads are copied to a landing
    folder in `waves` batches. After each one, the stream resumes from its checkpoint, catches up
    and stops. Calling this again resumes the same dataset's replay or adds another dataset.
    """
    stream_folder = Folder(warehouse.spark, warehouse.stream_path(stream.name))
    landing_folder = stream_folder / "landing"
    landing_folder.create()
    bounds = _compute_batch_boundaries(df, waves)
    replay_id = uuid.uuid5(
        uuid.NAMESPACE_URL, repr([sorted(df.inputFiles()), bounds])
    ).hex
    for index, (lower, upper) in enumerate(zip(["", *bounds], [*bounds, None])):
        if not landing_folder.has(batch_name := f"{replay_id}-wave-{index}"):
            batch_df = df.filter(F.col("file_path") >= lower)
            batch_df = (
                batch_df
                if upper is None
                else batch_df.filter(F.col("file_path") < upper)
            )
            # Write to a temporary folder and rename it so the stream never sees a partial batch.
            temp_name = f"draft-{uuid.uuid4().hex}"
            batch_df.select(stream.schema.names).write.parquet(
                (stream_folder / temp_name).path
            )
            stream_folder.rename(temp_name, f"landing/{batch_name}")
        start(stream, warehouse, landing_folder.path, merge=False).awaitTermination()


def _compute_batch_boundaries(df: DataFrame, waves: int) -> list[str]:
    """Return the boundary paths that split the input into batches with similar file counts."""
    paths = df.select("file_path").distinct().orderBy(F.xxhash64("file_path"))
    sample = sorted(row.file_path for row in paths.take(_PATH_SAMPLE_SIZE))
    split_indices = {len(sample) * i // waves for i in range(1, waves)} - {0}
    return [sample[index] for index in sorted(split_indices)]
