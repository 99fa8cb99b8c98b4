"""Temporary tables, stored in the shared checkpoint directory so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from playmart.storage.files import Folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_DISK_CACHE_SETTINGS = {
    # Without this, even a tiny DataFrame would need one task per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Blocks are compressed when written to disk, so columnar compression mostly adds overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# Materializes a DataFrame and returns a DataFrame backed by the written files.
Store = Callable[[DataFrame], DataFrame]

_run_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return f"{_get_run_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a temporary table and read it back.

    This truncates the lineage and lets Spark plan later joins using the table's actual size.
    """
    return _materialize_to_parquet(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like `materialize` for large tables only needed within the context.

    The tables are deleted on exit. Within the context, each query removes its shuffle files when
    it finishes.
    """
    with _enable_shuffle_cleanup(spark), Folder(
        spark, _get_run_folder(spark)
    ).short_lived("work") as folder:
        yield lambda rows: _materialize_to_parquet(
            rows, (folder / uuid.uuid4().hex).path
        )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but persist only to executor disks, so the data need not fit in memory."""
    conf = rows.sparkSession.conf
    previous_settings = {name: conf.get(name) for name in _DISK_CACHE_SETTINGS}
    for name, value in _DISK_CACHE_SETTINGS.items():
        conf.set(name, value)
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()
        for name, value in previous_settings.items():
            conf.set(name, value)


@contextmanager
def prompt_cleanup(spark: SparkSession, seconds: float = 10.0) -> Iterator[None]:
    """Trigger JVM garbage collection every `seconds` in the context to free unused shuffle files.

    Spark removes these files after a GC, which it only requests every 30 minutes. Iterative model
    training can fill the disks long before that.
    """
    stop_event = threading.Event()

    def run_periodic_gc() -> None:
        while not stop_event.wait(seconds):
            spark._jvm.System.gc()

    gc_thread = threading.Thread(target=run_periodic_gc, daemon=True)
    gc_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        gc_thread.join()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. If contexts overlap, only the one that enabled it disables it."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_KEY).lower() == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, False)


def _get_run_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    run_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if run_key not in _run_folders:
        _run_folders[run_key] = (
            Folder(spark, checkpoint_dir).create_temporary("playmart").path
        )
    return _run_folders[run_key]


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
