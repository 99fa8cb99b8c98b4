"""Limit the executor memory overhead of Python tasks, all of which is outside the JVM heap."""

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

_BATCH_LIMIT_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at 4 MB unless a limit is already set, and return `df`.

    Spark defaults to 64 MB, and a task holds several copies of each batch. Rows over the limit are
    not split. Evaluation is lazy, so the limit remains set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_LIMIT_CONFIG_KEY, None) is None:
        conf.set(_BATCH_LIMIT_CONFIG_KEY, _BATCH_BYTES)
    return df


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with small batches, then release the worker's unused memory.

    Spark reuses Python workers, so they would otherwise retain their peak memory in later stages.
    """

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        gc.collect()
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return limit_arrow_batch_size(df).mapInArrow(run_and_release_memory, schema)
