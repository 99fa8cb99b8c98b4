"""Tests that Python tasks receive size-limited Arrow batches and rows are never split."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playmart.llm.task_memory import map_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def measure_batch_bytes(df: DataFrame) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    return [row.size for row in map_batches(df, measure_batches, "size long").collect()]


def create_texts_df(spark, num_rows: int, text_length: int) -> DataFrame:
    return spark.range(0, num_rows, 1, 1).selectExpr(
        f"repeat('x', {text_length}) AS text"
    )


def test_batch_size_is_limited_by_default(spark):
    sizes = measure_batch_bytes(create_texts_df(spark.newSession(), 200, 100_000))
    assert sum(sizes) == 20_000_000 and max(sizes) < 4_400_000


def test_oversized_row_is_not_split(spark):
    assert (
        measure_batch_bytes(create_texts_df(spark.newSession(), 2, 6_000_000))
        == [6_000_000] * 2
    )


def test_respects_session_batch_size_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, "32m")
    assert measure_batch_bytes(create_texts_df(session, 200, 100_000)) == [20_000_000]
