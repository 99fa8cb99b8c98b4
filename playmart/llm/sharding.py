"""Shard documents by Hilbert curve order over multiple metadata columns.

A lexicographic sort clusters only its first column. A contiguous range of the curve has a small
bounding box in every column, so Parquet min/max statistics allow file skipping on any of them.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.documents import pack_documents, estimate_row_bytes
from playmart.llm.ordering import count_bounds_below, with_exclusive_running_sum
from playmart.session import run_concurrently
from playmart.storage.scratch import Store, work_tables

_ADDED_COLUMNS = ["curve_index", "slot", "shard"]
_MAX_BITS = 16


def write_hilbert_shards(
    docs: DataFrame, path: str, dimensions: Sequence[str], shards: int, bits: int = 6
) -> DataFrame:
    """Write `docs` to `path/shard=N` in Hilbert order and return the data read back from `path`.

    Each column in `dimensions`, of any sortable type, is split into 2**`bits` buckets at its exact
    quantiles. Shard row counts differ by at most one, and a large shard spans multiple files.
    Adds `curve_index`, `shard` and `slot` (consecutive from 0 within each shard), replacing existing
    columns with those names. Nulls sort first in each dimension. Rows in the same cell are ordered by
    `doc_id` and `text`, nulls first. All rows are preserved, including duplicates, with text
    unchanged. With fewer rows than shards, some shards are not written; empty input produces none.
    """
    if shards < 1 or not 0 < bits <= _MAX_BITS or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            f"Give a shard and a dimension, with 1 to {_MAX_BITS} bits and 63 in all."
        )
    spark = docs.sparkSession
    total = max(docs.count(), 1)
    with work_tables(spark) as store:
        cells = run_concurrently(
            spark, partial(_quantile_bucket, docs, total, 1 << bits, store), dimensions
        )
    keyed = pack_documents(
        docs.drop(*_ADDED_COLUMNS),
        doc_id=F.col("doc_id"),
        curve_index=hilbert_index(cells, bits),
    )
    # Hilbert order clusters long texts, so balance partitions by bytes rather than row count.
    sort_keys = ["curve_index", "doc_id"]
    row_bytes = estimate_row_bytes("doc.text")
    ranked = with_exclusive_running_sum(
        keyed, "rank", F.lit(1), sort_keys, ties=["doc.text"], weight=row_bytes
    )
    sharded = (
        ranked.withColumn("shard", F.expr(f"int(rank * {shards} div {total})"))
        .withColumn(
            "slot", F.expr(f"rank - (shard * {total}L + {shards - 1}) div {shards}")
        )
        .select("doc.*", *_ADDED_COLUMNS)
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return spark.read.schema(sharded.schema).parquet(path)


def hilbert_index(cells: Sequence[Column], bits: int) -> Column:
    """Compute the Hilbert index of a point with integer coordinates below 2**`bits`.

    Bits are processed most significant first, axis by axis. Each yields one Gray-coded index bit
    and inverts or swaps the lower bits (Skilling, "Programming the Hilbert curve", 2004).
    """

    def process_bit(state: Column, step: Column) -> Column:
        point = state["point"]
        index = state["index"]
        axis = step["axis"]
        low_mask = step["bit"] - 1
        is_set = F.get(point, axis).bitwiseAND(step["bit"]) != 0
        swap_mask = F.when(is_set, 0).otherwise(point[0].bitwiseXOR(F.get(point, axis)))

        def transform_coordinate(value: Column, i: Column) -> Column:
            xor_mask = F.when((i == 0) & is_set, low_mask).when(
                (i == 0) | (i == axis), swap_mask
            )
            return value.bitwiseXOR(xor_mask.otherwise(0).bitwiseAND(low_mask))

        next_index = index * 2 + index.bitwiseXOR(is_set.cast("long")).bitwiseAND(1)
        return F.struct(
            F.transform(point, transform_coordinate).alias("point"),
            next_index.alias("index"),
        )

    steps = [
        F.struct(F.lit(1 << level).alias("bit"), F.lit(axis).alias("axis"))
        for level in reversed(range(bits))
        for axis in range(len(cells))
    ]
    point = F.array(*cells).cast("array<int>")
    initial_state = F.struct(point.alias("point"), F.lit(0).cast("long").alias("index"))
    return F.aggregate(F.array(*steps), initial_state, process_bit)["index"]


def _quantile_bucket(
    docs: DataFrame, total: int, cells: int, store: Store, dimension: str
) -> Column:
    """Return each value's quantile bucket: floor(`cells` * fraction of rows with a lower value)."""
    value = F.struct(F.col(dimension).alias("value"))
    counts = store(docs.groupBy(value.alias("value")).count())
    ranked = with_exclusive_running_sum(counts, "lower", F.col("count"), ["value"])
    boundary_count = F.expr(
        f"int((lower + count) * {cells} div {total} - lower * {cells} div {total})"
    )
    return count_bounds_below(
        value, ranked.select(F.explode(F.array_repeat("value", boundary_count)))
    )
