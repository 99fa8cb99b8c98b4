"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

A directory holds parts ordered by `doc_id`. Each part has three files of little-endian integers:

    NAME.tokens    the documents' token ids; uint16 if all ids fit, otherwise uint32
    NAME.offsets   each document's start offset in that file, plus the final end offset; uint64
    NAME.docs      each document's `doc_id`; int64

The Parquet table `manifest` lists the parts. A part's `base` is the token count of all preceding
parts, so `base` plus an offset gives a global position in the corpus.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.broadcasts import broadcast_object
from playmart.llm.documents import estimate_row_bytes
from playmart.llm.encoding import CachingEncoder
from playmart.llm.ordering import sort_globally
from playmart.llm.task_files import (
    get_attempt_file_name,
    commit_manifest,
    create,
    open_file,
    read_manifest,
    repartition_by_file,
)
from playmart.llm.task_memory import map_batches
from playmart.llm.words import (
    to_binary_array,
    iter_chunks,
    to_list_array,
    iter_chunk_ranges,
)
from playmart.storage.files import Folder

_PART_SCHEMA = (
    "part int, name string, id_type string, n_docs long, n_unnamed long, n_tokens long"
)
_OFFSET_TYPE, _DOC_ID_TYPE = "<u8", "<i8"
_ENCODE_CHUNK_BYTES = 4 << 20
_READ_CHUNK_IDS = 1 << 20


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and write the token ids to `path`. Return the manifest.

    Every row becomes a document, including duplicates. A null or empty text produces only `end_id`,
    and long texts are never truncated. Rows are ordered by `doc_id`, nulls first, then by text.
    Other columns are ignored. Empty input produces an empty manifest. `tokenizer_file` is read
    only by the process that submits the job.
    """
    spark = docs.sparkSession
    encoder = CachingEncoder(tokenizer_file)
    id_type = "<u2" if max(encoder.highest_id, end_id) < 1 << 16 else "<u4"
    # Each worker loads a broadcast once, so the encoder's word cache is reused across tasks.
    encoder_broadcast = broadcast_object(spark, encoder)
    write_partition = partial(
        _write_part, Folder(spark, path).uri, encoder_broadcast, end_id, id_type
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_docs = sort_globally(texts, ["doc_id"], ["text"], estimate_row_bytes("text"))
    sorted_docs = sorted_docs.withColumn("text", F.make_valid_utf8("text"))
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    return commit_manifest(
        map_batches(sorted_docs, write_partition, _PART_SCHEMA).withColumn(
            "base", base_offset
        ),
        path,
    )


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) per document, where `start` is its global token offset.

    `ids` is an array, or a binary value of little-endian uint32 ids if `as_bytes` is set.
    """
    parts = repartition_by_file(read_manifest(spark, path))
    ids_sql_type = "binary" if as_bytes else "array<long>"
    schema = f"doc_id long, start long, n_tokens long, ids {ids_sql_type}"
    return map_batches(parts, partial(_read_parts, as_bytes), schema)


def _write_part(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    name = get_attempt_file_name()
    counts = {"n_docs": 0, "n_unnamed": 0, "n_tokens": 0}
    with (
        create(f"{folder}/{name}.tokens") as token_file,
        create(f"{folder}/{name}.offsets") as offset_file,
        create(f"{folder}/{name}.docs") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, _OFFSET_TYPE))
        for batch in chain([first_batch], batches):
            doc_id_file.write(
                batch["doc_id"].fill_null(0).to_numpy().astype(_DOC_ID_TYPE)
            )
            counts["n_docs"] += len(batch)
            counts["n_unnamed"] += batch["doc_id"].null_count
            for texts in iter_chunks(batch["text"], _ENCODE_CHUNK_BYTES):
                token_ids, chunk_offsets = encoder.value.encode(texts)
                token_file.write(
                    np.insert(token_ids.astype(id_type), chunk_offsets[1:], end_id)
                )
                end_offsets = counts["n_tokens"] + np.cumsum(np.diff(chunk_offsets) + 1)
                offset_file.write(end_offsets.astype(_OFFSET_TYPE))
                counts["n_tokens"] = int(end_offsets[-1])
    partition_id = np.int32(TaskContext.get().partitionId())
    yield pa.RecordBatch.from_pylist(
        [{"part": partition_id, "name": name, "id_type": id_type} | counts]
    )


def _read_parts(
    as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        with (
            open_file(f"{part['uri']}.tokens") as token_file,
            open_file(f"{part['uri']}.offsets") as offset_file,
            open_file(f"{part['uri']}.docs") as doc_id_file,
        ):
            offsets = _read_integers(
                offset_file, _OFFSET_TYPE, 0, part["n_docs"] + 1
            ).astype(np.int64)
            for start, stop in iter_chunk_ranges(offsets, _READ_CHUNK_IDS):
                chunk_offsets = offsets[start : stop + 1]
                token_ids = _read_integers(
                    token_file, part["id_type"], chunk_offsets[0], chunk_offsets[-1]
                )
                null_mask = np.arange(start, stop) < part["n_unnamed"]
                columns = {
                    "doc_id": pa.array(
                        _read_integers(doc_id_file, _DOC_ID_TYPE, start, stop),
                        mask=null_mask,
                    ),
                    "start": part["base"] + chunk_offsets[:-1],
                    "n_tokens": np.diff(chunk_offsets),
                    "ids": _build_id_column(
                        token_ids, chunk_offsets - chunk_offsets[0], as_bytes
                    ),
                }
                yield pa.record_batch(columns)


def _read_integers(
    file: pa.NativeFile, dtype: str, start: int, stop: int
) -> np.ndarray:
    """Read the integers at indices [`start`, `stop`). Zero-copy for memory-mapped files."""
    item_size = np.dtype(dtype).itemsize
    file.seek(start * item_size)
    return np.frombuffer(file.read_buffer((stop - start) * item_size), dtype)


def _build_id_column(
    token_ids: np.ndarray, offsets: np.ndarray, as_bytes: bool
) -> pa.Array:
    if as_bytes:
        return to_binary_array(
            token_ids.astype("<u4").view(np.uint8), 4 * offsets
        ).cast(pa.binary())
    return to_list_array(token_ids.astype(np.int64), offsets)
