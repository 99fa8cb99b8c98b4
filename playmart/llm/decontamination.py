"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a sorted hash index. Each task hashes its documents'
n-grams, looks them up, and verifies every match word by word. The corpus is never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.broadcasts import broadcast_object
from playmart.llm.documents import pack_documents
from playmart.llm.ordering import with_exclusive_running_sum
from playmart.llm.task_memory import limit_arrow_batch_size
from playmart.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    to_binary_array,
    iter_chunks,
    build_coverage_mask,
    get_bytes_and_offsets,
    to_list_array,
    sizes_to_offsets,
    owners,
    records,
    iter_rolling_hashes,
    mix64,
    split_words,
    make_text_udf,
)
from playmart.storage.scratch import materialize

_OVERLAP_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_OOV_CODE = -1


@dataclass(frozen=True)
class ContaminationRule:
    """The n-gram size (`window_words`) and the matched-word threshold (`min_percent`).

    Each broadcast holds up to `index_bytes` of item text, plus at most one extra item. A larger
    benchmark requires multiple passes over the corpus but gives the same result.
    """

    window_words: int = 13
    min_percent: int = 5
    index_bytes: int = 32 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return (doc_id, n_words, hit_words, item_ids, contaminated) for each document.

    Expects `docs_df` (doc_id, text) and `benchmark_df` (item_id, text). Words are runs of ASCII
    alphanumeric and non-ASCII characters, with A-Z lowercased. An item shorter than the n-gram size
    is treated as a single n-gram. `hit_words` holds the zero-based positions, within the full text,
    of words covered by a matching n-gram. `item_ids` holds the distinct ids of the matching items,
    as sorted strings.

    Null or empty text has no words, and an item without words matches nothing. An item with a null
    id can match but is not listed. Rows are evaluated independently of each other and of their id,
    so duplicates get the same result. An empty benchmark flags nothing. Other columns are ignored.
    """
    scanned_df = _scan_documents(docs_df.select("doc_id", "text"), benchmark_df, rule)
    return scanned_df.select(
        "doc.doc_id", "overlap.*", _is_contaminated(rule).alias("contaminated")
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving all other rows unchanged."""
    return (
        _scan_documents(docs_df, benchmark_df, rule)
        .filter(~_is_contaminated(rule))
        .select("doc.*")
    )


def remove_benchmark_spans(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Remove matched word spans from `text`, keeping all rows and columns. Null text stays null."""
    text = F.col("doc.text")
    hit_positions = F.col("overlap.hit_words")
    has_hits = F.size(hit_positions) > 0
    cleaned_text = F.arrow_udf(_remove_words, "string")(
        F.when(has_hits, text), hit_positions
    )
    doc = F.col("doc").withField("text", F.when(has_hits, cleaned_text).otherwise(text))
    return (
        _scan_documents(docs_df, benchmark_df, rule)
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _is_contaminated(rule: ContaminationRule) -> Column:
    hit_count = F.size("overlap.hit_words").cast("long")
    return (hit_count > 0) & (
        100 * hit_count >= rule.min_percent * F.col("overlap.n_words")
    )


def _scan_documents(
    docs_df: DataFrame, benchmark_df: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each document as a `doc` struct, along with its `overlap` with the full benchmark."""
    first_chunk_df, *remaining_chunks = _split_benchmark(benchmark_df, rule.index_bytes)
    scanned_df = pack_documents(
        limit_arrow_batch_size(docs_df),
        overlap=_compute_overlap(F.col("text"), first_chunk_df, rule),
    )
    for chunk_df in remaining_chunks:
        # Materialize between passes so that a task never holds two benchmark chunks at once.
        scanned_df = materialize(scanned_df, "scanned")
        combined_df = scanned_df.withColumn(
            "more", _compute_overlap(F.col("doc.text"), chunk_df, rule)
        )
        merged_fields = (
            F.sort_array(F.array_union(f"overlap.{name}", f"more.{name}")).alias(name)
            for name in ("hit_words", "item_ids")
        )
        scanned_df = combined_df.select(
            "doc", F.struct("overlap.n_words", *merged_fields).alias("overlap")
        )
    return scanned_df


def _split_benchmark(benchmark_df: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark items (item_id, text) into chunks of about `max_bytes` each."""
    items_df = benchmark_df.filter("text != ''").select(
        F.col("item_id").cast("string"), "text"
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    total_bytes = items_df.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items_df]
    offsets_df = with_exclusive_running_sum(
        items_df, "start", item_bytes, ["item_id"], ties=["text"]
    )
    offsets_df = materialize(offsets_df, "items")
    return [
        offsets_df.filter(F.col("start").between(start, start + max_bytes - 1)).select(
            items_df.columns
        )
        for start in range(0, total_bytes, max_bytes)
    ]


def _compute_overlap(
    text: Column, items_df: DataFrame, rule: ContaminationRule
) -> Column:
    ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    index = broadcast_object(
        items_df.sparkSession, _BenchmarkIndex(ids, texts, rule.window_words)
    )
    # Mark the UDF nondeterministic, or Spark would run it for both the filter and the projection.
    return make_text_udf(
        lambda chunk: index.value.scan(chunk), _OVERLAP_SCHEMA
    ).asNondeterministic()(text)


class _BenchmarkIndex:
    """An n-gram index of benchmark items, with words dictionary-encoded by the item vocabulary."""

    def __init__(self, ids: pa.Array, texts: pa.Array, ngram_size: int):
        words = _split_normalized_words(texts)
        self._codes = {
            word: code for code, word in enumerate(words.vocabulary.to_pylist())
        }
        self._ids = ids.drop_null().unique().sort().cast(pa.string())
        id_ranks = pc.index_in(ids, self._ids).fill_null(_OOV_CODE).to_numpy()
        item_idx = np.repeat(id_ranks, words.counts)
        ngram_lengths = np.repeat(np.minimum(words.counts, ngram_size), words.counts)
        is_ngram_start = words.remaining >= ngram_lengths
        self._windows = {}
        for size, hashes in iter_rolling_hashes(mix64(words.codes), ngram_size):
            if len(starts := np.flatnonzero(is_ngram_start & (ngram_lengths == size))):
                self._windows[size] = _NgramTable(
                    size, words.codes, starts, hashes, item_idx
                )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching item ids for each text."""
        words = _split_normalized_words(texts)
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
        codes = np.array(
            [self._codes.get(word, _OOV_CODE) for word in vocabulary], np.int32
        )
        codes = codes[words.codes]
        text_idx = owners(words.first)
        oov_prefix_sum = sizes_to_offsets(codes == _OOV_CODE)
        remaining = words.remaining
        is_hit = np.zeros(len(codes), bool)
        pair_keys = [np.zeros(0, np.int64)]
        for size, hashes in iter_rolling_hashes(
            mix64(codes), max(self._windows, default=0)
        ):
            if ngram_table := self._windows.get(size):
                starts = np.flatnonzero(oov_prefix_sum[size:] == oov_prefix_sum[:-size])
                starts, ngram_idx = ngram_table.find(
                    codes, starts[remaining[starts] >= size], hashes
                )
                is_hit |= build_coverage_mask(starts, size, len(codes))
                hit_text_idx, item_idx = ngram_table.items_of(
                    text_idx[starts], ngram_idx
                )
                pair_keys.append(
                    (hit_text_idx * len(self._ids) + item_idx)[item_idx != _OOV_CODE]
                )

        hit_idx = np.flatnonzero(is_hit)
        hit_positions = (hit_idx - words.first[text_idx[hit_idx]]).astype(np.int32)
        hit_text_idx, item_idx = np.divmod(
            np.unique(np.concatenate(pair_keys)), max(len(self._ids), 1)
        )
        return records(
            n_words=words.counts,
            hit_words=to_list_array(
                hit_positions, np.searchsorted(hit_idx, words.first)
            ),
            item_ids=to_list_array(
                self._ids.take(item_idx),
                np.searchsorted(hit_text_idx, range(len(texts) + 1)),
            ),
        )


class _NgramTable:
    """Distinct n-grams of a single length, sorted by hash and mapped to their benchmark items."""

    def __init__(
        self,
        size: int,
        codes: np.ndarray,
        starts: np.ndarray,
        hashes: np.ndarray,
        item_idx: np.ndarray,
    ):
        self._size, self._codes = size, codes
        starts = starts[np.argsort(hashes[starts])]
        is_new = np.append(True, ~self._equal(starts[1:], codes, starts[:-1]))
        self._starts = starts[is_new]
        self._hashes = hashes[starts[is_new]]
        self._items = item_idx[starts]
        self._first_item = np.flatnonzero(np.append(is_new, True))

    def find(
        self, codes: np.ndarray, starts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `starts` in `codes` that match an n-gram, and each matched n-gram's index."""
        low, high = (
            self._hashes.searchsorted(hashes[starts], side)
            for side in ("left", "right")
        )
        query_idx, ngram_idx = _expand_ranges(low, high)
        is_match = self._equal(self._starts[ngram_idx], codes, starts[query_idx])
        return starts[query_idx[is_match]], ngram_idx[is_match]

    def items_of(
        self, text_idx: np.ndarray, ngram_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map (text, n-gram) index pairs to (text, item) index pairs."""
        text_idx, ngram_idx = np.divmod(
            np.unique(text_idx * len(self._starts) + ngram_idx), len(self._starts)
        )
        pair_idx, entry_idx = _expand_ranges(
            self._first_item[ngram_idx], self._first_item[ngram_idx + 1]
        )
        return text_idx[pair_idx], self._items[entry_idx]

    def _equal(
        self, table_starts: np.ndarray, codes: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        offsets = range(self._size)
        return np.all(
            [self._codes[table_starts + i] == codes[starts + i] for i in offsets],
            axis=0,
        )


def _expand_ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (i, n) with `low[i] <= n < high[i]`, as two parallel arrays."""
    offsets = sizes_to_offsets(high - low)
    range_idx = owners(offsets)
    return range_idx, low[range_idx] + np.arange(len(range_idx)) - offsets[range_idx]


def _split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    return split_words(pc.ascii_lower(texts), NOT_ALPHANUMERIC)


def _remove_words(texts: pa.Array, numbers: pa.Array) -> pa.Array:
    """Remove the words at the positions in `numbers`, and separators between consecutive ones."""
    results, row_offset = [], 0
    for chunk in iter_chunks(texts):
        words = _split_normalized_words(chunk)
        positions = numbers.slice(row_offset, len(chunk))
        text_idx = np.repeat(
            np.arange(len(chunk)), positions.value_lengths().to_numpy()
        )
        hit_idx = words.first[text_idx] + positions.flatten().to_numpy()
        next_is_hit = (np.diff(hit_idx, append=-1) == 1) & (
            np.diff(text_idx, append=-1) == 0
        )
        ends = np.where(
            next_is_hit, np.roll(words.starts[hit_idx], -1), words.ends[hit_idx]
        )
        _, delete_idx = _expand_ranges(words.starts[hit_idx], ends)
        data, offsets = get_bytes_and_offsets(chunk)
        cleaned_texts = to_binary_array(
            np.delete(data, delete_idx), offsets - np.searchsorted(delete_idx, offsets)
        )
        results.append(cleaned_texts.cast(pa.binary()).view(pa.string()))
        row_offset += len(chunk)
    return pa.concat_arrays(results)
