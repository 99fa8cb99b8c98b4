"""Shingle sets and their banded one-permutation MinHash signatures."""

from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from playmart.llm.words import (
    GOLDEN_RATIO,
    WHITESPACE,
    to_list_array,
    sizes_to_offsets,
    owners,
    records,
    mix64,
    split_words,
    make_text_udf,
)

_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size, similarity threshold and LSH banding for near-duplicate detection.

    Sets with Jaccard similarity s share no band with probability about (1 - s**rows)**bands. With
    the defaults, this false negative rate is 2e-6 at the threshold and 5e-9 at s = 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    rows: int = 5


def hash_shingles(text: Column, settings: MinHashConfig) -> Column:
    """Return the distinct word shingles of a text as 64-bit hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text shorter than the shingle
    size yields a single shingle of all its words. Null texts and texts without words yield none.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        hashes, offsets = _build_shingle_sets(texts, settings.shingle_words)
        return to_list_array(hashes.view(np.int64), offsets)

    return make_text_udf(hash_batch, "array<long>")(text)


def compute_signature(text: Column, settings: MinHashConfig) -> Column:
    """Return the `size` and 128-bit `digest` of a text's shingle set, plus a hash per LSH band."""
    schema = "size long, digest binary, buckets array<long>"
    return make_text_udf(partial(_compute_signatures, settings), schema)(text)


def _compute_signatures(settings: MinHashConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = _build_shingle_sets(texts, settings.shingle_words)
    minima = _compute_bin_minima(hashes, offsets, settings.bands * settings.rows)
    buckets = np.tile(np.arange(settings.bands, dtype=np.uint64), len(texts))
    for row in minima.reshape(-1, settings.rows).T:
        buckets = mix64(buckets) + row
    digests = [
        xxh3_128_digest(hashes[start:stop].data) for start, stop in pairwise(offsets)
    ]
    return records(
        size=np.diff(offsets),
        digest=pa.array(digests, pa.binary()),
        buckets=to_list_array(
            buckets.view(np.int64), np.arange(len(texts) + 1) * settings.bands
        ),
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(pc.ascii_lower(texts), WHITESPACE)
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    remaining = words.remaining
    hashes = np.zeros_like(word_hashes)
    for shift in range(shingle_size):
        hashes = hashes * GOLDEN_RATIO + np.roll(word_hashes, -shift) * (
            remaining > shift
        )

    is_first_word = np.zeros(len(word_hashes), bool)
    is_first_word[words.first[:-1][words.counts > 0]] = True
    is_shingle = is_first_word | (remaining >= shingle_size)
    hashes = mix64(hashes[is_shingle])
    offsets = sizes_to_offsets(is_shingle)[words.first]
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = is_first_word[is_shingle] | (hashes != np.roll(hashes, 1))
    return hashes[is_first_occurrence], sizes_to_offsets(is_first_occurrence)[offsets]


def _compute_bin_minima(
    hashes: np.ndarray, offsets: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return each set's minimum hash in each of `num_bins` equal-width bins of the permutation.

    An empty bin copies the first non-empty bin in its own random probe sequence, which is the same
    for all sets (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing").
    """
    flat_indices = owners(offsets) * num_bins + _assign_bins(hashes, num_bins)
    is_bin_min = np.diff(flat_indices, prepend=-1) > 0
    minima = np.zeros((len(offsets) - 1) * num_bins, np.uint64)
    is_filled = np.zeros(len(minima), bool)
    minima[flat_indices[is_bin_min]], is_filled[flat_indices[is_bin_min]] = (
        hashes[is_bin_min],
        True,
    )

    empty_indices = np.flatnonzero(
        ~is_filled & np.repeat(np.diff(offsets) > 0, num_bins)
    )
    for attempt in count():
        if not len(empty_indices):
            return minima
        empty_bins = empty_indices % num_bins
        probed_bins = _assign_bins(
            mix64(np.arange(num_bins) + attempt * num_bins), num_bins
        )[empty_bins]
        probed_indices = empty_indices - empty_bins + probed_bins
        is_hit = is_filled[probed_indices]
        minima[empty_indices[is_hit]] = minima[probed_indices[is_hit]]
        empty_indices = empty_indices[~is_hit]


def _assign_bins(hashes: np.ndarray, num_bins: int) -> np.ndarray:
    return ((hashes >> _HALF_HASH_BITS) * np.uint64(num_bins) >> _HALF_HASH_BITS).view(
        np.int64
    )
