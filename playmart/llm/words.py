"""Words and word n-grams of a batch of texts as flat arrays, for use inside tasks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Sets of bytes that separate words.
WHITESPACE = b"\t\n\v\f\r "
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts, all in one sequence.

    Text `t` has the words `first[t]` up to `first[t + 1]`. Word `w` is `vocabulary[codes[w]]`, and
    lies from `starts[w]` up to `ends[w]` in the texts' joined bytes.
    """

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first)

    @property
    def remaining(self) -> np.ndarray:
        """For each word, the words from it to the end of its text."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.codes))


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result: str
) -> Callable[..., Column]:
    """A column function that gives `compute` about a megabyte of whole texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([compute(chunk) for chunk in iter_chunks(texts)])

    return F.arrow_udf(apply, result)


def iter_chunks(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices of about `size` bytes, which bound the memory of the work on them."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, stop in iter_chunk_ranges(sizes_to_offsets(sizes), size):
        yield texts[start:stop]


def iter_chunk_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut the items that lie between `offsets` into index ranges of about `size` units."""
    cuts = (np.flatnonzero(np.diff(offsets[:-1] // size)) + 1).tolist()
    return zip([0, *cuts], [*cuts, len(offsets) - 1])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets between the texts. Null has no bytes."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of `data` between `offsets`, without copying them."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """The longest runs of bytes other than `separators` in each text."""
    data, offsets = get_bytes_and_offsets(texts)
    in_word = np.isin(np.arange(256), list(separators), invert=True).take(data)
    # Whether the bytes on both sides of a place belong to one word.
    bridged = np.zeros(len(data) + 1, bool)
    bridged[1:-1] = in_word[:-1] & in_word[1:]
    bridged[offsets] = False
    starts = np.flatnonzero(in_word & ~bridged[:-1])
    ends = np.flatnonzero(in_word & ~bridged[1:]) + 1
    coded = to_binary_array(
        data[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    first = np.searchsorted(starts, offsets)
    return TokenizedTexts(
        first, starts, ends, coded.indices.to_numpy(), coded.dictionary
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 64-bit integers that looks random."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    mixed = (mixed ^ mixed >> np.uint64(30)) * _SPLITMIX_MULTIPLIERS[0]
    mixed = (mixed ^ mixed >> np.uint64(27)) * _SPLITMIX_MULTIPLIERS[1]
    return mixed ^ mixed >> np.uint64(31)


def iter_rolling_hashes(
    values: np.ndarray, longest: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each n from 1 to `longest`, a polynomial hash of the n values from each place on.

    Each length extends the one before by one step. Windows that pass the end have no meaning.
    """
    hashes = np.zeros_like(values)
    for length in range(1, longest + 1):
        ahead = values[length - 1 :]
        hashes = hashes * GOLDEN_RATIO
        hashes[: len(ahead)] += ahead
        yield length, hashes


def build_coverage_mask(
    window_starts: np.ndarray, length: int, size: int
) -> np.ndarray:
    """Which of `size` places lie inside a window of the given `length`."""
    inside = np.zeros(size, bool)
    for step in range(length):
        inside[window_starts + step] = True
    return inside


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive items of these sizes begin, and where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """For each place, the number of the item between `offsets` that it belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two `offsets`."""
    return np.diff(sizes_to_offsets(values)[offsets])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The stretches of `values` between `offsets`, as a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def records(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Equally long arrays as a struct column."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
