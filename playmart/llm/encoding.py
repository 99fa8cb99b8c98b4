"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm.words import (
    to_binary_array,
    iter_chunks,
    get_bytes_and_offsets,
    sizes_to_offsets,
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_SPACE, _LINE_FEED, _DELETE = 0x20, 0x0A, 0x7F

_ID_LIST_TYPE = pa.large_list(pa.uint32())
_MAX_CACHE_BYTES = 8 << 20
_BYTES_PER_CALL = 64 << 10
_PIECES_PER_SEQUENCE = 64


class CachingEncoder:
    """A tokenizer that caches the token ids of words, up to a size limit, since most words recur.

    A byte-level tokenizer only merges within matches of its pre-tokenizer regex. Splitting at the
    regex's guaranteed boundaries and encoding each distinct piece once therefore gives the same ids
    as encoding the whole text. With any other tokenizer, each text is encoded as a single piece.
    """

    def __init__(self, tokenizer_path: str):
        config_json = Path(tokenizer_path).read_text(encoding="utf-8")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _is_plain_byte_level(json.loads(config_json))
        vocabulary = self._tokenizer.get_vocab()
        self.highest_id = max(vocabulary.values())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.highest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.array([], pa.large_binary())
        self._ids = pa.array([], _ID_LIST_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts as a flat token id array and per-text offsets. Nulls yield no ids."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = self._cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)],
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `pieces`, tokenizing only cache misses."""
        positions = pc.index_in(self._known, pieces)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(pieces)), hit_idx)
        uncached_pieces = pieces.take(miss_idx)
        new_ids = [
            self._tokenize(chunk)
            for chunk in iter_chunks(uncached_pieces, _BYTES_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), *new_ids])
        if self._known.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, uncached_pieces])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _tokenize(self, pieces: pa.Array) -> pa.Array:
        """Tokenize pieces, concatenating them where safe, which doubles the library's speed."""
        data, offsets = get_bytes_and_offsets(pieces)
        is_continuation = self._cuts(data)[offsets] & (np.diff(offsets, append=0) > 1)
        is_continuation[::_PIECES_PER_SEQUENCE] = False
        sequences = (
            to_binary_array(data, offsets[~is_continuation])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = self._tokenizer.encode_batch_fast(
            sequences, add_special_tokens=False
        )
        ids = pa.array([encoding.ids for encoding in encodings], _ID_LIST_TYPE)
        if not is_continuation.any():
            return ids
        token_starts = sizes_to_offsets(self._token_bytes[ids.values.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_starts, offsets), ids.values
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of split points: before a word's leading space or trailing line feed."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_at_words:
            is_non_whitespace = np.arange(256) > _SPACE
            is_non_whitespace[_UNICODE_SPACE_LEAD_BYTES] = False
            left, right = data[:-1], data[1:]
            is_boundary[:-2] = (left == _SPACE) & is_non_whitespace.take(right)
            is_boundary[1:-1] |= (
                (left > _SPACE) & (left < _DELETE) & (right == _LINE_FEED)
            )
        return is_boundary


def _is_plain_byte_level(config: dict) -> bool:
    """Check for byte-level BPE that splits only on the standard regex and preserves every byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [pre_tokenizer.get("add_prefix_space"), config["normalizer"]]
    unsupported_options += map(
        model.get, ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
    )
    for token in config["added_tokens"]:
        is_ascii_word = token["content"].isascii() and token["content"].split() == [
            token["content"]
        ]
        unsupported_options += [token["lstrip"], token["rstrip"], not is_ascii_word]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and "merges" in model
        and not any(unsupported_options)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )
