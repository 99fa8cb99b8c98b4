"""Quality filters based on repetition within a document."""

from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.task_memory import limit_arrow_batch_size
from playmart.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    build_coverage_mask,
    get_bytes_and_offsets,
    sizes_to_offsets,
    owners,
    records,
    iter_rolling_hashes,
    mix64,
    split_words,
    sum_segments,
    make_text_udf,
)

# Maximum percentage of characters in duplicate n-grams, keyed by n (Rae et al. 2021, table A1).
NGRAM_LIMITS = {5: 15, 6: 14, 7: 13, 8: 12, 9: 11, 10: 10}

_SYMBOLS = b"#*$%&|<>"
_COUNT_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
]


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a text must meet. The first three define the base rule, which uses word counts."""

    min_words: int = 10
    window_words: int = 5
    max_repeat_word_percent: int = 20
    max_line_char_percent: int = 20
    max_ngram_char_percent: dict[int, int] = field(default_factory=NGRAM_LIMITS.copy)


def measure_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the id, full-text metrics and rule results for each row of `docs` (doc_id, text).

    - `n_words`, `word_chars`: words delimited by ASCII whitespace, and their total code points
    - `n_symbols`: characters in the set `#*$%&|<>`
    - `n_dup_lines`, `dup_line_chars`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words in windows that occur more than once, including the first occurrence
    - `dup_<n>gram_chars`: word characters in duplicate n-grams, excluding the first occurrence
    - `base_failed`: too few words or too many repeated words; `kept`: passes all `rules`

    Character counts include only characters in words. A null or empty text has zero counts and
    fails. Rows are evaluated independently of each other and of their ids, so duplicate rows get
    the same result and empty input returns no rows. Other columns are ignored.
    """
    metrics_df = limit_arrow_batch_size(docs).select(
        "doc_id", _metrics_struct(rules).alias("measures")
    )
    base_failed, passes_rules = _evaluate_rules(F.col("measures"), rules)
    return metrics_df.select(
        "doc_id",
        "measures.*",
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that pass `measure_repetition`, with all columns and without a shuffle."""
    _, passes_rules = _evaluate_rules(_metrics_struct(rules), rules)
    return limit_arrow_batch_size(docs).filter(passes_rules)


def _metrics_struct(rules: RepetitionRules) -> Column:
    schema = ", ".join(f"{name} long" for name in _get_metric_names(rules))
    return make_text_udf(partial(_compute_metrics, rules), schema)("text")


def _get_metric_names(rules: RepetitionRules) -> list[str]:
    return [*_COUNT_METRICS, *map(_get_ngram_metric_name, rules.max_ngram_char_percent)]


def _get_ngram_metric_name(length: int) -> str:
    return f"dup_{length}gram_chars"


def _evaluate_rules(metrics: Column, rules: RepetitionRules) -> tuple[Column, Column]:
    """Return boolean columns for whether the base rule fails and whether all rules pass."""
    word_count = metrics["n_words"]
    char_count = metrics["word_chars"]
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_word_percent * word_count
    )
    base_failed = (word_count < rules.min_words) | too_repetitive
    limits = {
        _get_ngram_metric_name(n): percent
        for n, percent in rules.max_ngram_char_percent.items()
    }
    limits["dup_line_chars"] = rules.max_line_char_percent
    limit_checks = (
        100 * metrics[name] <= percent * char_count for name, percent in limits.items()
    )
    return base_failed, reduce(and_, limit_checks, ~base_failed)


def _compute_metrics(rules: RepetitionRules, texts: pa.Array) -> pa.Array:
    words = split_words(texts, WHITESPACE)
    word_lengths = pc.utf8_length(words.vocabulary.view(pa.large_string())).to_numpy()[
        words.codes
    ]
    text_bytes, offsets = get_bytes_and_offsets(texts)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(_SYMBOLS)).take(text_bytes)
    )
    n_dup_lines, in_dup_line = _count_duplicate_lines(texts, words)
    metrics = {
        "n_words": words.counts,
        "word_chars": sum_segments(word_lengths, words.first),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_dup_lines": n_dup_lines,
        "dup_line_chars": sum_segments(word_lengths * in_dup_line, words.first),
    }

    # Salt each word with its text's index so that a single sort handles the whole batch.
    word_hashes = mix64(owners(words.first) * len(words.vocabulary) + words.codes)
    ngram_lengths = {rules.window_words, *rules.max_ngram_char_percent}
    remaining = words.remaining
    repeat_starts = np.arange(len(word_hashes))
    for length, ngram_hashes in iter_rolling_hashes(word_hashes, max(ngram_lengths)):
        if length in ngram_lengths:
            # An n-gram can only repeat at positions where its shorter prefixes repeat.
            repeat_starts, later_starts = _find_duplicate_positions(
                ngram_hashes, repeat_starts[remaining[repeat_starts] >= length]
            )
            in_dup_ngram = build_coverage_mask(later_starts, length, len(word_hashes))
            metrics[_get_ngram_metric_name(length)] = sum_segments(
                word_lengths * in_dup_ngram, words.first
            )
        if length == rules.window_words:
            metrics["n_repeat_words"] = sum_segments(
                build_coverage_mask(repeat_starts, length, len(word_hashes)),
                words.first,
            )
    return records(**{name: metrics[name] for name in _get_metric_names(rules)})


def _count_duplicate_lines(
    texts: pa.Array, words: TokenizedTexts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of duplicate non-blank lines per text and a mask of the words in them."""
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.values.dictionary_encode()
    line_offsets = line_lists.offsets.to_numpy()
    text_indices = owners(line_offsets)
    # Every line except the last in each text is followed by a newline.
    line_starts = (
        sizes_to_offsets(pc.binary_length(line_lists.values).to_numpy() + 1)[:-1]
        - text_indices
    )
    word_counts = np.diff(
        np.searchsorted(words.starts, line_starts), append=len(words.starts)
    )
    keys = text_indices * len(lines.dictionary) + lines.indices.to_numpy()
    _, duplicate_positions = _find_duplicate_positions(
        keys, np.flatnonzero(word_counts)
    )
    is_duplicate = build_coverage_mask(duplicate_positions, 1, len(keys))
    return sum_segments(is_duplicate, line_offsets), np.repeat(
        is_duplicate, word_counts
    )


def _find_duplicate_positions(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find duplicate keys at ascending `positions`; return (all occurrences, all but each first)."""
    _, first_indices, group_ids, counts = np.unique(
        keys[positions], return_index=True, return_inverse=True, return_counts=True
    )
    return positions[counts[group_ids] > 1], np.delete(positions, first_indices)
