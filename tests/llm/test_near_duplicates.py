"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.llm.minhash import MinHashConfig, compute_signature
from playmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
    generate_words,
)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = split_on_whitespace(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(texts: list[str | None]) -> list[tuple]:
    shingles, components = list(map(shingle_set, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = [
                min_label if label == max_label else label for label in components
            ]
    return [
        (n, len(shingles[n]), label, n == label) for n, label in enumerate(components)
    ]


def apply_random_edits(rng: random.Random, words: list[str], num_edits: int) -> str:
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = f"new{rng.random()}"
    return " ".join(edited_words)


def test_groups_match_brute_force(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "one\ttwo\n",
        "äb äb ab ab",
    ]
    # Variants on both sides of the similarity threshold, so many are only linked transitively.
    for length in (40, 100, 300):
        original = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randint(1, length // 25 + 1))
            for _ in range(40)
        ]
    # Sliding windows form a chain in which only adjacent documents are near duplicates.
    chain_words = generate_words(rng, 400)
    texts += [" ".join(chain_words[start : start + 84]) for start in range(0, 300, 10)]
    # Shared boilerplate causes LSH bucket collisions between non-duplicate documents.
    footer = generate_text(rng, 80)
    texts += [f"{generate_text(rng, rng.randint(10, 40))} {footer}" for _ in range(120)]
    long_doc = generate_words(rng, 60_000)
    texts += [
        " ".join(long_doc),
        apply_random_edits(rng, long_doc, 900),
        " ".join(long_doc[:40_000]),
    ]
    rng.shuffle(texts)
    result = find_near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
    assert collect_sorted_rows(result) == brute_force_near_duplicates(texts)


def test_similarity_threshold_is_inclusive(spark):
    long_doc = generate_words(random.Random(2), 104)
    short_doc = "a b c d e f g h".split()
    variants = [
        long_doc,
        long_doc[:79],
        [word + "s" for word in long_doc],
        [word + "s" for word in long_doc[:78]],
    ]
    texts = map(" ".join, [*variants, short_doc, short_doc[:7]])
    result = collect_sorted_rows(
        find_near_duplicate_groups(create_documents_df(spark, enumerate(texts)))
    )
    assert [row[1:3] for row in result] == [
        (100, 0),
        (75, 0),
        (100, 2),
        (74, 3),
        (4, 4),
        (3, 4),
    ]


def test_keeps_one_document_per_group_with_edge_case_ids_and_duplicate_rows(spark):
    first, second, third = (generate_text(random.Random(seed), 50) for seed in range(3))
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (5, second),
        (None, third),
        (7, None),
        (8, ""),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, (5, first, "de"), (5, first, "en")])
    )
    result = drop_near_duplicates(docs).toArrow()
    assert result.column_names == docs.columns
    assert_clashing_columns_preserved(result)
    assert (
        set(collect_sorted_rows(result, "doc_id", "text")) == set(rows[1:])
        and result.num_rows == 5
    )
    assert (5, first, "de") in collect_sorted_rows(result, "doc_id", "text", "lang")


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize("length", [12, 60, 3000])
def test_signature_match_rate_approximates_jaccard_similarity(spark, length):
    """Short texts leave most bins empty, so this holds only if densification is unbiased."""
    rng = random.Random(length)
    word_lists = [generate_words(rng, length) for _ in range(60)]
    pairs = [
        (" ".join(words), " ".join(words[: length * 3 // 4])) for words in word_lists
    ]
    config = MinHashConfig(bands=240, rows=1)
    signatures_df = spark.createDataFrame(pairs, "a string, b string").select(
        [compute_signature(F.col(name), config)["buckets"] for name in "ab"]
    )
    match_rate = np.mean([np.equal(a, b) for a, b in signatures_df.collect()])
    mean_jaccard = np.mean(
        [len(shingle_set(b)) / len(shingle_set(a)) for a, b in pairs]
    )
    assert match_rate == pytest.approx(mean_jaccard, abs=0.02)
