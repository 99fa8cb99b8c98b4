"""Tests for benchmark decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from playmart.llm.decontamination import (
    ContaminationRule,
    remove_benchmark_spans,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import get_executed_plan, create_df, collect_sorted_rows
from tests.llm.corpus import (
    BENCHMARK,
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

QUESTION = " ".join(f"q{i}" for i in range(20))


def create_benchmark_df(spark, items):
    return create_df(
        spark, BENCHMARK, (dict(zip(BENCHMARK.names, item)) for item in items)
    )


def tokenize_normalized(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    ngram_index = {}
    for item_id, item_words in (
        (item_id, tokenize_normalized(text)) for item_id, text in items
    ):
        for start in range(max(len(item_words) - 12, 1) if item_words else 0):
            ngram_index.setdefault(item_words[start : start + 13], set()).add(item_id)
    words = tokenize_normalized(text)
    hit_positions = set()
    item_ids = set()
    for size in set(map(len, ngram_index)):
        for start in range(len(words) - size + 1):
            if matched_ids := ngram_index.get(words[start : start + size]):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    sorted_ids = sorted(map(str, item_ids - {None}))
    return (
        len(words),
        sorted(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    "index_bytes", [1 << 20, 700], ids=["one pass", "several passes"]
)
def test_contamination_matches_brute_force(spark, index_bytes):
    rng = random.Random(7)
    items = [
        (item_id, generate_text(rng, rng.choice([3, 12, 13, 14, 30])))
        for item_id in range(14)
    ]
    items += [
        (100, items[0][1]),
        (3, QUESTION),
        (None, "no id here"),
        (20, None),
        (21, "?!"),
    ]
    items += [(22, "solo"), (23, "la " * 15), items[1]]
    passages = [text for _, text in items if text]

    def sample_excerpt() -> str:
        words = rng.choice(passages).split()[rng.choice([0, 0, 1, 5]) :]
        return rng.choice([" ", ", ", "\n", "_"]).join(words).replace("ka", "KA")

    texts = [
        " ".join(rng.choice([sample_excerpt(), generate_text(rng, 90)]) for _ in "abc")
        for _ in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(rng, 200_000)} {QUESTION}",
        "la " * 40,
        "no id",
        "here",
    ]
    result = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, items),
        ContaminationRule(index_bytes=index_bytes),
    )
    assert collect_sorted_rows(result) == [
        (n, *reference_contamination(text, items)) for n, text in enumerate(texts)
    ]


def test_drops_documents_at_five_percent_overlap(spark):
    rng = random.Random(8)
    at_threshold, below_threshold = (
        f"{QUESTION} {generate_text(rng, num_words)}" for num_words in (380, 381)
    )
    rows = [
        (1, at_threshold),
        (1, below_threshold),
        (1, below_threshold),
        (None, None),
        (None, QUESTION),
        (4, ""),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    result = drop_contaminated(
        docs, with_clashing_columns(create_benchmark_df(spark, [(1, QUESTION)]))
    )
    assert result.columns == docs.columns and "Exchange" not in get_executed_plan(
        result
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (None, None),
        (1, below_threshold),
        (1, below_threshold),
        (4, ""),
    ]
    assert_clashing_columns_preserved(result.toArrow())


def test_removes_benchmark_spans_and_preserves_remaining_text(spark):
    texts = [f"Où? {QUESTION.upper()}. Two, words! Two", "two words", "clean", None, ""]
    docs = with_clashing_columns(create_documents_df(spark, enumerate(texts)))
    result = remove_benchmark_spans(
        docs, create_benchmark_df(spark, [(1, QUESTION), (2, "two words")])
    ).toArrow()
    assert [text for _, text in collect_sorted_rows(result, "doc_id", "text")] == [
        "Où? ! Two",
        "",
        *texts[2:],
    ]
    assert_clashing_columns_preserved(result)


def test_empty_inputs_have_no_contamination(spark):
    result = find_contamination(
        create_documents_df(spark, [(1, QUESTION)]), create_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result) == [(1, 20, [], [], False)]
    assert find_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark, [(1, QUESTION)])
    ).isEmpty()
