"""Tests that repetition metrics match a Python reference and the rules keep ordinary text."""

import random
from collections import Counter

from playmart.llm.repetition import RepetitionRules, drop_repetitive, measure_repetition
from tests.helpers import get_executed_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    split_on_whitespace,
    with_clashing_columns,
)


def reference_repetition_metrics(text: str | None) -> dict:
    words = split_on_whitespace(text)

    def get_ngrams(length: int) -> list[tuple]:
        return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]

    def find_duplicate_indices(items: list) -> list[int]:
        first_seen = {}
        return [
            index
            for index, item in enumerate(items)
            if first_seen.setdefault(item, index) < index
        ]

    def get_covered_indices(starts, length: int) -> set[int]:
        return {start + offset for start in starts for offset in range(length)}

    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(get_ngrams(5))
    repeated_indices = get_covered_indices(
        (i for i, ngram in enumerate(get_ngrams(5)) if ngram_counts[ngram] > 1), 5
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(find_duplicate_indices(lines)),
        "n_repeat_words": len(repeated_indices),
        "dup_line_chars": sum(
            len("".join(split_on_whitespace(lines[i])))
            for i in find_duplicate_indices(lines)
        ),
        "base_failed": len(words) < 10 or 100 * len(repeated_indices) > 20 * len(words),
    } | {
        f"dup_{n}gram_chars": sum(
            len(words[i])
            for i in get_covered_indices(find_duplicate_indices(get_ngrams(n)), n)
        )
        for n in range(5, 11)
    }


def get_filter_results(
    spark, texts, rules=RepetitionRules()
) -> list[tuple[bool, bool]]:
    metrics_df = measure_repetition(create_documents_df(spark, enumerate(texts)), rules)
    return [
        row[1:]
        for row in collect_sorted_rows(metrics_df, "doc_id", "base_failed", "kept")
    ]


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = [
        "a ",
        "b ",
        "A ",
        "é😀 ",
        "#<x> ",
        "\n",
        "\n",
        " \n",
        "\r\n",
        "\t",
        "a b a b a ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(300)]
    long_text = generate_text(rng, 150_000)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "x " * 5,
        "x " * 6,
        f"{long_text}\n{long_text[-5000:]}",
    ]
    metrics = (
        measure_repetition(create_documents_df(spark, enumerate(texts)))
        .toArrow()
        .to_pylist()
    )
    assert len(metrics) == len(texts)
    for row in metrics:
        expected = reference_repetition_metrics(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == expected
        assert not (row["kept"] and row["base_failed"])


def test_base_rule_thresholds_are_inclusive(spark):
    rng = random.Random(4)
    repeated_phrase = "a b c d e"
    texts = [generate_text(rng, 9), generate_text(rng, 10)]
    texts += [
        f"{repeated_phrase} {generate_text(rng, num_words)} {repeated_phrase}"
        for num_words in (39, 40)
    ]
    assert get_filter_results(spark, texts) == [(True, False), (False, True)] * 2


def test_character_coverage_rejects_text_that_passes_base_rule(spark):
    rng = random.Random(5)
    long_words = " ".join(letter * 30 for letter in "abcde")
    dup_ngram_text = f"{long_words} {generate_text(rng, 100)} {long_words}"
    dup_line_text = "\n".join(f"{generate_text(rng, 8)}\n{'=' * 40}" for _ in range(5))
    assert (
        get_filter_results(spark, [dup_ngram_text, dup_line_text])
        == [(False, False)] * 2
    )
    lenient_rules = RepetitionRules(
        max_line_char_percent=100, max_ngram_char_percent={}
    )
    assert (
        get_filter_results(spark, [dup_ngram_text, dup_line_text], lenient_rules)
        == [(False, True)] * 2
    )


def test_filter_evaluates_rows_independently_and_preserves_columns(spark):
    clean_text = generate_text(random.Random(6), 200)
    rows = [
        (1, clean_text),
        (1, clean_text),
        (1, "spam " * 50),
        (None, clean_text),
        (2, None),
        (3, ""),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows), "n_words")
    filtered_df = drop_repetitive(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == [
        (None, clean_text),
        (1, clean_text),
        (1, clean_text),
    ]
    assert_clashing_columns_preserved(filtered_df.toArrow())
    assert measure_repetition(docs_df).count() == len(rows)


def test_empty_input_returns_no_rows(spark):
    assert measure_repetition(create_documents_df(spark, [])).isEmpty()
    assert drop_repetitive(create_documents_df(spark, [])).isEmpty()
