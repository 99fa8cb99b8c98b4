"""Tests that a line is removed exactly when it is within the max edit distance of an earlier line."""

import random
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from playmart.llm.jobs import deduplicate_lines
from playmart.llm.line_dedup import drop_duplicate_lines
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.task_metrics import run_with_stage_metrics


def brute_force_line_dedup(texts: list[str], max_edits: int) -> list[tuple]:
    """Return (doc_id, text, n_exact_lines, n_near_lines) rows by comparing all pairs of lines.

    DuckDB computes Levenshtein distance over bytes, so the lines are mapped to ASCII first.
    """
    lines = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    ascii_lines = [line.translate(str.maketrans("éö😀", "XYZ")) for _, line in lines]
    with duckdb.connect() as connection:
        connection.register(
            "lines", pa.table({"place": range(len(lines)), "line": ascii_lines})
        )
        distance_query = connection.sql("""
            SELECT a.place, min(levenshtein(a.line, b.line)) FROM lines a, lines b
            WHERE b.place < a.place AND trim(a.line) != '' AND trim(b.line) != '' GROUP BY a.place
        """)
        min_distances = dict(distance_query.fetchall())
    results = []
    for doc_id in range(len(texts)):
        doc_lines = [
            (line, min_distances.get(i, 99))
            for i, (line_doc_id, line) in enumerate(lines)
            if line_doc_id == doc_id
        ]
        kept_lines = [line for line, distance in doc_lines if distance > max_edits]
        exact_count = sum(distance == 0 for _, distance in doc_lines)
        results.append(
            (
                doc_id,
                "\n".join(kept_lines),
                exact_count,
                len(doc_lines) - len(kept_lines) - exact_count,
            )
        )
    return results


def add_typos(rng: random.Random, line: str, num_edits: int) -> str:
    for _ in range(num_edits):
        index = rng.randint(0, len(line))
        line = (
            line[:index]
            + rng.choice(["", "a", "é", "😀"])
            + line[index + rng.randint(0, 1) :]
        )
    return line


def run_line_dedup(docs, max_edits: int = 1) -> list[tuple]:
    result = drop_duplicate_lines(docs, max_edits)
    return collect_sorted_rows(
        result, "doc_id", "text", "n_exact_lines", "n_near_lines"
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, configure, edits):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = random.Random(edits)
    originals = [generate_text(rng, rng.randint(1, 9)) for _ in range(120)]
    lines = [
        add_typos(rng, rng.choice(originals), rng.randint(0, 3)) for _ in range(700)
    ]
    lines += ["".join(rng.choices("ab ", k=rng.randint(0, 11))) for _ in range(300)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    assert run_line_dedup(
        create_documents_df(spark, enumerate(texts)), edits
    ) == brute_force_line_dedup(texts, edits)


def is_within_one_edit(a, b) -> bool:
    """Return whether two strings or word lists have an edit distance of at most 1."""
    prefix_length = next(
        (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def test_job_also_removes_lines_differing_by_one_word(spark, tmp_path):
    def is_duplicate(line: str, other: str) -> bool:
        a, b = line.split(), other.split()
        shared_words = max(len(a), len(b)) - (a != b)
        return is_within_one_edit(line, other) or (
            is_within_one_edit(a, b) and shared_words >= 4
        )

    # Generate synthetic lines with random word-level edits.
    rng = random.Random(3)
    originals = [generate_text(rng, rng.randint(3, 12)) for _ in range(80)]
    lines = [
        " ".join(rng.choices(["ab", "cd"], k=rng.randint(1, 10))) for _ in range(120)
    ]
    for original in [*rng.choices(originals, k=400), *[generate_text(rng, 5000)] * 4]:
        words = original.split()
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(words))
            words[index : index + rng.randint(0, 1)] = generate_text(
                rng, rng.randint(0, 1)
            ).split()
        lines.append(rng.choice([" ", " ", " \t"]).join(words))
    create_documents_df(spark, enumerate(lines)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        deduplicate_lines(spark, str(tmp_path)), "doc_id", "text"
    ) == [
        (n, "" if any(is_duplicate(line, other) for other in lines[:n]) else line)
        for n, line in enumerate(lines)
    ]


def test_compares_very_long_lines_without_truncation(spark):
    line = generate_text(random.Random(12), 20_000)
    texts = [
        line,
        f"{line[:70_000]}#{line[70_000:]}",
        f"{line[:-2]}##",
        f"#{line[1:]}",
        line,
    ]
    result = run_line_dedup(create_documents_df(spark, enumerate(texts)))
    assert [row[2:] for row in result] == [(0, 0), (0, 1), (0, 0), (0, 1), (1, 0)]


def test_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, "first\nown"),
        (1, None),
        (2, ""),
        (3, "first\n\n \n\nfirst"),
        (4, "firsts"),
    ]
    docs = with_clashing_columns(
        create_documents_df(spark, [*rows, rows[3]]), "n_near_lines"
    )
    result = drop_duplicate_lines(docs).toArrow()
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_exact_lines", "n_near_lines"
    ) == [
        (None, "own", 1, 0),
        (1, None, 0, 0),
        (2, "", 0, 0),
        (3, "first\n\n \n", 1, 0),
        (3, "first\n\n \n", 1, 0),
        (4, "", 0, 1),
    ]
    assert_clashing_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(create_documents_df(spark, [])) == []


def test_splits_words_on_ascii_whitespace_only(spark):
    words = ["één", "two", "😀", "four", "five"]
    separators = [" ", "  ", "\t", "\v", "\f", "\r", " \t ", "\u00a0"]
    texts = [
        sep + sep.join([*words, str(n) * 3]) + sep * (n % 2)
        for n, sep in enumerate(separators)
    ]
    result = drop_duplicate_lines(
        create_documents_df(spark, enumerate(texts)), shared_words=4
    )
    assert collect_sorted_rows(result.where("n_near_lines = 0"), "doc_id") == [
        (0,),
        (7,),
    ]


def test_shuffle_size_is_bounded_for_unique_lines(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    # Each synthetic document has 50 lines of 8 random words.
    line_expr = "regexp_replace(md5(string(id * 50 + n)), '(....)', '$1 ')"
    text_expr = (
        f"array_join(transform(sequence(0, 49), n -> {line_expr}), '\\n') AS text"
    )
    docs = spark.range(1000).selectExpr("id AS doc_id", text_expr)
    result, stages = run_with_stage_metrics(
        spark, lambda: drop_duplicate_lines(docs, shared_words=4)
    )
    assert result.where("n_exact_lines + n_near_lines = 0").count() == 1000
    assert sum(stage.shuffled_bytes for stage in stages) / 50_000 < 570


def test_query_plans_contain_no_python_udfs(spark, monkeypatch, capsys):
    def explain_and_get_writer(df) -> DataFrameWriter:
        df.explain()
        return DataFrameWriter(df)

    docs = create_documents_df(
        spark, enumerate(["one two three four five", "one two three four sixty"])
    )
    monkeypatch.setattr(type(docs), "write", property(explain_and_get_writer))
    result = drop_duplicate_lines(docs, shared_words=4)
    result.explain()
    plans = capsys.readouterr().out
    assert "word_segments" in plans and not re.search("Python|InArrow|InPandas", plans)
    assert collect_sorted_rows(result, "doc_id", "n_near_lines") == [(0, 0), (1, 1)]
