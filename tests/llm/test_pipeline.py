"""Tests that each pipeline stage removes only the documents injected for that stage."""

import random
from collections import Counter

import corpus_pipeline
from playmart.storage.scratch import materialize
from tests.helpers import create_df, collect_sorted_rows
from tests.llm.corpus import (
    BENCHMARK,
    assert_clashing_columns_preserved,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)


def test_stages_drop_injected_documents_and_keep_clean_edge_cases(spark, tmp_path):
    rng = random.Random(16)
    question = generate_text(rng, 30)
    benchmark_df = create_df(spark, BENCHMARK, [{"item_id": 1, "text": question}, {}])
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    clean_rows = [
        (n, generate_text(rng, 200), "en", "web" if n % 8 else None) for n in range(240)
    ]
    clean_rows += [(None, generate_text(rng, 50)), (0, generate_text(rng, 50))]
    clean_rows += [(300, generate_text(rng, 40_000), None, "web")]
    bad_rows_by_stage = {
        "quality_rules": [
            (400, None),
            (401, ""),
            (402, "too short"),
            (403, "buy it now " * 30),
        ],
        "near_duplicates": [
            clean_rows[1],
            (500, clean_rows[2][1].lower()),
            (501, f"Re: {clean_rows[3][1]}"),
        ],
        "decontamination": [(600, f"{generate_text(rng, 100)} {question}")],
    }
    docs_df = with_clashing_columns(
        create_documents_df(spark, sum(bad_rows_by_stage.values(), clean_rows)),
        "epoch",
        "slot",
    )
    columns, results = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        results[name] = docs_df.toArrow()

    tokens = results.pop("token_files")
    for name, result in results.items():
        assert result.column_names == columns
        assert_clashing_columns_preserved(result)
        if bad_rows_by_stage.pop(name, None):
            expected = Counter(
                row[:2] for row in sum(bad_rows_by_stage.values(), clean_rows)
            )
            assert Counter(collect_sorted_rows(result, "doc_id", "text")) == expected

    mixed = results["source_mixing"]
    assert set(collect_sorted_rows(mixed, "doc_id", "text")) < {
        row[:2] for row in clean_rows
    }
    assert mixed["source"].null_count > 60
    assert collect_sorted_rows(tokens, "doc_id") == collect_sorted_rows(mixed, "doc_id")


def test_empty_corpus_writes_no_token_files(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    create_df(spark, BENCHMARK, []).write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "tokens")).isEmpty()
    assert [path.name for path in (tmp_path / "tokens").iterdir()] == ["manifest"]
