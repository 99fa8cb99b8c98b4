"""End-to-end tests for the corpus jobs against reference SQL, labels and tokenizer output."""

import os
import zlib
from functools import partial
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playmart.llm import jobs
from playmart.llm.__main__ import main
from playmart.session import run_concurrently
from tests.helpers import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import run_reference_sql
from tests.lost_work import assert_recovers_from_executor_loss


@pytest.fixture(scope="module")
def texts(usual) -> dict[int, str]:
    rows = collect_sorted_rows(
        pq.read_table(f"{usual}/documents.parquet"), "doc_id", "text"
    )
    return {doc_id: text or "" for doc_id, text in rows}


@pytest.mark.parametrize(
    "job", [jobs.group_near_duplicates, jobs.archive_pages, jobs.benchmark_overlap]
)
def test_job_matches_reference_sql(spark, usual, job):
    actual = job(spark, usual).toArrow()
    expected = run_reference_sql(usual, job.__name__)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_cli_exports_token_ids_for_every_document(spark, usual, texts, tmp_path):
    main(["tokenize_documents", "--data", usual, "--output", str(tmp_path)])
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_NAME)
    )
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts.values()
    ]
    checksums = [
        zlib.crc32(b"".join(n.to_bytes(4, "little") for n in doc_tokens))
        for doc_tokens in token_ids
    ]
    expected = zip(
        texts,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert collect_sorted_rows(pq.read_table(tmp_path / "result")) == list(expected)
    assert list(tmp_path.glob("files/*.tokens"))


def test_repetition_coverage_keeps_high_quality_documents_passing_base_rule(
    spark, large
):
    high_quality_df = spark.read.parquet(f"{large}/labels.parquet").filter(
        "quality = 1"
    )
    coverage_df = (
        jobs.repetition_coverage(spark, large)
        .join(high_quality_df, "doc_id")
        .filter("NOT base_failed")
    )
    kept_flags = [is_kept for (is_kept,) in collect_sorted_rows(coverage_df, "kept")]
    assert sum(kept_flags) >= 0.995 * len(kept_flags) > 1000


def test_sharding_line_dedup_and_url_filtering_use_no_python_udfs(
    spark, usual, texts, monkeypatch
):
    monkeypatch.delattr("pyspark.core.rdd._prepare_for_python_RDD")
    # Synthetic labels: German pages are blocked, and pages with odd IDs are held out.
    labels_df = jobs.read_table(spark, usual, "pages").filter("page_id % 2 = 0")
    labels_df = labels_df.selectExpr(
        "url", "if(url LIKE '%/de/%', 'block', 'allow') AS verdict"
    )
    classify_urls = partial(jobs.judge_page_urls, labelled=labels_df)
    native_jobs = [jobs.shard_documents, jobs.deduplicate_lines, classify_urls]
    shards, deduplicated, pages = run_concurrently(
        spark, lambda job: job(spark, usual).toArrow(), native_jobs
    )

    expected_records = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert (
        collect_sorted_rows(shards, "doc_id", "size", "text_crc32") == expected_records
    )
    assert set(shards["shard"].to_pylist()) == set(range(jobs.SHARDS))
    remaining_lines = "\n".join(filter(None, deduplicated["text"].to_pylist())).split(
        "\n"
    )
    nonblank_lines = [line for line in remaining_lines if line.strip()]
    assert len(set(nonblank_lines)) == len(
        nonblank_lines
    ) and deduplicated.num_rows == len(texts)
    predictions = [
        row[1:]
        for row in collect_sorted_rows(pages, "rule", "path", "verdict")
        if row[0] is None
    ]
    outcomes = {(path.startswith("/de/"), verdict) for path, verdict in predictions}
    assert outcomes == {(True, "block"), (False, "allow")}


def test_file_writing_and_iterative_jobs_recover_from_lost_shuffle_output(spark, usual):
    retry_sensitive_jobs = [
        jobs.tokenize_documents,
        jobs.archive_pages,
        jobs.group_near_duplicates,
    ]
    assert_recovers_from_executor_loss(
        spark, usual, [*retry_sensitive_jobs, jobs.shard_documents, jobs.mix_documents]
    )
