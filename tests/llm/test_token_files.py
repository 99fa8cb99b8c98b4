"""Tests that token files contain exactly the IDs produced by tokenizing each full text."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from playmart.llm.encoding import CachingEncoder
from playmart.llm.token_files import read_token_files, write_token_files
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    *"ab1.é😀'\0\x1f\x85 \n\t\r\u00a0\u2003\u3000",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    " the",
]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request) -> tuple[CachingEncoder, Tokenizer]:
    path = get_tokenizer_path(request.param)
    return CachingEncoder(path), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_caching_encoder_matches_full_text_tokenization(both_encoders, texts):
    encoder, tokenizer = both_encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_part_files_are_contiguous_and_ordered_by_doc_id(spark, tmp_path, ids_of):
    rng = random.Random(9)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000),
        *(generate_text(rng, n % 9) for n in range(4000)),
    ]
    rows = [(3 * index - 50, text) for index, text in enumerate(texts)]
    docs_df = with_clashing_columns(
        create_documents_df(spark, rng.sample(rows, len(rows))), "start"
    )
    manifest_df = write_token_files(
        docs_df, str(tmp_path), get_tokenizer_path(), end_id=0
    )

    expected, corpus_tokens = [], []
    for doc_id, text in rows:
        ids = [*ids_of(text), 0]
        expected.append((doc_id, len(corpus_tokens), len(ids), ids))
        corpus_tokens += ids
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == expected

    parts = collect_sorted_rows(manifest_df, "base", "name", "n_tokens")
    assert len(parts) > 1 and sum(n_tokens for *_, n_tokens in parts) == len(
        corpus_tokens
    )
    for base, name, n_tokens in parts:
        part_tokens = np.memmap(tmp_path / f"{name}.tokens", "<u2", "r")
        assert part_tokens.tolist() == corpus_tokens[base : base + n_tokens]
        offsets = np.memmap(tmp_path / f"{name}.offsets", "<u8", "r")
        assert (offsets[0], offsets[-1]) == (0, n_tokens)


def test_edge_cases_sort_deterministically_and_large_token_ids_use_uint32(
    spark, tmp_path, ids_of
):
    rows = [(None, "b"), (0, None), (0, "a"), (0, "a"), (0, "b"), (2**62, "")]
    write_token_files(
        create_documents_df(spark, rows[::-1]),
        str(tmp_path),
        get_tokenizer_path(),
        70_000,
    )
    actual = collect_sorted_rows(
        read_token_files(spark, str(tmp_path), as_bytes=True), "start", "doc_id", "ids"
    )
    assert [
        (doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, ids in actual
    ] == [(doc_id, [*ids_of(text), 70_000]) for doc_id, text in rows]


def test_read_skips_failed_task_output_and_write_refuses_to_overwrite(spark, tmp_path):
    output_dir = tmp_path / "odd name+%20é"
    output_dir.mkdir()
    Path(output_dir, "part-000000-lost.tokens").write_bytes(b"cut off")
    docs_df = create_documents_df(spark, [(1, "a")])
    write_token_files(docs_df, str(output_dir), get_tokenizer_path(), 0)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs_df, str(output_dir), get_tokenizer_path(), 0)
    assert collect_sorted_rows(
        read_token_files(spark, str(output_dir)), "doc_id", "n_tokens"
    ) == [(1, 2)]


def test_empty_input_writes_no_part_files(spark, tmp_path):
    assert write_token_files(
        create_documents_df(spark, []), str(tmp_path), get_tokenizer_path(), 0
    ).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
