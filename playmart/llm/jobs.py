"""Jobs that run each operator with standard settings on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source, n_chars), `benchmark` (item_id, text),
`pages` (page_id, url, html), `url_labels` (url, verdict) and `messages` (message_id, sent, role,
text). Jobs that produce files write them to `output`, which defaults to a scratch directory.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    decontamination,
    line_dedup,
    mixing,
    near_duplicates,
    quotations,
    repetition,
    sharding,
    token_files,
    url_filter,
    warc,
)
from playmart.llm.url_filter import ALLOW, BLOCK, UrlRule
from playmart.storage.scratch import materialize, scratch_path

TOKENIZER_NAME = "byte_bpe_50k.json"
END_ID = 0

SHARDS = 24
SHARD_DIMENSIONS = ["lang", "source", "n_chars"]

URL_RULES = [
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def tokenize_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as token files, and return per-document token metadata."""
    return export_tokens(read_table(spark, data_dir, "documents"), output)


def export_tokens(
    docs_df: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, and read back (doc_id, start, n_tokens, ids_crc32) for each document.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    spark = docs_df.sparkSession
    path = output or scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    token_files.write_token_files(docs_df, path, tokenizer_path, END_ID)
    tokens_df = token_files.read_token_files(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to shards balanced by row count, and return each document's location.

    A document's size is its text length in bytes plus 8 for its id. Changing the shard count
    recomputes all shard boundaries, so assignments are not stable and `grown_shard` is null.
    """
    docs_df = read_table(spark, data_dir, "documents")
    path = output or scratch_path(spark, "shards")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.write_hilbert_shards(
        docs_df, path, SHARD_DIMENSIONS, SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, and flag the one to keep per group."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )


def thread_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread messages by their quoted text, and format the conversations with quotes removed."""
    linked_df = quotations.link_replies(read_table(spark, data_dir, "messages"))
    return quotations.format_conversations(linked_df)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to rebalance its sources, using its total token count as the budget."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines within one character or word edit of an earlier line, keeping all documents."""
    return line_dedup.drop_duplicate_lines(
        read_table(spark, data_dir, "documents"), shared_words=4
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC files, and return each page's payload metadata."""
    path = output or scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    payload_columns = {
        "payload_bytes": F.length("payload").cast("long"),
        "sha1": F.sha1("payload"),
    }
    records_df = (
        warc.read_archives(spark, path).withColumns(payload_columns).drop("payload")
    )
    return warc.resolve_revisits(
        materialize(records_df, "records"), list(payload_columns)
    ).select(
        "page_id",
        "payload_bytes",
        F.col("sha1").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark overlap: matched words, items and contamination flag."""
    docs_df, benchmark_df = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs_df, benchmark_df).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repetition_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document, and flag whether it passes the filter."""
    metrics_df = repetition.measure_repetition(read_table(spark, data_dir, "documents"))
    coverage_columns = [name for name in metrics_df.columns if name.startswith("dup_")]
    return metrics_df.select(
        *metrics_df.drop(*coverage_columns).columns, *coverage_columns
    )


def judge_page_urls(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a model trained on labelled URLs.

    `labelled` defaults to the `url_labels` table.
    """
    labelled = (
        read_table(spark, data_dir, "url_labels") if labelled is None else labelled
    )
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(
        pages_df, url_filter.train_url_model(labelled), URL_RULES
    ).drop("url")
