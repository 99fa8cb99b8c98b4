"""Helpers for keying documents and passing their columns through an operator unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def document_key() -> Column:
    """Build a join and sort key from `doc_id` (nulls last) and a hash of `text`.

    The key is never null, and distinguishes different texts with duplicate or null ids.
    """
    is_id_null = F.isnull("doc_id").alias("unnamed")
    text_hash = F.xxhash64("text").alias("text_hash")
    return F.struct(is_id_null, "doc_id", text_hash)


def pack_documents(docs_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a `doc` struct to avoid name collisions, and add `columns`."""
    extra_columns = (column.alias(name) for name, column in columns.items())
    return docs_df.select(F.struct("*").alias("doc"), *extra_columns)


def estimate_row_bytes(text_col: str) -> Column:
    """Estimate row size as the byte length of `text_col` plus 100 bytes of overhead."""
    return F.zeroifnull(F.octet_length(text_col)).cast("long") + 100
