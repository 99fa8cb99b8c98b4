"""Bloom filtering to avoid shuffling rows whose join key is definitely not in another table.

The other table's keys are added to a Bloom filter of 64-bit words, sized to fit the session's
broadcast threshold. More keys only raise the false positive rate; join results are unaffected.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import (
    get_broadcast_threshold,
    will_broadcast,
    lookup_join,
)
from playmart.operators.keyed import union_all

_BROADCAST_BYTES_PER_WORD = 32
_MAX_WORDS = 1 << 22
# The low 18 bits of the key hash select three bits within a word; the rest select the word.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (0, 6, 12)
)


def with_bloom_filter_match(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, which is true for keys in `keys_df` and for some false positives.

    Key types must match on both sides. Null is treated as a regular key.
    """
    num_words = min(
        get_broadcast_threshold(df.sparkSession) // _BROADCAST_BYTES_PER_WORD,
        _MAX_WORDS,
    )
    if num_words < 1:
        return df.withColumn(output_col, F.lit(True))

    def with_bloom_bits(input_df: DataFrame) -> DataFrame:
        bloom_cols = {
            "_word": F.pmod(F.shiftright("_hash", 18), num_words),
            "_bits": F.expr(_BLOOM_MASK_SQL),
        }
        return input_df.withColumn("_hash", F.xxhash64(*keys)).withColumns(bloom_cols)

    bloom_filter_df = (
        with_bloom_bits(keys_df).groupBy("_word").agg(F.bit_or("_bits").alias("_marks"))
    )
    joined_df = with_bloom_bits(df).join(F.broadcast(bloom_filter_df), "_word", "left")
    return joined_df.select(
        *df.columns, F.expr("(_marks & _bits) <=> _bits").alias(output_col)
    )


def sparse_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    sampled: DataFrame | None = None,
    alike_by: Sequence[str] = (),
) -> DataFrame:
    """Run a left `lookup_join` optimized for a stored `df` with many null or unmatched keys.

    If the lookup is too large to broadcast, `df` is scanned twice and only rows that may match are
    shuffled. Each partition is then sorted by `alike_by` so that repeated values compress better in
    a downstream shuffle, offsetting the cost of this one.
    """
    if will_broadcast(lookup):
        return lookup_join(df, lookup, keys)
    flagged_df = with_bloom_filter_match(df, lookup, keys, "_possible")
    may_match = reduce(and_, map(F.isnotnull, keys), F.col("_possible"))
    candidates_df, unmatched_df = (
        flagged_df.filter(cond).drop("_possible") for cond in (may_match, ~may_match)
    )
    parts = lookup_join(candidates_df, lookup, keys, sampled=sampled), unmatched_df
    return union_all(
        part.sortWithinPartitions(*alike_by) if alike_by else part for part in parts
    )
