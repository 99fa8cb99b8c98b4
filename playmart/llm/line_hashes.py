"""Line and segment hashes used as join keys to match identical and similar lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_COLUMNS = ["hash_a", "hash_b"]
_IRREGULAR_WHITESPACE = ("  ", "\t", "\v", "\f", "\r")


def hash_lines(texts: DataFrame, max_edits: int, shared_words: int | None) -> DataFrame:
    """Return the `place`, digest and segment hashes of each non-blank line in `texts` (key, text).

    The digest is 128 bits. Lines within `max_edits` code point edits share a hash in `segments`.
    Lines one word edit apart share a hash in `word_segments`, which is only populated for lines
    with at least `shared_words` words.
    """
    line = F.col("line")
    lines = texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = lines.filter(line.rlike(r"\S")).withColumn("size", F.length(line))
    segment_cols = [_hash_segments(line, F.col("size"), max_edits).alias("segments")]
    if shared_words is not None:
        normalized = F.col("spaced")
        word_count = F.col("count")
        space_count = F.octet_length(normalized) - F.octet_length(
            F.replace(normalized, F.lit(" "))
        )
        lines = lines.withColumn("spaced", _normalize_whitespace(line)).withColumn(
            "count", space_count + 1
        )
        half_hashes = F.when(
            word_count >= shared_words, _hash_word_halves(normalized, word_count)
        )
        segment_cols.append(half_hashes.alias("word_segments"))
    digest_cols = (F.xxhash64(F.lit(name), line).alias(name) for name in DIGEST_COLUMNS)
    return lines.select(
        *digest_cols, *segment_cols, F.struct("key", "number").alias("place")
    )


def _hash_segments(line: Column, length: Column, max_edits: int) -> Column:
    """Return segment hashes such that any two lines within `max_edits` share at least one.

    Hashes the line's own segments and every substring that could align with a segment of a line of
    equal or shorter length. By the pigeonhole principle, some segment `i` is unchanged, with at
    most `i` edits before it and the rest after it.
    """

    def hash_segment(length_diff: int, i: int, shift: int) -> Column:
        other_length = length - length_diff
        start, end = (
            (other_length.cast("long") * n / (max_edits + 1)).cast("int")
            for n in (i, i + 1)
        )
        return F.xxhash64(
            other_length, F.lit(i), F.substring(line, start + shift + 1, end - start)
        )

    return F.array(
        *(
            hash_segment(length_diff, i, shift)
            for length_diff in range(max_edits + 1)
            for i in range(max_edits + 1)
            for shift in range(-i, i + 1)
            if abs(length_diff - shift) <= max_edits - i
        )
    )


def _normalize_whitespace(line: Column) -> Column:
    """Trim the line and collapse whitespace to single spaces. Most lines skip the regex."""
    has_irregular_whitespace = reduce(or_, map(line.contains, _IRREGULAR_WHITESPACE))
    return F.trim(
        F.when(has_irregular_whitespace, F.regexp_replace(line, r"\s+", " ")).otherwise(
            line
        )
    )


def _hash_word_halves(normalized: Column, word_count: Column) -> Column:
    """Return half-line hashes such that any two lines one word edit apart share at least one.

    Both lines either start with the first half of the shorter line or end with its second half.
    The halves are extracted as substrings, which is much cheaper than allocating a string per word.
    """
    hashes = []
    for other_count in (word_count, word_count - 1):
        prefix_len = F.shiftright(other_count, 1)
        # A negative count takes words from the end of the line.
        for num_words in (prefix_len, prefix_len - other_count):
            half = F.call_function("substring_index", normalized, F.lit(" "), num_words)
            hashes.append(F.xxhash64(other_count, num_words, half))
    return F.array(*hashes)
