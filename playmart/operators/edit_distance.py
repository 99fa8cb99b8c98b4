"""Blocking keys for joining strings by edit distance without a cross join.

If a string is split into `edits + 1` segments, any string within `edits` edits contains one of them
unchanged and near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). An
equi-join of one side's segments with the other's probes therefore finds every match. The resulting
candidate pairs still need to be verified.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_segments(rows: DataFrame, text: str, edits: int, name: str) -> DataFrame:
    """Return one row per segment of the `text` column, with its join key in column `name`."""
    return _with_segment_keys(
        rows, F.col(text), edits, name, [(0, i, 0) for i in range(edits + 1)]
    )


def with_probes(rows: DataFrame, text: str, edits: int, name: str) -> DataFrame:
    """Return one row per segment that a string within `edits` could share, keyed by column `name`."""
    # There is always an unchanged segment `i` with at most `i` edits before it and `edits - i` after.
    segment_specs = [
        (length_diff, i, shift)
        for length_diff in range(-edits, edits + 1)
        for i in range(edits + 1)
        for shift in range(-i, i + 1)
        if abs(length_diff - shift) <= edits - i
    ]
    return _with_segment_keys(rows, F.col(text), edits, name, segment_specs)


def _with_segment_keys(
    rows: DataFrame,
    text: Column,
    edits: int,
    name: str,
    segment_specs: list[tuple[int, int, int]],
) -> DataFrame:
    """Hash one segment of `text` into a join key per (length difference, segment index, shift)."""
    specs_array = F.expr(
        f"array({', '.join(f'struct{spec}' for spec in segment_specs)})"
    )
    target_length = F.length(text) - F.col("_longer")
    i = F.col("_i")
    start, end = (
        F.floor(target_length * n / (edits + 1)).cast("int") for n in (i, i + 1)
    )
    join_key = F.xxhash64(
        target_length, i, F.substring(text, start + F.col("_shift") + 1, end - start)
    )
    exploded_df = rows.select(
        "*", F.inline(specs_array).alias("_longer", "_i", "_shift")
    )
    return exploded_df.select(*rows.columns, join_key.alias(name))
