"""Tests that wide-table diffs compare individual columns only for mismatched rows."""

from playmart.quality.comparison import diff_tables
from tests.helpers import collect_sorted_rows
from tests.shuffles import run_with_shuffle_bytes

NAMES = "abcdefg"


def test_identical_rows_are_shuffled_as_row_hashes(spark):
    common_df = spark.range(10, 20_010).selectExpr(
        "id", *(f"concat(id, '{name}') AS {name}" for name in NAMES)
    )

    def build_input_df(*rows: tuple):
        padded_rows = [(*row, *[None] * 5) for row in rows]
        return common_df.union(
            spark.createDataFrame(padded_rows, common_df.schema.toNullable())
        )

    left_df = build_input_df(
        (None, "x", None), (1, "x", "y"), (1, "x", "z"), (2, "x", "y"), (2, "z", "y")
    )
    right_df = build_input_df((None, None, "x"), (1, "x", "y"), (3, "x", "y"))
    actual, shuffle_bytes = run_with_shuffle_bytes(
        spark, lambda: collect_sorted_rows(diff_tables(left_df, right_df, ["id"]))
    )
    assert actual == [
        (name, 1, 1, 20_002, {"a": 1, "b": 2}.get(name, 0)) for name in NAMES
    ]
    assert shuffle_bytes < 40 * 40_000
