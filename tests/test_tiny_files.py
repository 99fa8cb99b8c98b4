"""Tests that reading many small files uses a bounded number of tasks."""

from playmart.sources.lines import read_lines
from tests.helpers import collect_sorted_rows, write_json_tree


def test_small_files_are_combined_into_few_tasks(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "4m")
    parallelism = spark.sparkContext.defaultParallelism
    files = {f"{n}.json": [str(n)] for n in range(20 * parallelism)}
    lines_df = read_lines(spark, write_json_tree(tmp_path, files))
    assert collect_sorted_rows(lines_df, "line") == sorted(map(tuple, files.values()))
    assert len(lines_df.inputFiles()) <= 3 * parallelism
