"""Read directory trees as (file_path, line_no, line) DataFrames and apply per-file rules."""

from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.operators.joins import lookup_join
from playmart.operators.keyed import first_per_key, union_all
from playmart.operators.sequences import RANGE, in_ranges, with_position
from playmart.session import clone_session, run_concurrently
from playmart.sources.hidden_files import hidden_files, read_hidden_lines
from playmart.storage.scratch import materialize, scratch_path

_JSON_GLOB = "*.json"

# With the default 4 MB open cost, Spark runs a task and writes a part file per 32 tiny files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def read_lines(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Recursively read the files matching `glob`, numbering each file's lines from 1.

    The scan is materialized once, which keeps file splits stable and avoids reopening many small
    files in later steps. Names starting with a dot or an underscore are included.
    """
    scanned_df = _scan_lines(clone_session(spark, _SMALL_FILE_SETTINGS), folder, glob)
    scanned_df.write.parquet(path := scratch_path(spark, "lines"))
    lines = spark.read.schema(scanned_df.schema).parquet(path)
    return _apply_block_offsets(
        lines, materialize(_compute_block_offsets(lines), "blocks")
    )


def located(text: DataFrame) -> DataFrame:
    """Select (file_path, block, line) from Spark's text reader. Each block is read by one task."""
    # Spark reports paths as URIs, where a plus sign is literal and must not decode to a space.
    uri = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    return text.select(
        F.url_decode(uri).alias("file_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def with_sequence_number(lines: DataFrame) -> DataFrame:
    """Add a per-block sequence number to `located` output. Call before any filter or shuffle."""
    return lines.withColumn("serial", F.monotonically_increasing_id())


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Derive (file_path, line_no, line) from `serial` and the line counts of preceding blocks."""
    return _apply_block_offsets(lines, _compute_block_offsets(lines))


def read_json_trees(spark: SparkSession, *folders: str) -> list[DataFrame]:
    """Read JSON files concurrently, returning one DataFrame of lines per directory tree."""
    return run_concurrently(
        spark, lambda folder: read_lines(spark, folder, _JSON_GLOB), folders
    )


def in_json_file() -> Column:
    """Check whether a row's file has the `.json` extension that loads require (case-sensitive)."""
    return F.col("file_path").endswith(".json")


def is_blank() -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return _matches_without_quotes(r"[ \t]*")


def is_empty_object() -> Column:
    """Check whether a line is an empty JSON object."""
    return _matches_without_quotes(r"[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*")


def with_stop_line(lines: DataFrame) -> DataFrame:
    """Add `stop_line`: the line number of the file's first empty object, or null if it has none."""
    per_file = lines.filter(is_empty_object()).groupBy("file_path")
    # Materialize so Spark knows the result is small and can join without shuffling the lines.
    stop_lines = materialize(per_file.agg(F.min("line_no").alias("stop_line")), "stops")
    return lookup_join(lines, stop_lines, ["file_path"])


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Keep non-blank lines from JSON files."""
    return lines.filter(in_json_file() & ~is_blank())


def truncate_at_empty_object(lines: DataFrame) -> DataFrame:
    """Keep the lines before each file's first empty object, which a bulk load treats as EOF."""
    before_stop = F.col("stop_line").isNull() | (F.col("line_no") < F.col("stop_line"))
    return with_stop_line(lines).filter(before_stop).drop("stop_line")


def first_of_each_file(rows: DataFrame) -> DataFrame:
    """Return the first line or record of each file."""
    return first_per_key(rows, ["file_path"], ["line_no"])


def union_with_source(**sources: DataFrame) -> DataFrame:
    """Union DataFrames, adding each one's keyword name as a leading `source` column."""
    labeled_dfs = (
        df.select(F.lit(name).alias("source"), "*") for name, df in sources.items()
    )
    return union_all(labeled_dfs)


def build_file_manifest(lines: DataFrame) -> DataFrame:
    """Return one row per source and JSON file, with its load order position and size."""
    files = (
        lines.filter(in_json_file())
        .groupBy("source", "file_path")
        .agg(
            F.count("*").alias("lines"),
            F.sum(F.octet_length("line") + 1).alias("bytes"),
        )
    )
    files = in_ranges(files, ["source", "file_path"])
    numbered_df = with_position(
        files, ["source"], ["file_path"], "file_no", F.col(RANGE)
    )
    # Safe to broadcast: there is one row per source, regardless of the number of files.
    file_counts = files.groupBy("source").agg(F.count("*").alias("files_found"))
    return numbered_df.join(F.broadcast(file_counts), "source").select(
        "source", "file_path", "file_no", "files_found", "lines", "bytes"
    )


def build_folder_manifest(spark: SparkSession, **folders: str) -> DataFrame:
    """Build the file manifest for directory trees, passed as `source_name=path`."""
    lines_by_source = {
        source: _scan_lines(spark, folder, _JSON_GLOB)
        for source, folder in folders.items()
    }
    return build_file_manifest(union_with_source(**lines_by_source))


def _scan_lines(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Read (file_path, block, line, serial) directly from the source files."""
    read_visible = partial(
        spark.read.text, folder, recursiveFileLookup=True, pathGlobFilter=glob
    )
    text_df, hidden_paths = run_concurrently(
        spark, call, [read_visible, partial(hidden_files, spark, folder, glob)]
    )
    lines = with_sequence_number(located(text_df))
    if hidden_paths:
        hidden_lines = read_hidden_lines(spark, hidden_paths)
        lines = lines.union(
            hidden_lines.selectExpr("file_path", "0L", "line", "line_no")
        )
    return lines


def _compute_block_offsets(lines: DataFrame) -> DataFrame:
    """Compute the offset that converts `serial` to a line number for each file block."""
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    preceding_lines = cumulative_lines - F.col("lines")
    return (
        lines.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.min("serial").alias("first"))
        .select(
            "file_path", "block", (preceding_lines - F.col("first") + 1).alias("shift")
        )
    )


def _apply_block_offsets(lines: DataFrame, offsets: DataFrame) -> DataFrame:
    joined_df = lookup_join(lines, offsets, ["file_path", "block"])
    return joined_df.select(
        "file_path", (F.col("serial") + F.col("shift")).alias("line_no"), "line"
    )


def _matches_without_quotes(pattern: str) -> Column:
    """Check whether a line has no double quotes and matches `pattern`.

    The quote check rejects a typical JSON record at its second byte, skipping the regex.
    """
    line = F.col("line")
    return ~line.contains('"') & line.rlike(rf"^{pattern}\z")
