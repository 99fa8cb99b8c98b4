"""Convert raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. All stages
accept empty input, and none truncates document text.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.documents import pack_documents
from playmart.llm.jobs import export_tokens, read_table
from playmart.llm.mixing import mix_sources
from playmart.llm.near_duplicates import drop_near_duplicates
from playmart.llm.repetition import drop_repetitive
from playmart.session import build_session
from playmart.storage.scratch import work_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive.

    Null and empty texts are also dropped. Rows are evaluated independently, regardless of id.
    """
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each group of near duplicates.

    Null ids sort last. Null and empty texts are never treated as duplicates of other documents.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark.

    Null and empty texts are kept. Rows are evaluated independently, regardless of id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones.

    Null is treated as a separate source. Duplicate rows and rows without text count as documents.
    """
    required_cols = {name: F.col(name) for name in ("doc_id", "text", "source")}
    return mix_sources(pack_documents(docs, **required_cols)).select("doc.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to token files, and return (doc_id, start, n_tokens, ids_crc32) for each.

    Duplicate rows are all written, and null or empty text produces only the end token id. Rows are
    ordered by id (nulls first), then by text.
    """
    return export_tokens(docs, output)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_files", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each intermediate result.

    Token files are written to `output`, or to scratch space if it is not set.
    """
    docs = read_table(spark, sf_dir, "documents")
    *preprocessing_stages, (_, final_stage) = STAGES
    with work_tables(spark) as checkpoint:
        for _, stage in preprocessing_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
