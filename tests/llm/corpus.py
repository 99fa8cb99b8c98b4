"""Helpers for building small synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import BIGINT, TEXT, struct
from tests.helpers import create_df

DOCUMENTS = struct(doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT)
BENCHMARK = struct(item_id=BIGINT, text=TEXT)
PAGES = struct(page_id=BIGINT, url=TEXT, html=TEXT)

# Column names that collide with the operators' internal or output columns, or that need quoting.
CLASHING_NAMES = """
    doc key size count node group leader digest bucket overlap measures place line lines lost rank
    value draw block tokens quota used room _range _run _digest _position _salt kept payload
    record_id original message depth parent a.b `odd`
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\n\n",
    "one",
    "ÄB äb Ab aB",
    "a\u00a0b\u2028c \0 😀 e\u0301",
]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words varied enough that 5-grams rarely repeat by chance."""
    syllables = ["ka", "lo", "mi", "né", "su", "ta", "ri", "vö", "En", "ul"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(generate_words(rng, num_words))


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with up to 3 partitions. Omitted trailing columns are null."""
    return create_df(
        spark, DOCUMENTS, (dict(zip(DOCUMENTS.names, row)) for row in rows)
    ).coalesce(3)


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add the `CLASHING_NAMES` and `extra_names` columns, each with its own name as the value."""
    return df.select(
        "*", *(F.lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def assert_clashing_columns_preserved(result: pa.Table) -> None:
    assert result.num_rows
    for name in CLASHING_NAMES:
        assert set(result[name].to_pylist()) == {name}


def run_reference_sql(data_dir: str, job_name: str) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the expected result."""
    sql = (files("playmart.llm") / "sql" / f"{job_name}.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))
