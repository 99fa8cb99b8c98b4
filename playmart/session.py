"""SparkSession helpers and the default configuration for the library's jobs."""

import re
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of each column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "playmart", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override the defaults; `spark-submit` sets the rest."""
    conf = SparkConf().setAll((DEFAULT_SETTINGS | (settings or {})).items())
    return SparkSession.builder.appName(name).config(conf=conf).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone a session with config overrides, without affecting queries in other sessions."""
    new_session = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        # Copy non-Spark settings too, since they may configure a file system.
        if not name.startswith("spark.") or new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


def get_setting_in_bytes(spark: SparkSession, name: str) -> int:
    """Return a session size setting, such as "64MB", in bytes."""
    setting = spark.conf.get(name).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a Spark action concurrently on a small number of items, returning results in order.

    Running sequentially would underutilize the cluster during small jobs and each job's last tasks.
    """
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
