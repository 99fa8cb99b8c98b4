"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from playmart.session import build_session
from playmart.storage.files import Folder
from playmart.storage.warehouse import Warehouse
from tests.awkward_data import generate_edge_case_tables
from tests.helpers import Crash, write_dataset

JVM_OPTIONS = [
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Xms3g",
    # Without its native library, Hadoop spawns a `chmod` process for each local file it writes.
    "-Djdk.lang.Process.launchMechanism=VFORK",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST to expose time zone dependencies."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        # The tests run many tiny jobs, so query planning dominates the runtime.
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("playmart-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def usual(data_root) -> str:
    """Return the path to the default dataset: source and warehouse tables for about 200 users."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root) -> str:
    """Return the path to a dataset 10x the default size, large enough for model evaluation."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to a small dataset in which nearly every row is an edge case."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash_at(monkeypatch):
    """Return a function that makes one commit to a table fail after `skip` successful commits."""
    remaining_commits = {}
    original_create_text = Folder.create_text

    def create_or_crash(folder: Folder, name: str, text: str) -> None:
        location, _, table_name = folder.path.rsplit("/", 2)
        if (location, table_name) in remaining_commits:
            remaining_commits[location, table_name] -= 1
            if remaining_commits[location, table_name] == -1:
                raise Crash(table_name)
        original_create_text(folder, name, text)

    def schedule_crash(warehouse: Warehouse, table_name: str, skip: int = 0) -> None:
        remaining_commits[warehouse.location, table_name] = skip

    monkeypatch.setattr(Folder, "create_text", create_or_crash)
    return schedule_crash
