"""Tests for atomic table writes and work tables stored in the shared checkpoint directory."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from playmart.schemas import BIGINT, TIMESTAMP, Table, struct
from playmart.session import run_concurrently
from playmart.storage import tables
from playmart.storage.files import Folder
from playmart.storage.scratch import materialize, get_checkpoint_dir, work_tables
from playmart.storage.tables import Change
from playmart.storage.warehouse import Warehouse
from tests.helpers import Crash, collect_sorted_rows

NUMBERS = Table("numbers", struct(id=BIGINT))
OTHERS = Table("others", struct(id=BIGINT))
DATED = Table("dated", struct(at=TIMESTAMP, id=BIGINT), dated_by="at")


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


def create_dated_df(spark, day_by_id: dict[int, int | None]):
    rows = [
        (day and datetime(2020, 11, day, 23, 59), row_id)
        for row_id, day in day_by_id.items()
    ]
    return spark.createDataFrame(rows, DATED.schema)


def test_reads_have_snapshot_isolation(spark, warehouse):
    warehouse.append(NUMBERS, spark.range(2))
    snapshot_df = warehouse.read(NUMBERS)
    version = warehouse.version(NUMBERS)
    warehouse.append(NUMBERS, spark.range(2, 3))
    assert ids(warehouse.appended_since(NUMBERS, version)) == [2]
    warehouse.replace(NUMBERS, warehouse.read(NUMBERS).selectExpr("id * 10 AS id"))
    assert ids(snapshot_df) == [0, 1]
    assert ids(Warehouse(spark, warehouse.location).read(NUMBERS)) == [0, 10, 20]


def test_failed_write_leaves_all_tables_unchanged(spark, warehouse):
    warehouse.append(NUMBERS, spark.range(2))
    failing_df = spark.range(9).select(
        F.when(F.col("id") == 8, F.raise_error("stop")).alias("id")
    )
    with pytest.raises(PySparkException):
        warehouse.apply(
            Change(OTHERS, spark.range(1)), Change(NUMBERS, failing_df, "all")
        )
    assert ids(warehouse.read(NUMBERS)) == [0, 1]
    assert warehouse.is_unwritten(OTHERS)
    assert len(warehouse.unused_folders()) == 2


def test_retry_with_idempotency_key_commits_once_per_table(spark, warehouse, crash_at):
    changes = Change(NUMBERS, spark.range(1)), Change(OTHERS, spark.range(1))
    crash_at(warehouse, OTHERS.name)
    with pytest.raises(Crash):
        warehouse.apply(*changes, once=("feed", 0))
    assert ids(warehouse.read(NUMBERS)) == [0] and warehouse.is_unwritten(OTHERS)
    warehouse.apply(*changes, once=("feed", 0))
    assert ids(warehouse.read(NUMBERS)) == ids(warehouse.read(OTHERS)) == [0]


def test_conflicting_commit_fails_without_losing_committed_rows(spark, warehouse):
    [stale_write] = warehouse.write(Change(NUMBERS, spark.range(5)))
    warehouse.append(NUMBERS, spark.range(1))
    with pytest.raises(FileExistsError):
        warehouse.commit(stale_write)
    assert ids(warehouse.read(NUMBERS)) == [0]


def test_auxiliary_columns_and_hidden_rows_are_visible_only_to_writer(spark, warehouse):
    df = spark.range(3).withColumn("even", F.col("id") % 2 == 0)
    [write_result] = warehouse.apply(
        Change(NUMBERS, df, notes=("even",), hidden=~F.col("even"))
    )
    warehouse.append(NUMBERS, spark.range(7, 8))
    assert collect_sorted_rows(write_result.read()) == [
        (0, True),
        (1, False),
        (2, True),
    ]
    assert collect_sorted_rows(warehouse.read(NUMBERS)) == [(0,), (2,), (7,)]


def test_reads_and_overwrites_only_selected_date_partitions(spark, warehouse):
    first_date = date(2020, 11, 1)
    second_date = date(2020, 11, 2)
    warehouse.append(DATED, create_dated_df(spark, {1: 1, 2: 2, 3: None}))
    [unaffected_file] = warehouse.read(DATED, [first_date]).inputFiles()
    warehouse.apply(
        Change(DATED, create_dated_df(spark, {4: 2}), replaces=[second_date])
    )
    assert ids(warehouse.read(DATED)) == [1, 3, 4]
    assert warehouse.dates(DATED) == [first_date, second_date]
    assert unaffected_file in warehouse.read(DATED).inputFiles()


def test_external_files_are_read_only(spark, warehouse, tmp_path):
    source_dir = tmp_path / "source"
    create_dated_df(spark, {1: 1, 2: 2, 3: 3}).write.parquet(str(source_dir))
    original_files = sorted(source_dir.iterdir())
    warehouse.create(DATED, adopt=str(source_dir))
    warehouse.append(DATED, create_dated_df(spark, {4: 3}))
    assert ids(warehouse.read(DATED, [date(2020, 11, 1), date(2020, 11, 3)])) == [
        1,
        3,
        4,
    ]
    with pytest.raises(ValueError, match="one folder per date"):
        warehouse.apply(
            Change(DATED, create_dated_df(spark, {}), replaces=[date(2020, 11, 1)])
        )
    warehouse.drop(DATED)
    assert warehouse.tables() == {} and sorted(source_dir.iterdir()) == original_files


def test_recreated_database_is_empty_and_old_folder_is_listed_as_unused(
    spark, warehouse
):
    warehouse.append(NUMBERS, spark.range(1), once=("feed", 0))
    warehouse.recreate_database()
    reopened = Warehouse(spark, warehouse.location)
    assert reopened.tables() == {} and not reopened.has_mark(NUMBERS, ("feed", 0))
    assert [Path(path).name for path in reopened.unused_folders()] == ["database-0001"]


def test_bound_parameters_prevent_sql_injection(spark, warehouse):
    warehouse.append(NUMBERS, spark.range(3))
    query = "SELECT id FROM numbers WHERE string(id) = :wanted"
    assert ids(warehouse.sql(query, {"wanted": "1"})) == [1]
    assert ids(warehouse.sql(query, {"wanted": "1' OR '1' = '1"})) == []
    assert ids(warehouse.sql("SELECT id FROM numbers WHERE id > ?", [1])) == [2]


def test_sql_is_isolated_per_warehouse_and_preserves_existing_temp_views(
    spark, warehouse, tmp_path
):
    warehouse.append(NUMBERS, spark.range(3))
    spark.range(7, 8).createTempView(NUMBERS.name)
    assert ids(warehouse.sql("SELECT * FROM numbers")) == [0, 1, 2]
    assert (
        warehouse.sql("SELECT current_timezone()").first()[0] == "America/Los_Angeles"
    )
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        Warehouse(spark, str(tmp_path / "empty")).sql("SELECT * FROM numbers")
    assert ids(spark.table(NUMBERS.name)) == [7] and spark.catalog.dropTempView(
        NUMBERS.name
    )


def test_compaction_preserves_upserts_and_deletes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "_FOLDERS_PER_MERGE", 3)
    levels_table = Table("levels", struct(id=BIGINT, level=BIGINT), key=("id",))
    expected = {}
    for step in range(14):
        update_df = spark.range(1).selectExpr(f"{step % 5}L AS id", f"{step}L AS level")
        warehouse.apply(
            Change(levels_table, update_df, "keys", hidden=F.col("level") % 4 == 0)
        )
        warehouse.merge_small_writes(levels_table)
        expected[step % 5] = step
    current_df = warehouse.read(levels_table)
    assert collect_sorted_rows(current_df) == [
        row for row in sorted(expected.items()) if row[1] % 4
    ]
    # The 14 writes compact into four folders holding 9, 3, 1 and 1 writes.
    assert len({Path(path).parent for path in current_df.inputFiles()}) == 4


def test_compacts_only_fragmented_date_partitions(spark, warehouse):
    warehouse.append(DATED, create_dated_df(spark, {-1: 2, 0: 1}))
    version = warehouse.version(DATED)
    for row_id in range(1, 8):
        warehouse.append(DATED, create_dated_df(spark, {row_id: 1}))
    warehouse.merge_small_writes(DATED)
    assert ids(warehouse.read(DATED)) == list(
        range(-1, 8)
    ) and not warehouse.scattered_dates(DATED)
    assert warehouse.dates_changed_since(DATED, version) == [date(2020, 11, 1)]
    assert len(warehouse.unused_folders()) == 8
    with pytest.raises(ValueError, match="rewritten"):
        warehouse.appended_since(DATED, version)


def test_latest_version_lookup_uses_few_existence_checks(spark, warehouse, monkeypatch):
    for _ in range(150):
        warehouse.create(NUMBERS)
        warehouse.drop(NUMBERS)
    reopened = Warehouse(spark, warehouse.location)
    probes = []
    original_has = Folder.has
    monkeypatch.setattr(
        Folder, "has", lambda *args: probes.append(args) or original_has(*args)
    )
    for listing_method in ("names", "last_name"):
        monkeypatch.delattr(Folder, listing_method)
    assert reopened.version(NUMBERS) == 300 and len(probes) < 20
    probes.clear()
    assert reopened.version(NUMBERS) == 300 and len(probes) == 1


def test_work_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_temporary_work_tables_are_deleted_on_context_exit(spark):
    with work_tables(spark) as materialize_temp:
        files = [
            Path(urlparse(uri).path)
            for uri in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_concurrent_actions_inherit_local_properties(spark):
    spark_context = spark.sparkContext
    spark_context.setLocalProperty("team", "music")
    actual = run_concurrently(
        spark, lambda n: (n, spark_context.getLocalProperty("team")), range(3)
    )
    spark_context.setLocalProperty("team", None)
    assert actual == [(0, "music"), (1, "music"), (2, "music")]
