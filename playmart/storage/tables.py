"""Warehouse table storage: Parquet directories and a versioned pointer listing the active ones."""

import json
import uuid
from collections import Counter, defaultdict
from collections.abc import Collection
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from playmart.operators.dates import filter_by_dates
from playmart.operators.keyed import last_per_key, empty_dataframe, union_all
from playmart.schemas import BIGINT, BOOLEAN, DATE_COLUMN, Table
from playmart.session import clone_session
from playmart.storage.files import Folder

_TOMBSTONE_FIELD = StructField("is_hidden", BOOLEAN)
_REVISION_FIELD = StructField("row_revision", BIGINT)

# Compaction merges this many small directories into one, whose name gets one more tier suffix.
_FOLDERS_PER_MERGE = 8
_TIER_SUFFIX = "m"

# Spark packs files into tasks by compressed size; a very high open cost stops it combining files.
_TASK_PER_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "1t"}

# Logs and aggregates are mostly text, which zstd compresses much better than Snappy.
_CODEC = "zstd"

# A writer's name and the unit of work being committed, such as a stream and its batch ID.
CommitMarker = tuple[str, str | int]


@dataclass(frozen=True, eq=False)
class Change:
    """A pending table write: an append, full overwrite, date partition overwrite or upsert.

    The writer can get extra output from the same pass: `notes` columns and `hidden` rows go into
    the same files, but are only visible in the writer's draft. In an upsert, a hidden row therefore
    acts as a tombstone for its key. Set `arranged` if each task already holds only a few dates.
    """

    table: Table
    rows: DataFrame
    replaces: Literal["nothing", "all", "keys"] | Collection[date] = "nothing"
    notes: tuple[str, ...] = ()
    hidden: Column | None = None
    arranged: bool = False

    @property
    def written_schema(self) -> StructType:
        """The table schema plus the `notes` columns."""
        return StructType(
            [*self.table.schema, *(self.rows.schema[name] for name in self.notes)]
        )


@dataclass(frozen=True)
class Pointer:
    """Snapshot metadata for one table version. A missing or dropped table has no schema.

    If `revised_key` is set, the files also contain superseded rows, and readers keep the latest
    revision of each key (merge-on-read).
    """

    number: int = 0
    schema: dict | None = None
    dated_by: str | None = None
    adopted: str | None = None
    folders: list[str] = field(default_factory=list)
    hides_rows: bool = False
    revised_key: list[str] = field(default_factory=list)
    marks: dict[str, str | int] = field(default_factory=dict)

    @property
    def folders_per_date(self) -> Counter[date]:
        """The number of directories per date, excluding the partition for null dates."""
        partition_values = (folder.rpartition("=")[2] for folder in self.folders)
        return Counter(
            date.fromisoformat(value)
            for value in partition_values
            if value[0].isdigit()
        )

    @property
    def dates(self) -> list[date]:
        """The sorted partition dates."""
        return sorted(self.folders_per_date)

    @property
    def due_for_merging(self) -> list[str]:
        """Directories to compact: the lowest tier where the table or a partition has too many."""
        groups = defaultdict(list)
        for folder in self.folders:
            groups[_tier(folder), folder.partition("/")[2]].append(folder)
        full_groups = [
            group for group in groups.values() if len(group) >= _FOLDERS_PER_MERGE
        ]
        candidates = [folder for group in full_groups for folder in group]
        lowest_tier = min(map(_tier, candidates), default=0)
        return [folder for folder in candidates if _tier(folder) == lowest_tier]

    def folders_of(self, dates: Collection[date]) -> list[str]:
        """Return the partition directories for the given dates."""
        partition_names = {f"{DATE_COLUMN}={day.isoformat()}" for day in dates}
        return [
            folder
            for folder in self.folders
            if folder.rpartition("/")[2] in partition_names
        ]

    def table(self, name: str) -> Table:
        """Return the table definition stored in this version."""
        return Table(name, StructType.fromJson(self.schema), dated_by=self.dated_by)

    def successor(self, table: Table, **updates) -> "Pointer":
        """Return the next version, with `updates` applied to its fields."""
        table_metadata = {
            "schema": table.schema.jsonValue(),
            "dated_by": table.dated_by,
        }
        return replace(self, number=self.number + 1, **table_metadata, **updates)

    def marked(self, marker: CommitMarker | None) -> "Pointer":
        """Return this version with the commit marker recorded, if one is given."""
        return replace(self, marks=self.marks | dict([marker])) if marker else self


class TableFolder:
    """Reads and writes the files of one table."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._last_seen = Pointer()

    def pointer(self, number: int | None = None) -> Pointer:
        """Return the pointer for version `number`, or the current one by default."""
        if number is None:
            self._last_seen = current = self.pointer(self._last_number())
            return current
        if number == (cached := self._last_seen).number:
            return cached
        if not number:
            return Pointer()
        return Pointer(**json.loads(self._folder.read_text(_pointer_name(number))))

    def save(self, pointer: Pointer) -> None:
        """Commit a pointer. This fails if another writer committed the same version first."""
        self._folder.create_text(
            _pointer_name(pointer.number), json.dumps(asdict(pointer))
        )
        self._last_seen = pointer

    def scan(
        self, table: Table, pointer: Pointer, dates: Collection[date] | None = None
    ) -> DataFrame:
        """Read a table version, including `event_date` if the table is partitioned by date."""
        folders = pointer.folders if dates is None else pointer.folders_of(dates)
        spark = self._folder.spark
        if not folders:
            return _read_imported_files(spark, table, pointer.adopted, dates)
        df = self._own_rows(table, pointer, folders)
        if pointer.adopted:
            df = union_all(
                [df, _read_imported_files(spark, table, pointer.adopted, dates)]
            )
        df = _get_latest_revisions(df, pointer)
        if pointer.hides_rows:
            df = df.filter(f"{_TOMBSTONE_FIELD.name} IS NOT TRUE")
        return df.select(_with_date_column(table.columns, table.dated_by))

    def write(self, change: Change) -> tuple[Folder, Pointer]:
        """Stage a change in a new directory. Return the directory and the uncommitted pointer."""
        table = change.table
        base_pointer = _drop_replaced_folders(self.pointer(), change)
        is_upsert = change.replaces == "keys" and bool(
            base_pointer.folders or base_pointer.adopted
        )
        schema = change.written_schema.toNullable()
        if change.arranged:
            schema = StructType([*schema, change.rows.schema[DATE_COLUMN]])
        df = change.rows.select(schema.names).to(schema)
        if change.hidden is not None:
            df = df.withColumn(_TOMBSTONE_FIELD.name, change.hidden)
        if is_upsert:
            df = df.withColumn(
                _REVISION_FIELD.name,
                F.lit(base_pointer.number).cast(_REVISION_FIELD.dataType),
            )
        batch = _batch_name(tier=0)
        next_pointer = base_pointer.successor(
            table,
            folders=base_pointer.folders
            + self._write_rows(df, batch, table, change.arranged),
            hides_rows=base_pointer.hides_rows or change.hidden is not None,
            revised_key=list(table.key) if is_upsert else base_pointer.revised_key,
        )
        return self._folder / batch, next_pointer

    def merge_small_writes(self, table: Table) -> None:
        """Run tiered compaction, which limits both directories per date and write amplification."""
        while to_compact := (pointer := self.pointer()).due_for_merging:
            df = _get_latest_revisions(
                self._own_rows(table, pointer, to_compact), pointer
            )
            df = df if table.dated_by else df.hint("rebalance")
            compacted = self._write_rows(
                df, _batch_name(_tier(to_compact[0]) + 1), table
            )
            unchanged = sorted(set(pointer.folders) - set(to_compact))
            self.save(pointer.successor(table, folders=unchanged + compacted))

    def unused(self) -> list[str]:
        """Return the paths of batches and date partitions not referenced by the current version."""
        active, candidates = set(self.pointer().folders), []
        active_batches = {folder.partition("/")[0] for folder in active}
        for batch in self._folder.names("batch=*"):
            candidates += (
                self._date_folders(batch) if batch in active_batches else [batch]
            )
        return [
            (self._folder / folder).path
            for folder in candidates
            if folder not in active
        ]

    def _last_number(self) -> int:
        """Find the latest version by exponential search, as version numbers have no gaps."""
        version, step = self._last_seen.number, 1
        while self._folder.has(_pointer_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            if self._folder.has(_pointer_name(version + step)):
                version += step
        return version

    def _own_rows(
        self, table: Table, pointer: Pointer, folders: list[str]
    ) -> DataFrame:
        """Read all rows in the given directories, including hidden and superseded rows."""
        fields = [*table.schema]
        fields += [_TOMBSTONE_FIELD] if pointer.hides_rows else []
        fields += [_REVISION_FIELD] if pointer.revised_key else []
        spark = self._folder.spark
        scan_session = (
            clone_session(spark, _TASK_PER_FILE_SETTINGS)
            if table.rows_per_task
            else spark
        )
        reader = scan_session.read.schema(StructType(fields))
        if table.dated_by:
            reader = reader.option("basePath", self._folder.path)
        df = reader.parquet(*((self._folder / name).path for name in folders))
        if scan_session is not spark:
            # Rebind to the original session: a union runs in the session of its first DataFrame.
            df = empty_dataframe(spark, df.schema).union(df)
        return df.select(
            _with_date_column([field.name for field in fields], table.dated_by)
        )

    def _write_rows(
        self, rows: DataFrame, batch: str, table: Table, arranged: bool = False
    ) -> list[str]:
        """Write a batch and return its directories."""
        path = (self._folder / batch).path
        dated_by = table.dated_by
        options = (
            {"maxRecordsPerFile": table.rows_per_task} if table.rows_per_task else {}
        )
        options["compression"] = _CODEC
        if not dated_by:
            rows.write.options(**options).parquet(path)
            return [batch]
        if not arranged:
            # Rebalance to write few files per date while splitting skewed dates across tasks.
            rebalanced_df = rows.withColumn(DATE_COLUMN, F.to_date(dated_by)).hint(
                "rebalance", DATE_COLUMN
            )
            rows = rebalanced_df.sortWithinPartitions(DATE_COLUMN, dated_by)
        rows.write.options(**options).partitionBy(DATE_COLUMN).parquet(path)
        return self._date_folders(batch)

    def _date_folders(self, batch: str) -> list[str]:
        return [
            f"{batch}/{day}" for day in (self._folder / batch).names(f"{DATE_COLUMN}=*")
        ]


def _with_date_column(columns: list[str], dated_by: str | None) -> list[str]:
    return list(dict.fromkeys([*columns, DATE_COLUMN])) if dated_by else columns


def _get_latest_revisions(rows: DataFrame, pointer: Pointer) -> DataFrame:
    """Return the latest revision of each key. Key and date filters are still pushed down."""
    if not pointer.revised_key:
        return rows
    return last_per_key(
        rows,
        _with_date_column(pointer.revised_key, pointer.dated_by),
        [_REVISION_FIELD.name],
    )


def _read_imported_files(
    spark: SparkSession, table: Table, path: str | None, dates: Collection[date] | None
) -> DataFrame:
    """Read imported files, which are not partitioned by date. Return no rows if `path` is unset."""
    df = (
        spark.read.schema(table.schema).parquet(path)
        if path
        else empty_dataframe(spark, table.schema)
    )
    if path and dates is not None:
        df = filter_by_dates(df, table.dated_by, dates)
    return (
        df.withColumn(DATE_COLUMN, F.to_date(table.dated_by)) if table.dated_by else df
    )


def _drop_replaced_folders(pointer: Pointer, change: Change) -> Pointer:
    """Return the pointer without the directories that the change overwrites."""
    if change.replaces in ("nothing", "keys"):
        return pointer
    if change.replaces == "all":
        return Pointer(pointer.number, marks=pointer.marks)
    if pointer.adopted or not change.table.dated_by:
        raise ValueError(f"{change.table.name} is not stored in one folder per date")
    replaced = set(pointer.folders_of(change.replaces))
    return replace(
        pointer, folders=[name for name in pointer.folders if name not in replaced]
    )


def _batch_name(tier: int) -> str:
    return f"batch=b{uuid.uuid4().hex[:16]}{_TIER_SUFFIX * tier}"


def _tier(folder: str) -> int:
    """Return how many times a directory's rows have been compacted."""
    return folder.partition("/")[0].count(_TIER_SUFFIX)


def _pointer_name(number: int) -> str:
    return f"_pointer-{number:08d}.json"
