"""Named Parquet tables with atomic commits, so an interrupted write never corrupts a table.

Spark cannot overwrite a Parquet folder atomically, so every write goes to a new folder and is then
committed by a small pointer file that lists the folders making up the table:

    <location>/database-0001/songplays/batch=<id>/event_date=2020-11-05/*.parquet
    <location>/database-0001/songplays/_pointer-00000002.json

Until the pointer exists, readers see the previous version. Files are never modified or deleted, so
a DataFrame is a snapshot of the table at read time. Each table supports one writer at a time.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import Table
from playmart.session import run_concurrently
from playmart.storage.files import Folder
from playmart.storage.tables import Change, CommitMarker, Pointer, TableFolder


@dataclass(frozen=True)
class PendingChange:
    """A staged change whose files are written but not visible to readers until committed."""

    change: Change
    files: Folder
    pointer: Pointer

    def read(self) -> DataFrame:
        """Read all staged rows, including hidden rows and the auxiliary `notes` columns."""
        schema = self.change.written_schema
        return (
            self.files.spark.read.schema(schema)
            .parquet(self.files.path)
            .select(schema.names)
        )


class Warehouse:
    """A collection of versioned Parquet tables stored under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self._root = Folder(spark, location)
        self._database = self._root / (
            self._root.last_name("database-*") or "database-0001"
        )
        self._folders: dict[str, TableFolder] = {}

    def recreate_database(self) -> None:
        """Drop the database, including its tables and checkpoints, and create an empty one."""
        last = self._root.last_name("database-*") or "database-0000"
        self._database = (
            self._root / f"database-{int(last.removeprefix('database-')) + 1:04d}"
        )
        self._database.create()
        self._folders.clear()

    def tables(self) -> dict[str, Table]:
        """Return the existing tables, keyed by name."""
        pointers = {name: self._folder(name).pointer() for name in self._table_names()}
        return {
            name: pointer.table(name)
            for name, pointer in pointers.items()
            if pointer.schema
        }

    def create(self, table: Table, adopt: str | None = None) -> None:
        """Create a table if it does not exist, either empty or from the Parquet data at `adopt`.

        The external files are read in place and never modified, so no data is copied.
        """
        folder = self._folder(table.name)
        pointer = folder.pointer()
        if not pointer.schema:
            folder.save(pointer.successor(table, adopted=adopt))

    def drop(self, table: Table) -> None:
        """Drop a table if it exists."""
        folder = self._folder(table.name)
        pointer = folder.pointer()
        if pointer.schema:
            folder.save(Pointer(pointer.number + 1))

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Read the current version of a table, optionally limited to the given date partitions."""
        if dates is not None and not table.dated_by:
            raise ValueError(f"{table.name} has no dates")
        folder = self._folder(table.name)
        return folder.scan(table, folder.pointer(), dates).select(table.columns)

    def appended_since(self, table: Table, version: int) -> DataFrame:
        """Return the rows appended to a table after the given version."""
        folder = self._folder(table.name)
        previous = folder.pointer(version)
        current = folder.pointer()
        if not set(previous.folders) <= set(current.folders):
            raise ValueError(f"{table.name} has been rewritten since version {version}")
        added_folders = sorted(set(current.folders) - set(previous.folders))
        appended = Pointer(folders=added_folders, hides_rows=current.hides_rows)
        return folder.scan(table, appended).select(table.columns)

    def sql(self, query: str, params: dict[str, Any] | list | None = None) -> DataFrame:
        """Run SQL with the tables registered as temp views, binding `:name` or `?` parameters.

        Date-partitioned tables also expose `event_date` for partition pruning. The views are
        registered in a separate session, so they cannot conflict with or replace other views.
        """
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items():
            if session.conf.isModifiable(name):
                session.conf.set(name, value)
        # File listing is slow, so only register tables that the query might reference.
        tokens = set(re.findall(r"\w+", f"{query} {params}".lower()))
        for name, table in self.tables().items():
            if name.lower() in tokens:
                folder = TableFolder(Folder(session, self._database.path) / name)
                folder.scan(table, self._folder(name).pointer()).createTempView(name)
        return session.sql(query, args=params)

    def append(
        self, table: Table, rows: DataFrame, once: CommitMarker | None = None
    ) -> None:
        """Append rows to a table."""
        self.apply(Change(table, rows), once=once)

    def replace(
        self, table: Table, rows: DataFrame, once: CommitMarker | None = None
    ) -> None:
        """Overwrite a table. The new rows may be derived from the table itself."""
        self.apply(Change(table, rows, replaces="all"), once=once)

    def publish(
        self, name: str, rows: DataFrame, dated_by: str | None = None
    ) -> DataFrame:
        """Create or replace a named table from a DataFrame, and read it back."""
        table = Table(name, rows.schema, dated_by=dated_by)
        self.replace(table, rows)
        return self.read(table)

    def apply(
        self, *changes: Change, once: CommitMarker | None = None
    ) -> list[PendingChange]:
        """Stage and commit changes, skipping tables that already have the commit marker `once`."""
        unapplied = [c for c in changes if not (once and self.has_mark(c.table, once))]
        pending_changes = self.write(*unapplied)
        self.commit(*pending_changes, once=once)
        return pending_changes

    def write(self, *changes: Change) -> list[PendingChange]:
        """Stage changes concurrently. Each change must target a different table."""
        return run_concurrently(self.spark, self.draft, changes)

    def draft(self, change: Change) -> PendingChange:
        """Stage one change by writing its files without committing it."""
        return PendingChange(change, *self._folder(change.table.name).write(change))

    def commit(
        self, *pending_changes: PendingChange, once: CommitMarker | None = None
    ) -> None:
        """Commit staged changes in order, skipping tables that already have the marker `once`."""
        for pending in pending_changes:
            if not (once and self.has_mark(pending.change.table, once)):
                self._folder(pending.change.table.name).save(
                    pending.pointer.marked(once)
                )

    def merge_small_writes(self, table: Table) -> None:
        """Compact a table's small writes where many have accumulated, leaving rows unchanged."""
        folder = self._folder(table.name)
        folder.merge_small_writes(folder.pointer().table(table.name))

    def version(self, table: Table) -> int:
        """Return a table's version number, which increases with every commit."""
        return self._folder(table.name).pointer().number

    def last_mark(self, table: Table, writer: str) -> str | int | None:
        """Return the ID of the last batch that `writer` committed to a table."""
        return self._folder(table.name).pointer().marks.get(writer)

    def has_mark(self, table: Table, marker: CommitMarker) -> bool:
        """Return whether `marker` identifies the last batch its writer committed to a table."""
        writer, batch_id = marker
        return self.last_mark(table, writer) == batch_id

    def is_unwritten(self, table: Table) -> bool:
        """Return whether a table is missing or has no data files, without running a Spark job."""
        pointer = self._folder(table.name).pointer()
        return not (pointer.adopted or pointer.folders)

    def is_stored_by_date(self, table: Table) -> bool:
        """Return whether all rows are partitioned by date, as partition overwrites require."""
        return bool(table.dated_by) and not self.adopted_path(table)

    def dates(self, table: Table) -> list[date]:
        """Return the partition dates of a date-partitioned table."""
        return self._folder(table.name).pointer().dates

    def scattered_dates(self, table: Table) -> list[date]:
        """Return the dates whose partitions are fragmented across multiple writes."""
        folder_counts = self._folder(table.name).pointer().folders_per_date
        return sorted(day for day, count in folder_counts.items() if count > 1)

    def dates_changed_since(self, table: Table, version: int) -> list[date] | None:
        """Return partition dates changed since `version`, or None if unpartitioned data changed."""
        folder = self._folder(table.name)
        previous = folder.pointer(version)
        current = folder.pointer()
        changed = Pointer(folders=list(set(previous.folders) ^ set(current.folders)))
        all_partitioned = changed.folders_per_date.total() == len(changed.folders)
        return (
            changed.dates
            if all_partitioned and previous.adopted == current.adopted
            else None
        )

    def adopted_path(self, table: Table) -> str | None:
        """Return the path of the external files that a table still references, if any."""
        return self._folder(table.name).pointer().adopted

    def stream_path(self, name: str) -> str:
        """Return a stream's checkpoint root, kept in the database so both are dropped together."""
        return (self._database / "_streams" / name).path

    def unused_folders(self) -> list[str]:
        """List dropped databases and obsolete or uncommitted writes for a retention job to delete."""
        databases = [
            (self._root / name).path for name in self._root.names("database-*")
        ]
        dropped = [path for path in databases if path < self._database.path]
        return dropped + [
            path for n in self._table_names() for path in self._folder(n).unused()
        ]

    def _table_names(self) -> list[str]:
        return self._database.names("[a-zA-Z]*")

    def _folder(self, name: str) -> TableFolder:
        return self._folders.setdefault(name, TableFolder(self._database / name))
