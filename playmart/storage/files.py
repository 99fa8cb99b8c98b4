"""File system operations that Spark's readers and writers don't provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The directory's fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._at()).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Check whether an entry exists without listing the directory."""
        return self._system.exists(self._at(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob; empty if the directory is missing."""
        entries = self._system.globStatus(self._at(pattern))
        return sorted(entry.getPath().getName() for entry in entries or ())

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any. The JVM sorts them, so only one is fetched."""
        entries = self._system.globStatus(self._at(pattern))
        return entries[-1].getPath().getName() if entries else None

    def trees(self) -> dict[str, list[str]]:
        """Recursively list the files, as `/sub/name`, under each directory matching the path."""
        gateway = self.spark.sparkContext._gateway
        jvm = self.spark._jvm
        files_by_root = {}
        hadoop_util = getattr(jvm, "org.apache.spark.deploy.SparkHadoopUtil").get()
        for root in self._system.globStatus(self._at()) or ():
            statuses = hadoop_util.listLeafStatuses(self._system, root)
            status_array = gateway.new_array(
                self._hadoop("FileStatus"), statuses.size()
            )
            statuses.copyToArray(status_array)
            paths = self._hadoop("FileUtil").stat2Paths(status_array)
            # Fetch all paths in one Py4J call; one call per path takes minutes on a large tree.
            joined = (
                getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("//\n")
            )
            prefix = root.getPath().toString()
            files_by_root[prefix] = [
                path.removeprefix(prefix) for path in joined.split("//\n") if path
            ]
        return files_by_root

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._system.mkdirs(self._at())

    def create_temporary(self, prefix: str) -> "Folder":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._at(name))
        self._system.deleteOnExit(self._at(name))
        return self / name

    @contextmanager
    def short_lived(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory that is deleted when the context exits."""
        temp_folder = self.create_temporary(prefix)
        try:
            yield temp_folder
        finally:
            self._system.delete(temp_folder._at(), True)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically, raising `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, old: str, new: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if self.has(new) or not self._system.rename(self._at(old), self._at(new)):
            raise FileExistsError(f"{self.path}/{new}")

    @cached_property
    def _system(self):
        return self._at().getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _at(self, name: str = ""):
        return self._hadoop("Path")(f"{self.path}/{name}")

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{class_name}")
