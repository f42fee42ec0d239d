"""Directory operations on Hadoop-compatible file systems (``file://``, ``hdfs://``, ``s3a://``)."""

from __future__ import annotations

from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file. Raises if the path does not exist."""
        file_system, path = self.resolve()
        return file_system.getFileStatus(path).isFile()

    def is_same_as(self, other: Folder) -> bool:
        """Return whether both paths resolve to the same fully qualified URI."""
        return self.qualified() == other.qualified()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, excluding those Spark treats as hidden."""
        file_system, path = self.resolve()
        try:
            statuses = file_system.listStatus(path) if file_system.exists(path) else []
        except Py4JJavaError as error:
            # The directory may have been renamed between the existence check and the listing.
            if "FileNotFound" not in error.java_exception.getClass().getName():
                raise
            return []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def is_empty(self) -> bool:
        """Return whether ``names`` would be empty, without listing the entire directory."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return True
        statuses = file_system.listStatusIterator(path)
        while statuses.hasNext():
            if not statuses.next().getPath().getName().startswith(("_", ".")):
                return False
        return True

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self.resolve()
        return file_system.getContentSummary(path).getLength()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def move_to(self, target: Folder) -> None:
        """Rename this path to ``target`` on the same file system."""
        file_system, path = self.resolve()
        if not file_system.rename(path, target.resolve()[1]):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def move_files_to(self, target: Folder) -> None:
        """Recursively move non-hidden files to ``target``, preserving relative paths."""
        target.create()
        for name in self.names():
            entry = self / name
            (entry.move_to if entry.is_file() else entry.move_files_to)(target / name)

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this URI."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.uri)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme and absolute path."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()
