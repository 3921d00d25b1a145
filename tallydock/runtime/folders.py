"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on HDFS, an object store or a mounted disk."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def qualified(self) -> Folder:
        """Return this folder with a fully qualified path."""
        file_system, path = self._resolve()
        return Folder(self.spark, file_system.makeQualified(path).toString())

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match ``pattern``."""
        file_system, path = (self / pattern)._resolve()
        if not (statuses := file_system.globStatus(path)):
            return []
        # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        return sorted(
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        file_system, temp_path = (self / f"{name}.pending")._resolve()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(f"{name}.pending", name)

    def rename(self, old_name: str, new_name: str) -> None:
        """Rename a file within this folder. The target must not already exist."""
        file_system, source = (self / old_name)._resolve()
        _, target = (self / new_name)._resolve()
        file_system.mkdirs(target.getParent())
        if file_system.exists(target) or not file_system.rename(source, target):
            raise OSError(f"cannot rename {old_name} to {new_name} in {self.path}")

    def create(self) -> Folder:
        """Create this folder, which must not exist yet, and return it with a fully qualified path."""
        file_system, path = self._resolve()
        if file_system.exists(path) or not file_system.mkdirs(path):
            raise FileExistsError(self.path)
        return self.qualified()

    def create_temporary(self) -> Folder:
        """Create this folder, which must not exist yet, and mark it for deletion on application exit."""
        folder = self.create()
        file_system, path = folder._resolve()
        file_system.deleteOnExit(path)
        return folder

    @contextmanager
    def created_for_a_while(self) -> Iterator[Folder]:
        """Create this folder, which must not exist yet, and delete it when the context exits."""
        folder = self.create_temporary()
        try:
            yield folder
        finally:
            file_system, path = folder._resolve()
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
