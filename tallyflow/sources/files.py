"""File utilities for any Hadoop-compatible file system (local, HDFS, object store)."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Parquet readers skip pages using their statistics, so small pages minimize I/O for point lookups.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


class HadoopPath:
    """A file system path resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def file_size(self) -> int | None:
        """Return the size in bytes, or None if the path is not a regular file."""
        if not self._files.isFile(self._path):
            return None
        return self._files.getFileStatus(self._path).getLen()

    def children(self) -> list[str]:
        """Return the names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def folders_holding(self, file_name: str) -> list[str]:
        """Return the names of the subdirectories that contain ``file_name``."""
        statuses = self._files.globStatus(self._path.suffix(f"/*/{file_name}")) or []
        return [status.getPath().getParent().getName() for status in statuses]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_text(self, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(".draft")
        stream = self._files.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self._path.toString()}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def remove(self) -> None:
        self._files.delete(self._path, True)
