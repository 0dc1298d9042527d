"""Lightweight metadata operations on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        hadoop_path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()
        self.uri: str = self._root.toUri().toString()

    def _child(self, name: str):
        return self._root.suffix(f"/{name}") if name else self._root

    def exists(self, name: str = "") -> bool:
        """Return whether a file or folder exists at the relative path."""
        return self._files.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._root).getLength()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names of a subfolder's direct children, or ``[]`` if it is missing."""
        if not self.exists(subfolder):
            return []
        entries = self._files.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another job")
