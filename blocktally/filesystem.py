"""Small-file I/O on any Spark-writable file system, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper that resolves all paths relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self._root = root
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str = "") -> bool:
        """Return whether a file or directory exists. Checks the root by default."""
        return self._files.exists(self._resolve(path))

    def is_file(self, path: str = "") -> bool:
        """Return whether an existing path is a file rather than a directory."""
        return self._files.getFileStatus(self._resolve(path)).isFile()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories matching a glob pattern."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name in sort order, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        """Read an entire file as UTF-8 text."""
        stream = self._files.open(self._resolve(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a new text file by writing a temporary file and renaming it."""
        temp_path = self._resolve(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._files.rename(temp_path, self._resolve(path)):
            raise FileExistsError(f"{self._root}/{path} was written by another job")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._resolve(pattern)) or []

    def _resolve(self, path: str):
        return self._hadoop_path(f"{self._root}/{path}")
