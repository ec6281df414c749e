"""Small-file I/O through the Hadoop FileSystem API, supporting any path that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.location = self._path_class(self.path)
        self.file_system = self.location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._path_class(self.location, name)

    def _matches(self, pattern: str):
        return self.file_system.globStatus(self._child(pattern)) or []

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self.file_system.exists(self._child(name))

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob pattern, or None if nothing matches."""
        sorted_statuses = self._matches(pattern)
        return (
            sorted_statuses[len(sorted_statuses) - 1].getPath().getName()
            if sorted_statuses
            else None
        )

    def names(self, pattern: str) -> list[str]:
        """List the names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def read_text(self, name: str) -> str:
        """Read the full contents of a small file as text."""
        stream = self.file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.file_system.exists(target_path) or not self.file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")
