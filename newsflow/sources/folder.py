"""Small-file I/O and directory listings on any file system Spark can access. Existing files are never modified."""

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed using the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def usage(self) -> tuple[int, int]:
        """Return the number of files under the path and their total size in bytes."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            error_type = FileExistsError if self.has(name) else OSError
            raise error_type(f"Could not create {self.uri()}/{name}")


class UniqueFolder(Folder):
    """A uniquely named subfolder of ``parent``, so it contains only files written by its creator."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        super().__init__(spark, self.path)

    def discard(self) -> None:
        self._files.delete(self._path, True)


def resolve_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder.uri`` to a PyArrow file system and path for Python tasks, which cannot call Hadoop."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
