"""Small-file I/O using the Hadoop FileSystem API, which supports any path Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession

_VISIBLE_FILES_GLOB = "[!._]*"


class StoragePath:
    """A file or directory on the file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def is_partitioned(self) -> bool:
        """Return whether this is a directory with `column=value` partition subdirectories."""
        return self.is_folder() and len(self._entries_like("*=*")) > 0

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def size_in_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding hidden and marker files."""
        return [
            entry.getPath().getName()
            for entry in self._entries_like(_VISIBLE_FILES_GLOB)
        ]

    def last_child_name(self) -> str | None:
        """Return the last name in a directory of numbered files, without fetching the others."""
        entries = self._entries_like(_VISIBLE_FILES_GLOB)
        return entries[-1].getPath().getName() if entries else None

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically. Raises FileExistsError instead of overwriting."""
        temp_path = self._path_class(self._path.getParent(), f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.qualified())

    def _entries_like(self, pattern: str):
        """Return the entries matching a glob. Unlike a plain listing, the result is sorted."""
        return self._fs.globStatus(self._path_class(self._path, pattern)) or []


class TemporaryFolder(StoragePath):
    """A new, uniquely named directory in `parent`, deleted on close or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent}/{uuid4().hex}"
        super().__init__(spark, self.location)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def close(self) -> None:
        """Delete the directory immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
