"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(location).toString()

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._locate(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this directory or `subfolder`, or an empty list if it does not exist."""
        if not self.contains(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._locate(subfolder))
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. Raises `FileExistsError` if `new_name` already exists or the rename fails."""
        if self.contains(new_name) or not self._files.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named directory under `parent`, deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._created = self._hadoop_path(self.path)
        self._files.mkdirs(self._created)
        self._files.deleteOnExit(self._created)

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._created, True)
        self._files.cancelDeleteOnExit(self._created)
