"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's Hadoop-compatible file system, with any URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._text}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def last_match(self) -> "SharedPath | None":
        """Return the lexicographically last path matching this glob, or ``None`` if nothing matches."""
        matches = self._system.globStatus(self._path)
        return (
            SharedPath(self._spark, matches[len(matches) - 1].getPath().toString())
            if matches
            else None
        )

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def delete(self) -> None:
        """Recursively delete this file or directory. Use only on paths that the caller created."""
        self._system.delete(self._path, True)

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when the file or directory is rewritten or grows."""
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return f"{self._text} files={summary.getFileCount()} bytes={summary.getLength()} modified={modified_at}"

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_path = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path._path, self._path):
            raise FileExistsError(f"another writer has created {self._text}")

    def new_temporary_folder(self, prefix: str) -> "SharedPath":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._path)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir
