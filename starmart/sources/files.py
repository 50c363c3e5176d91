"""File operations that call the Hadoop API directly, on any supported file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024

# Unique paths generated by this process that have not been deleted yet.
_generated_names: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop file system of ``root``: local, HDFS or an object store.

    It can only delete paths generated by the current process.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_paths: list[str] = []

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def max_splits(self, path: str) -> int:
        """Return the maximum number of input splits for a file. A Parquet row group is never split."""
        if path.endswith((".json", ".gz")):
            return 1
        status = self._fs.getFileStatus(self._path(path))
        splits_by_size = 1 + status.getLen() // SMALLEST_SPLIT_BYTES
        if splits_by_size == 1 or not path.endswith(".parquet"):
            return splits_by_size
        parquet = self._jvm.org.apache.parquet.hadoop
        reader = parquet.ParquetFileReader.open(
            parquet.util.HadoopInputFile.fromStatus(status, self._fs.getConf())
        )
        with closing(reader):
            return min(splits_by_size, reader.getRowGroups().size())

    def qualified(self, path: str) -> str:
        """Return ``path`` with its scheme and authority, so it resolves identically on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def url(self, path: str) -> str:
        """``path`` in full, as Spark's ``_metadata.file_path`` spells it."""
        return (
            self._fs.makeQualified(self._path(path))
            .toUri()
            .toString()
            .replace(":///", ":/")
        )

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not rename {source} to {target}.")

    def own_path(self, prefix: str) -> str:
        """Generate a unique path that starts with ``prefix`` and track it for cleanup."""
        path = f"{prefix}{uuid.uuid4().hex}"
        self._own_paths.append(path)
        _generated_names.add(path)
        return path

    def remove_own_paths(self) -> None:
        """Delete the paths generated by this instance."""
        while self._own_paths:
            self.remove_if_own(self._own_paths.pop())

    def remove_if_own(self, path: str) -> bool:
        """Delete ``path`` and return True if this process generated it; otherwise return False."""
        if path not in _generated_names:
            return False
        self._fs.delete(self._path(path), True)
        _generated_names.discard(path)
        return True
