"""Access small metadata files on whichever file system Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing ``root``. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under ``path``."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, path: str) -> None:
        if not self._system.mkdirs(self._path(path)):
            raise OSError(f"Cannot create {path}.")

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, contents: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._system.create(temp_path)
        try:
            stream.write(contents)
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)

    def rename(self, path: str, new_path: str) -> None:
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def set_modified(self, path: str, epoch_seconds: int) -> None:
        self._system.setTimes(self._path(path), 1000 * epoch_seconds, -1)
