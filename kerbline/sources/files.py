"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Names are paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names_in(self, name: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.holds(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self, name: str) -> str:
        self._fs.mkdirs(self._child(name))
        return self.path_of(name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Fails if the destination already exists."""
        self._fs.mkdirs(self._child(new_name).getParent())
        if self.holds(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(self.path_of(new_name))

    def discard(self, name: str) -> None:
        """Recursively delete a file or subfolder. Callers must only pass names they generated in this run."""
        self._fs.delete(self._child(name), True)

    def create_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted when the application exits."""
        path = self.create_folder(name)
        self._fs.deleteOnExit(self._child(name))
        return path

    def _child(self, name: str):
        return self._as_path(self.path_of(name))
