"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._make_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._root)

    def create_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        temp_path = self._child(name)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Callers must ensure the current run created it."""
        self._fs.delete(self._child(name), True)

    def has(self, name: str) -> bool:
        """Return whether the file or folder exists."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        return sorted(self._names(self._fs.globStatus(self._child(pattern)), pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches `pattern`, keyed by relative path."""
        statuses = self._fs.globStatus(self._child(pattern))
        return {
            name: statuses[i].getLen()
            for i, name in enumerate(self._names(statuses, pattern))
        }

    def modified(self, name: str) -> int:
        """Return a file's modification time in milliseconds since the epoch."""
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time. Raise `OSError` if the file system does not retain it."""
        self._fs.setTimes(self._child(name), mtime_ms, -1)
        if self.modified(name) != mtime_ms:
            raise OSError(
                f"Could not set the modification time of {name} in {self.path}"
            )

    def walk(self) -> list[str]:
        """Recursively list the full paths of all files in the folder."""
        file_iterator = self._fs.listFiles(self._root, True)
        paths = []
        while file_iterator.hasNext():
            paths.append(file_iterator.next().getPath().toString())
        return paths

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or folder, creating any missing parents of the destination."""
        dst_path = self._child(dst)
        error_message = f"Could not rename {src} to {dst} in {self.path}"
        try:
            if not self._fs.exists(parent := dst_path.getParent()):
                self._fs.mkdirs(parent)
            renamed = self._fs.rename(self._child(src), dst_path)
        except Py4JJavaError as error:
            raise OSError(error_message) from error
        if not renamed:
            raise OSError(error_message)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. See `write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file, creating parent folders as needed."""
        parent, separator, _ = name.rpartition("/")
        temp_name = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def _names(self, statuses, pattern: str) -> list[str]:
        """Convert statuses to relative paths, joining in the JVM to avoid per-path Py4J calls."""
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        depth = pattern.count("/") + 1
        return ["/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")]

    def _child(self, name: str):
        return self._make_path(self._root, name)
