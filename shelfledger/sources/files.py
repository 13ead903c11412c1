"""File utilities for any file system that the Spark session is configured to use."""

from __future__ import annotations

from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI, for code that does not know the default file system."""
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def empty_files(self, folder: str) -> list[str]:
        """Recursively list zero-byte files, as paths relative to ``folder``."""
        prefix, empty_paths = self.prefix_of(folder), []
        if prefix.startswith("file:"):
            # Hadoop's listing would spawn a process for every local file to look up its owner.
            root = prefix.removeprefix("file:")
            selector = pyarrow.fs.FileSelector(root, recursive=True)
            file_infos = pyarrow.fs.LocalFileSystem().get_file_info(selector)
            return [
                info.path.removeprefix(root)
                for info in file_infos
                if info.is_file and not info.size
            ]
        statuses = self._fs.listFiles(self._path(folder), True)
        while statuses.hasNext():
            if not (status := statuses.next()).getLen():
                empty_paths.append(status.getPath().toString().removeprefix(prefix))
        return empty_paths

    def prefix_of(self, folder: str) -> str:
        """Return a folder's qualified path prefix, as reported by listings and Spark's readers."""
        return self._fs.makeQualified(self._path(folder)).toString().rstrip("/") + "/"

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> float:
        """Return the modification time in seconds since the Unix epoch."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write or overwrite a file owned by the caller."""
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a file atomically, or raise ``FileExistsError`` if it already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        self.write_text(temp_path, text)
        try:
            self.move(temp_path, path)
        except OSError:
            self.remove(temp_path)
            raise

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, destination: str) -> None:
        """Rename a path without overwriting an existing destination."""
        if not self.exists(destination):
            if self._fs.rename(self._path(source), self._path(destination)):
                return
        if self.exists(destination):
            raise FileExistsError(destination)
        raise OSError(f"could not move {source} to {destination}")

    def remove(self, path: str) -> None:
        """Recursively delete a uniquely named file or folder that the caller has just created."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like ``remove``, but deferred until the Spark application exits."""
        self._fs.deleteOnExit(self._path(path))
