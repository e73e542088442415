"""Lightweight file operations on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for ``location``, using the application's config and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, which resolves to the same location in every application."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def last_match(self, pattern: str) -> str | None:
        """Return the last path, in sorted order, that matches the glob pattern, or None if nothing matches."""
        matches = self._hadoop.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def list_names(self, directory: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if ``directory`` doesn't exist."""
        path = self._path(directory)
        entries = self._hadoop.listStatus(path) if self._hadoop.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_line(self, path: str) -> str:
        """Read the first line of a possibly compressed UTF-8 file verbatim, without its line terminator."""
        codecs = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._hadoop.getConf())
        codec = codecs.getCodec(self._path(path))
        stream = self._hadoop.open(self._path(path))
        try:
            stream = codec.createInputStream(stream) if codec else stream
            reader = self._jvm.java.io.InputStreamReader(stream, "UTF-8")
            return self._jvm.java.io.BufferedReader(reader).readLine() or ""
        finally:
            stream.close()

    def size_and_time(self, path: str) -> tuple[int, int]:
        """Return a file's size in bytes and its modification time in epoch milliseconds."""
        status = self._hadoop.getFileStatus(self._path(path))
        return status.getLen(), status.getModificationTime()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file by writing to a temporary path and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._hadoop.exists(target_path) or not self._hadoop.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"Another writer created {path} first.")
