"""Directory listing and small text file I/O for any file system that Spark supports."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import datetime, timezone
from typing import TypeVar
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession

T = TypeVar("T")

# Object stores have high latency but handle many concurrent requests. Each pooled thread reuses
# its JVM connection.
_io_executor = ThreadPoolExecutor(16, thread_name_prefix="holdshort-files")


def for_each_file(func: Callable[[str], T], paths: Iterable[str]) -> list[T]:
    """Run a small I/O operation on each path concurrently and return the results in order."""
    return list(_io_executor.map(func, paths))


def url_to_literal_path(url: str) -> str:
    """Decode a URL reported by Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(url))


def read_first_lines(spark: SparkSession, urls: Iterable[str]) -> list[str | None]:
    """Read the first line of each text file, decompressing if needed; None for an empty file."""
    java_io = spark._jvm.java.io
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)
    hadoop_path = hadoop.fs.Path
    buffered_reader = java_io.BufferedReader
    stream_reader = java_io.InputStreamReader

    def read_first_line(url: str) -> str | None:
        path = hadoop_path(unquote(url))
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        decompressed = codec.createInputStream(stream) if codec else stream
        with closing(buffered_reader(stream_reader(decompressed, "UTF-8"))) as reader:
            line = reader.readLine()
        return line and line.removeprefix("\ufeff")

    return for_each_file(read_first_line, urls)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url = self._fs.makeQualified(root).toString()

    def url_of(self, name: str) -> str:
        """Return an entry's fully qualified URL, for use with Spark readers and writers."""
        return f"{self.url}/{name}"

    def _path(self, name: str):
        return self._hadoop_path(self.url_of(name))

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.url}/")

    def glob(self, pattern: str) -> list[str]:
        """List the entries that match a glob pattern, sorted by name."""
        return [
            self._name(status)
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def has(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(name))

    def usage(self, name: str) -> tuple[int, int]:
        """Return the number of files under a path and their total size in bytes."""
        summary = self._fs.getContentSummary(self._path(name))
        return summary.getFileCount(), summary.getLength()

    def modified_at(self, name: str) -> datetime:
        """Return an entry's last modification time in UTC."""
        millis = self._fs.getFileStatus(self._path(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid4().hex}.draft")
        with closing(self._fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        return False

    def remove(self, name: str) -> None:
        """Delete a file or directory recursively."""
        self._fs.delete(self._path(name), True)
