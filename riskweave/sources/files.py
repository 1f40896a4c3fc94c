"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import closing
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Its methods never delete or overwrite files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._array_utils = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, subfolder: str) -> list[str]:
        """Return a subfolder's sorted entry names, or an empty list if it is missing. Names must not contain commas."""
        hadoop_path = self._locate(subfolder)
        if not self._files.exists(hadoop_path):
            return []
        # Fetch all paths as one "{path,path}" string to avoid three JVM calls per path.
        listing = self._array_utils.toString(
            self._file_util.stat2Paths(self._files.listStatus(hadoop_path))
        )
        return sorted(re.findall(rf"/{re.escape(subfolder)}/([^/,]+)[,}}]", listing))

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _locate(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class File:
    """A file on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._location = getattr(self._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = self._location.getFileSystem(self._settings)
        self.path = self._location.toString()

    @classmethod
    def at_uri(cls, spark: SparkSession, uri: str) -> File:
        """Create a ``File`` from a percent-encoded URI, as listed by Spark."""
        return cls(spark, unquote(uri))

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def size(self) -> int:
        return self._files.getFileStatus(self._location).getLen()

    def head(self, size: int) -> bytes:
        """Read the first ``size`` bytes, decompressing if the file extension matches a compression codec."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)
        codec = codec_factory.getCodec(self._location)
        raw_stream = self._files.open(self._location)
        with closing(
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        ) as stream:
            return bytes(stream.readNBytes(size))

    def write(self, header: str, parts: Sequence[File]) -> None:
        """Overwrite the file with ``header`` followed by the contents of ``parts``, copied entirely within the JVM."""
        with closing(self._files.create(self._location, True)) as target:
            target.write(bytearray(header.encode()))
            for part in parts:
                with closing(part._files.open(part._location)) as source:
                    source.transferTo(target)
