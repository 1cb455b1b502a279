"""Small-file I/O through the Hadoop FileSystem API, supporting any storage Spark can access."""

import uuid
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system containing ``folder``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, folder: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(folder).getFileSystem(self._settings)

    @cached_property
    def _codecs(self):
        return self._hadoop.io.compress.CompressionCodecFactory(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def data_files(self, path: str) -> dict[str, int]:
        """Map each non-empty, non-hidden file at ``path`` to its size in bytes."""
        statuses = (
            self._system.listStatus(self._path(path)) if self.exists(path) else []
        )
        sizes = {
            entry.getPath().toString(): entry.getLen()
            for entry in statuses
            if entry.isFile()
        }
        return {
            file: size
            for file, size in sizes.items()
            if size and not file.rpartition("/")[2].startswith(("_", "."))
        }

    def read(self, path: str, max_bytes: int = 2**31 - 1) -> bytes:
        """Read up to ``max_bytes`` from the start of a file, decompressing by file extension."""
        codec = self._codecs.getCodec(self._path(path))
        raw_stream = self._system.open(self._path(path))
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(max_bytes))

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` instead of overwriting."""
        parent_dir = path.rpartition("/")[0]
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(bytearray(content))
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(path)
