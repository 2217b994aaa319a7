"""List directories and manage small control files through the Hadoop FileSystem API.

Supports any URI that Spark can read, using the session's endpoints and credentials. Row data is never processed
by this module.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from itertools import islice

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]")
# File systems that guarantee only one concurrent writer can create a given path.
_EXCLUSIVE_SCHEMES = (
    "file",
    "hdfs",
    "webhdfs",
    "swebhdfs",
    "viewfs",
    "abfs",
    "abfss",
    "ofs",
)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


class Folder:
    """A directory on any Hadoop-compatible file system. Methods take and return paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._java_class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        root = self._new_path(location)
        self._files = root.getFileSystem(self._settings)
        self.uri = self._files.makeQualified(root).toString().rstrip("/")

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    @cached_property
    def _codecs(self):
        return self._java_class(
            "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._settings)

    @property
    def settles_races(self) -> bool:
        """Whether this file system is known to let exactly one concurrent :meth:`write_once` per path succeed."""
        return self.uri.partition(":")[0] in _EXCLUSIVE_SCHEMES

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._path(name))

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a randomly named temporary directory, yield its URI, and delete it on exit."""
        name = f"{prefix}_{uuid.uuid4().hex}"
        self.create(name)
        try:
            yield f"{self.uri}/{name}"
        finally:
            self._files.delete(self._path(name), True)

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._path(name))

    def find(self, pattern: str) -> Iterator[str]:
        """Lazily iterate over glob matches in order, skipping hidden entries such as ``_SUCCESS``."""
        matches = (
            self._files.globStatus(self._new_path(f"{escape_glob(self.uri)}/{pattern}"))
            or ()
        )
        names = (match.getPath().toString()[len(self.uri) + 1 :] for match in matches)
        return (name for name in names if not _HIDDEN_PATH_PATTERN.search(name))

    def measure(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a directory tree."""
        summary = self._files.getContentSummary(self._path(name))
        return summary.getFileCount(), summary.getLength()

    def first_lines(self, name: str, count: int) -> list[str]:
        """Read the first ``count`` non-blank lines of a plain or compressed text file."""
        path = self._path(name)
        codec = self._codecs.getCodec(path)
        stream = self._files.open(path)
        decompressed_stream = codec.createInputStream(stream) if codec else stream
        stream_reader = self._java_class("java.io.InputStreamReader")(
            decompressed_stream, "UTF-8"
        )
        with closing(
            self._java_class("java.io.BufferedReader")(stream_reader)
        ) as reader:
            return list(islice(filter(str.strip, iter(reader.readLine, None)), count))

    def write_once(self, name: str, line: str) -> bool:
        """Atomically create a single-line file; return False if it already exists.

        Exactly one concurrent writer to a path succeeds, provided that the file system supports hard links or
        an atomic rename that does not overwrite.
        """
        target_path = self._path(name)
        temp_path = self._new_path(
            target_path.getParent(), f".{uuid.uuid4().hex}.draft"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(f"{line}\n".encode())
        try:
            return self._claim(temp_path, target_path)
        finally:
            self._files.delete(temp_path, False)

    def _claim(self, temp_path, target_path) -> bool:
        if self.uri.startswith("file:"):
            # A local rename would overwrite an existing target, whereas a hard link fails.
            try:
                os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            except FileExistsError:
                return False
            return True
        if not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        ):
            return True
        if self._files.exists(target_path):
            return False
        raise OSError(f"cannot create {target_path.toString()}")

    def move(self, source: str, target: str) -> None:
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target} in {self.uri}")
