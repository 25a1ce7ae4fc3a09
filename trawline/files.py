"""Helpers for marker files, directory listings and small JSON files on any file system that Spark can read."""

import json
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a given location."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def normalized(self, path: str) -> str:
        return self._path(path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the paths under `directory` that match a glob. Glob characters in `directory` itself are escaped."""
        return [
            status.getPath().toString() for status in self._glob(directory, pattern)
        ]

    def find_last(self, directory: str, pattern: str) -> str | None:
        """Return the last matching path in sort order, or None, without fetching the other matches from the JVM."""
        statuses = self._glob(directory, pattern)
        return statuses[-1].getPath().toString() if statuses else None

    def _glob(self, directory: str, pattern: str) -> Sequence:
        escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
        return self._system.globStatus(self._path(f"{escaped_dir}/{pattern}")) or []

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        self._system.create(self._path(path), False).close()

    def write_json(self, path: str, document: dict) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()

    def read_json(self, path: str) -> dict:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def remove_staged(self, staging_dir: str, at_exit: bool) -> None:
        """Delete a staging directory created by this process, either immediately or when Spark stops."""
        if at_exit:
            self._system.deleteOnExit(self._path(staging_dir))
        else:
            self._system.delete(self._path(staging_dir), True)
