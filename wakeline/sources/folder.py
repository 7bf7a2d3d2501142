"""File operations that Spark's readers and writers do not offer, for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


class HadoopDirectory:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._hadoop_fs = self._jvm.org.apache.hadoop.fs
        self._storage = self._below("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def is_file(self) -> bool:
        return self._storage.isFile(self._below(""))

    def size(self) -> int:
        """Return the total size of all files in bytes."""
        return self._storage.getContentSummary(self._below("")).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = (
            None if self.is_file() else self._storage.globStatus(self._below(pattern))
        )
        if not statuses:
            return []
        # Concatenate in the JVM, which takes one Py4J call instead of several per path.
        paths = self._jvm.scala.Predef.genericWrapArray(
            self._hadoop_fs.FileUtil.stat2Paths(statuses)
        ).mkString("\n")
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths.split("\n"))

    def last_number(self, prefix: str) -> int:
        """Return the highest number following ``prefix`` in a path under this directory, or -1 if there is none."""
        return max(
            (
                int(re.match(r"\d+", path[len(prefix) :])[0])
                for path in self.find(f"{prefix}[0-9]*")
            ),
            default=-1,
        )

    def has(self, name: str) -> bool:
        return self._storage.exists(self._below(name))

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._storage.mkdirs(self._below(name))

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._storage.rename(
            self._below(name), self._below(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}.")

    def touch(self, name: str) -> None:
        """Create an empty file; fails if it exists."""
        self._storage.create(self._below(name), False).close()

    def remove(self, name: str) -> None:
        self._storage.delete(self._below(name), True)

    def _below(self, name: str):
        return self._hadoop_fs.Path(f"{self.path}/{name}" if name else self.path)
