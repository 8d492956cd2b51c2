"""File and directory operations on any Hadoop file system that Spark is configured for."""

import json
from bisect import bisect_left
from contextlib import closing
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ConflictingWriteError, MissingInputError


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require(spark: SparkSession, path: str, description: str) -> None:
    """Raise `MissingInputError`, with `description` in its message, if `path` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}.")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly under `directory`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def scan_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file at or under `path`. The `content` column is read only if selected."""
    return spark.read.load(path, "binaryFile", recursiveFileLookup=True)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file. The file must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content).encode())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. Raises `ConflictingWriteError` if `target` already exists."""
    (fs, src), (_, dst) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    fs.mkdirs(dst.getParent())
    if fs.exists(dst) or not fs.rename(src, dst):
        raise ConflictingWriteError(f"Another job wrote {target}. Run again.")


@dataclass(frozen=True)
class CommitLog:
    """A directory of JSON entries versioned from 1, where the highest version is current.

    Entries are committed by rename, so a partial entry is never visible. Writing data to a new path
    and then committing an entry that references it makes a change atomic.
    """

    spark: SparkSession
    folder: str

    def latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its entry, or `(0, {})` if the log is empty."""
        upper = 1
        while not self._lacks(upper):
            upper *= 2
        version = (
            bisect_left(range(upper), True, lo=upper // 2 + 1, key=self._lacks) - 1
        )
        return version, read_json(self.spark, self._path(version)) if version else {}

    def add(self, entry: dict[str, Any], *, after: int) -> None:
        """Commit `entry` as version `after + 1`. Fails if another writer committed it first."""
        temp_path = f"{self.folder}/draft-{uuid4().hex}"
        write_json(self.spark, temp_path, entry)
        rename(self.spark, temp_path, self._path(after + 1))

    def _lacks(self, version: int) -> bool:
        return not exists(self.spark, self._path(version))

    def _path(self, version: int) -> str:
        return f"{self.folder}/{version:08d}.json"


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
