"""Metadata operations on the cluster's file system (local, HDFS or an object store)."""

from __future__ import annotations

import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size: int
    modified_ms: int


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def entries(spark: SparkSession, directory: str, pattern: str = "*") -> list[FileEntry]:
    """List the direct children of ``directory`` that match a glob pattern, sorted by name.

    Returns an empty list if the directory does not exist.
    """
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        FileEntry(
            f.getPath().getName(), f.isDirectory(), f.getLen(), f.getModificationTime()
        )
        for f in fs.listStatus(hadoop_path, glob_filter)
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create or overwrite an empty marker file, updating its modification time."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, True).close()


class TempPath:
    """A uniquely named temporary path. The library never moves or deletes any other path.

    When used as a context manager, the path is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def __enter__(self) -> TempPath:
        return self

    def __exit__(self, *_: object) -> None:
        self.discard()

    def publish(self, child: str, destination: str) -> None:
        """Move ``child`` to ``destination`` with a single rename. Fails if the target exists."""
        fs, source = _get_fs_and_path(self._spark, f"{self.path}/{child}")
        _, target = _get_fs_and_path(self._spark, destination)
        if fs.exists(target) or not fs.rename(source, target):
            raise OSError(
                f"cannot publish {destination}: it exists, or its folder is not writable"
            )

    def discard(self) -> None:
        """Delete the path recursively."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
