"""Directory operations missing from the DataFrame API, for any Spark-supported file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import SparkSession

from bomlens.errors import InputError


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class StoredFile(NamedTuple):
    """File metadata: path, escaped URI, length in bytes and modification time in milliseconds."""

    path: str
    uri: str
    length: int
    modified: int

    @property
    def upload_id(self) -> str:
        """An ID that distinguishes this version of the file from others at the same path."""
        return f"{self.modified}:{self.length}:{self.path}"


class TemporaryFolder:
    """A uniquely named directory under `parent`, deleted on application exit or by calling `remove`."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self._path = f"{parent.rstrip('/')}/bomlens-{uuid.uuid4().hex}"
        self._system, self._location = _locate(spark, self._path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def new_path(self, prefix: str) -> str:
        """Return a unique path in this directory."""
        return f"{self._path}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Recursively delete only the directory that this instance created."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> list[StoredFile]:
    """Recursively list the files at `path` whose names match the glob `pattern`, sorted by path.

    Unlike Spark's own listing, this includes empty files, and files and directories starting with "_" or ".".
    """
    require_exists(spark, path)
    fs, hadoop_path = _locate(spark, path)
    files, pending_dirs = [], [hadoop_path]
    while pending_dirs:
        for status in fs.listStatus(pending_dirs.pop()):
            child = status.getPath()
            if status.isDirectory():
                pending_dirs.append(child)
            elif fnmatchcase((name := child.toString()).rpartition("/")[2], pattern):
                files.append(
                    StoredFile(
                        name,
                        child.toUri().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
    return sorted(files)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory within the same file system."""
    fs, hadoop_path = _locate(spark, source)
    if not fs.rename(hadoop_path, _locate(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise an InputError if `path` does not exist."""
    if not exists(spark, path):
        raise InputError(f"{path} does not exist")


def require_disjoint_paths(
    spark: SparkSession, output_path: str, input_paths: Iterable[str]
) -> None:
    """Raise an InputError if `output_path` equals, contains or is nested under any input path."""

    def qualify_path(path: str) -> str:
        fs, hadoop_path = _locate(spark, path)
        return fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    target = qualify_path(output_path)
    for path in input_paths:
        source = qualify_path(path)
        if target.startswith(source) or source.startswith(target):
            raise InputError(f"the output {output_path} overlaps the input {path}")
