"""Temporary working tables on the cluster's shared storage.

Reused intermediate results are written as Parquet under `spark.checkpoint.dir`. Unlike cached data,
they survive executor loss. Their size is also exact rather than a planner estimate, so Spark
broadcasts them only if they are actually small.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bomlens.errors import InputError
from bomlens.sources.filesystem import TemporaryFolder

_app_folders: dict[str, TemporaryFolder] = {}
_lock = threading.Lock()
_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "working_table_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            "set spark.checkpoint.dir to a folder that every executor can read and write"
        )
    return "file:" + tempfile.gettempdir()


def new_app_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the application's temporary directory, which is deleted when the application exits."""
    shared_dir = get_shared_folder(spark)
    with _lock:
        if shared_dir not in _app_folders:
            _app_folders[shared_dir] = TemporaryFolder(spark, shared_dir)
    return _app_folders[shared_dir].new_path(label)


def new_scoped_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path scoped to the enclosing `releasing_working_tables` block, or else to the application."""
    if (temp_dirs := _scope.get()) is None:
        return new_app_temp_path(spark, label)
    temp_dir = TemporaryFolder(spark, get_shared_folder(spark))
    temp_dirs.append(temp_dir)
    return temp_dir.new_path(label)


def materialize(df: DataFrame, label: str, compact: bool = False) -> DataFrame:
    """Eagerly write `df` to a working table and read it back, truncating its lineage.

    Set `compact` to use zstd compression, which trades CPU time for disk space.
    """
    spark = df.sparkSession
    path = new_scoped_temp_path(spark, label)
    df.write.parquet(path, compression="zstd" if compact else None)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_working_tables() -> Iterator[None]:
    """Delete the working tables created in a `with` block or decorated function when it exits.

    Use this for work that persists all its results elsewhere before exiting, such as a job or a
    streaming micro-batch. Otherwise, working tables are retained until the application exits.
    """
    temp_dirs: list[TemporaryFolder] = []
    token = _scope.set(temp_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()
