"""Working tables for jobs whose shuffles are as large as the corpus, and so must not pile up on disk."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from bomlens.workspace import (
    new_app_temp_path,
    releasing_working_tables,
    new_scoped_temp_path,
)

_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Hashes and texts gain nothing from dictionaries. The mark of success tells a finished table.
_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}

_lock = threading.Lock()
_active_writers: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, str] = {}


def store(rows: DataFrame, purpose: str, compact: bool = False) -> DataFrame:
    """Compute `rows` into a working table in the shared folder, and free the shuffle files behind it."""
    return store_at(rows, new_scoped_temp_path(rows.sparkSession, purpose), compact)


def store_at(rows: DataFrame, path: str, compact: bool = False) -> DataFrame:
    """Like `store`, at a path that must not exist yet. A `compact` table trades some time for less disk."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        rows.write.options(
            **_PARQUET_OPTIONS, **(_COMPRESSION_OPTIONS if compact else {})
        ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def keeping_only_result(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a function store its result, and remove the working tables that it made on the way."""

    @wraps(compute)
    def run(*arguments, **keywords) -> DataFrame:
        with releasing_working_tables():
            result = compute(*arguments, **keywords)
            return store_at(
                result,
                new_app_temp_path(result.sparkSession, compute.__name__.strip("_")),
            )

    return run


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Spark otherwise keeps them until some later garbage collection. The last writer restores the setting."""
    with _lock:
        if not _active_writers[spark]:
            _original_settings[spark] = spark.conf.get(_CLEANUP_SETTING)
            spark.conf.set(_CLEANUP_SETTING, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_CLEANUP_SETTING, _original_settings.pop(spark))
