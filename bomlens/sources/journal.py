"""An append-only Parquet table made of named parts, each committed at most once."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bomlens.errors import InputError
from bomlens.schemas import create_empty_df
from bomlens.sources import filesystem

_PART_NAME = r"[A-Za-z0-9_.-]+"
_PART_FOLDER = re.compile(rf"\d{{8}}-({_PART_NAME})-[0-9a-f]{{8}}")


class Journal:
    """A plain Parquet table with idempotent appends, so writes are safe to retry.

    Each write attempt uses a new directory and is committed once Spark writes its `_SUCCESS` marker.
    Nothing is renamed, overwritten or deleted, so a failure at any point leaves earlier parts
    intact, even on object stores. If each part is a full snapshot, read the table with `latest`.
    Concurrently written parts have no defined order, so use a single writer when order matters.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._finished: set[str] = set()

    def names(self, before: str | None = None) -> list[str]:
        """Return committed part names, oldest first, optionally only those older than the part `before`."""
        return list(takewhile(lambda name: name != before, self._folders()))

    def __contains__(self, name: str) -> bool:
        return name in self._folders()

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as the part `name` unless it is already committed, and return the stored rows."""
        if not re.fullmatch(_PART_NAME, name):
            raise InputError(
                f"the name {name!r} may only hold letters, digits, '_', '.' and '-'"
            )
        part_dirs = self._folders()
        if name not in part_dirs:
            part_dirs[name] = (
                f"{self.path}/{len(part_dirs):08d}-{name}-{uuid.uuid4().hex[:8]}"
            )
            writer = df.select(*self.schema.names).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(part_dirs[name])
        return self._read([part_dirs[name]])

    def read(self, before: str | None = None) -> DataFrame:
        """Read all parts, or only those older than `before` so a retry sees the same rows as the first attempt."""
        return self.parts(*self.names(before))

    def parts(self, *names: str) -> DataFrame:
        """Read the given committed parts."""
        part_dirs = self._folders()
        return self._read(part_dirs[name] for name in names)

    def latest(self, before: str | None = None) -> DataFrame:
        """Read the latest part, or the latest part older than `before`."""
        return self.parts(*self.names(before)[-1:])

    def _folders(self) -> dict[str, str]:
        committed_dirs = {}
        for dir_name in filesystem.list_names(self.spark, self.path):
            match = _PART_FOLDER.fullmatch(dir_name)
            if match and self._is_finished(dir_name):
                committed_dirs.setdefault(match[1], f"{self.path}/{dir_name}")
        return committed_dirs

    def _is_finished(self, dir_name: str) -> bool:
        if dir_name not in self._finished and filesystem.exists(
            self.spark, f"{self.path}/{dir_name}/_SUCCESS"
        ):
            self._finished.add(dir_name)
        return dir_name in self._finished

    def _read(self, part_dirs: Iterable[str]) -> DataFrame:
        paths = list(part_dirs)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
