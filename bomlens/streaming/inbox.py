"""Inbox directories and base classes for the streaming jobs that consume them."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from bomlens.sources import filesystem
from bomlens.workspace import releasing_working_tables


class Inbox:
    """A landing directory for Parquet files with a fixed schema. Consumers never modify it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def post(self, df: DataFrame) -> None:
        """Publish rows atomically by writing to a staging directory that Spark ignores, then renaming it.

        This requires a file system with atomic renames. Otherwise, post only while no job is reading.
        """
        name = uuid.uuid4().hex
        df.select(*self.schema.names).write.parquet(f"{self.path}/_{name}")
        filesystem.rename(self.spark, f"{self.path}/_{name}", f"{self.path}/{name}")

    def read(self) -> DataFrame:
        """Read all posted rows as a batch DataFrame."""
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads all pending files, or up to `max_files`, per micro-batch."""
        filesystem.require_exists(self.spark, self.path)
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return (
            reader.option("maxFilesPerTrigger", max_files) if max_files else reader
        ).parquet(self.path)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `path`.

    Restarting the job with the same path resumes from the checkpoint.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def start(self, df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute". Without one, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._writer(df)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, df: DataFrame) -> None:
        """Process all available data, blocking until the query terminates."""
        self.start(df).awaitTermination()

    @abstractmethod
    def _writer(self, df: DataFrame) -> DataStreamWriter:
        """Build the stream writer that defines the job's query and sink."""


class IncrementalJob(StreamJob):
    """A streaming job that appends one part to each of its journals per micro-batch (increment).

    On restart, Spark replays the incomplete micro-batch with the same name and rows. Parts that were
    already committed are kept, and the rest are recomputed from the same earlier parts.
    """

    @abstractmethod
    def take_in(self, df: DataFrame, increment: str) -> None:
        """Process one micro-batch. Must be idempotent for a given `increment` name."""

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._process)

    @releasing_working_tables()
    def _process(self, df: DataFrame, batch_id: int) -> None:
        self.take_in(df, f"increment-{batch_id}")
