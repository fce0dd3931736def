"""Read binary files from any Spark-supported file system, including files that Spark normally skips."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bomlens.schemas import LONG, TEXT, schema_of
from bomlens.sources.filesystem import StoredFile

# Maximum size of a single Spark value in bytes, minus headroom for the rest of the row.
LARGEST_VALUE = 2**31 - 2**25

_LISTING_SCHEMA = schema_of(
    file_no=LONG, path=TEXT, upload_id=TEXT, length=LONG, location=TEXT
)
# Spark skips files whose names start with "_" or ".", and treats these characters as glob syntax.
_NEEDS_ALIAS = re.compile(r"/[_.][^/]*$|[*?\[\]{}\\]")
_MAX_FILES_TO_BROADCAST = 200_000
_LOOKUP_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LOOKUPS_PER_TASK = 500

_lock = threading.Lock()


def read_files(
    spark: SparkSession, files: Sequence[StoredFile], first_no: int = 1
) -> DataFrame:
    """Return one row per file, with `file_no` (in input order), `path`, `upload_id` and `content`.

    Content is read using Spark's URI schemes and credentials. Paths that Spark would skip or treat as globs
    are aliased through a Hadoop ViewFs mount. Files larger than LARGEST_VALUE have null content.
    """
    mount_table = f"files{uuid.uuid4().hex}"
    links = {}
    listing = []
    for file_no, file in enumerate(files, first_no):
        location = file.path if 0 < file.length <= LARGEST_VALUE else None
        if location and _NEEDS_ALIAS.search(location):
            links[f"fs.viewfs.mounttable.{mount_table}.link./{file_no}"] = file.uri
            location = f"viewfs://{mount_table}/{file_no}"
        listing.append(
            dict(
                zip(
                    _LISTING_SCHEMA.names,
                    (file_no, file.path, file.upload_id, file.length, location),
                )
            )
        )
    listing_df = spark.createDataFrame(
        pa.Table.from_pylist(listing, to_arrow_schema(_LISTING_SCHEMA)), _LISTING_SCHEMA
    )

    df = listing_df.where(F.isnull("location")).withColumn(
        "content", F.when(F.col("length") == 0, F.lit(b""))
    )
    if locations := [row["location"] for row in listing if row["location"]]:
        with _limit_lookup_tasks(spark, len(locations)):
            raw_df = (
                spark.read.options(**links)
                .load(locations, "binaryFile")
                .selectExpr("path AS location", "content")
            )
        # Broadcast the listing to avoid shuffling the file contents.
        metadata_df = (
            F.broadcast(listing_df)
            if len(listing) <= _MAX_FILES_TO_BROADCAST
            else listing_df
        )
        df = df.unionByName(raw_df.join(metadata_df, "location", "left"))
    return df.select("file_no", "path", "upload_id", "content")


@contextmanager
def _limit_lookup_tasks(spark: SparkSession, files: int) -> Iterator[None]:
    """Temporarily cap listing parallelism. Spark otherwise starts one task per file just to look up its size."""
    with _lock:
        original_parallelism = spark.conf.get(_LOOKUP_TASKS_SETTING)
        target_parallelism = max(
            spark.sparkContext.defaultParallelism, files // _LOOKUPS_PER_TASK
        )
        spark.conf.set(
            _LOOKUP_TASKS_SETTING, min(target_parallelism, int(original_parallelism))
        )
        try:
            yield
        finally:
            spark.conf.set(_LOOKUP_TASKS_SETTING, original_parallelism)
