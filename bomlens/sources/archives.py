"""Read ZIP archives and their entries into DataFrames."""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.schemas import (
    ARCHIVES_SCHEMA,
    BYTES,
    LONG,
    TEXT,
    require_columns,
    schema_of,
)
from bomlens.sources.decoding import DECODE_ERRORS, format_error, expand_rows
from bomlens.sources.files import LARGEST_VALUE, read_files
from bomlens.sources.filesystem import list_files

ZIP_PATTERN = "*.[zZ][iI][pP]"
# Sentinel member_no for the error row emitted when an archive can't be opened.
WHOLE_ARCHIVE = 0

_ENTRY_SCHEMA = schema_of(
    member_no=LONG, member_path=TEXT, size_bytes=LONG, content=BYTES, zip_error=TEXT
)


class _Entry(NamedTuple):
    member_no: int
    member_path: str | None = None
    size_bytes: int | None = None
    content: bytes | None = None
    zip_error: str | None = None


def read_archive_files(
    spark: SparkSession, path: str, batch_seq: int, source_type: str
) -> DataFrame:
    """Read a ZIP file, or all ZIP files in a directory tree, as one row per archive, numbered in path order."""
    if not (files := list_files(spark, path, ZIP_PATTERN)):
        raise InputError(f"there is no ZIP file at {path}")
    return as_archives(read_files(spark, files), batch_seq, source_type)


def as_archives(files: DataFrame, batch_seq: int, source_type: str) -> DataFrame:
    """Map `read_files` output to the archive schema for one batch and source type, preserving `upload_id`."""
    return files.select(
        F.col("file_no").alias("archive_id"),
        F.lit(batch_seq).cast(LONG).alias("batch_seq"),
        F.lit(source_type).alias("source_type"),
        F.col("path").alias("archive_path"),
        "content",
        "upload_id",
    )


def scan_archives(archives: DataFrame, unpack_suffix: str | None = "") -> DataFrame:
    """Explode each archive into one row per entry, preserving the archive's metadata columns.

    `member_no` is the 1-based index over all entries in stored order. `content` is populated for paths ending
    in `unpack_suffix`; the default extracts every entry and None disables extraction. Extraction failures
    set `zip_error`. An archive that can't be opened yields one row with `zip_error`, numbered WHOLE_ARCHIVE.
    """
    require_columns(archives, ARCHIVES_SCHEMA, "archives")
    decode = partial(_entries, unpack_suffix)
    return expand_rows(
        archives,
        ["content"],
        decode,
        _ENTRY_SCHEMA,
        weigh=lambda entry: 256 + len(entry.content or b""),
    )


def _entries(suffix: str | None, content: bytes | None) -> Iterator[_Entry]:
    if content is None:
        yield _Entry(
            WHOLE_ARCHIVE,
            zip_error=f"over {LARGEST_VALUE} bytes don't fit into one Spark value; split it",
        )
        return
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except DECODE_ERRORS as error:
        yield _Entry(WHOLE_ARCHIVE, zip_error=format_error(error))
        return
    for member_no, info in enumerate(archive.infolist(), start=1):
        should_unpack = suffix is not None and info.filename.endswith(suffix)
        unpack_result = _unpack(archive, info) if should_unpack else ()
        yield _Entry(
            member_no, info.filename, min(info.file_size, sys.maxsize), *unpack_result
        )


def _unpack(
    archive: zipfile.ZipFile, info: zipfile.ZipInfo
) -> tuple[bytes | None, str | None]:
    if info.file_size > LARGEST_VALUE:
        return None, f"{info.file_size} bytes don't fit into one Spark value"
    try:
        return archive.read(info), None
    except DECODE_ERRORS as error:
        return None, format_error(error)
    except OSError as error:
        # Only the bzip2 decompressor raises OSError for corrupt data.
        if info.compress_type != zipfile.ZIP_BZIP2:
            raise
        return None, format_error(error)
