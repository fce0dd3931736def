"""Decode binary columns into records inside Spark tasks."""

from __future__ import annotations

import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bomlens.tasks import Batches, map_batches

# Errors the ZIP and XML readers raise on corrupt, encrypted or unsupported input. Out-of-memory
# and storage errors are deliberately excluded: they must fail the task so that Spark retries it.
DECODE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ArithmeticError,
    EOFError,
    LookupError,
    RuntimeError,
    SyntaxError,
    ValueError,
)

_FLUSH_BYTES = 16 * 1024 * 1024


def format_error(error: Exception) -> str:
    """Format an exception's type and message for troubleshooting rejected files."""
    return f"{type(error).__name__}: {error}"


def expand_rows(
    df: DataFrame,
    input_cols: Sequence[str],
    decode: Callable[..., Iterable[tuple]],
    record_schema: StructType,
    weigh: Callable[[tuple], int],
) -> DataFrame:
    """Apply `decode` to the `input_cols` of each row and return one row per decoded record.

    The `record_schema` columns replace `input_cols`; all other columns are repeated for each record.
    `weigh` estimates a record's size in bytes, to bound output batches however many records a row yields.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(record_schema)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], records: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            batch.column(name).take(row_indices) for name in passthrough_cols
        ]
        decoded_arrays = [
            pa.array(values, field.type)
            for field, values in zip(arrow_schema, zip(*records))
        ]
        return pa.record_batch(
            passthrough_arrays + decoded_arrays,
            names=passthrough_cols + arrow_schema.names,
        )

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            row_indices, records, buffered_bytes = [], [], 0
            for index, cells in enumerate(
                zip(*(batch.column(name) for name in input_cols))
            ):
                for record in decode(*(cell.as_py() for cell in cells)):
                    row_indices.append(index)
                    records.append(record)
                    buffered_bytes += weigh(record)
                    if buffered_bytes >= _FLUSH_BYTES:
                        yield build_output_batch(batch, row_indices, records)
                        row_indices, records, buffered_bytes = [], [], 0
            if records:
                yield build_output_batch(batch, row_indices, records)

    return map_batches(
        df, decode_batches, StructType(passthrough_fields + record_schema.fields)
    )
