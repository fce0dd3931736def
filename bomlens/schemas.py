"""Schemas for the input tables and clean lines, and input schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from bomlens.errors import InputError

PAIR_KEYS = ("component", "material")
# Composite key that uniquely identifies a line and defines its load order.
LOAD_ORDER = ("batch_seq", "archive_id", "file_seq", "row_seq")

LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
BYTES = BinaryType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_LINES_SCHEMA = schema_of(
    file_seq=LONG,
    row_seq=LONG,
    batch_seq=LONG,
    source_type=TEXT,
    source_file=TEXT,
    has_description=FLAG,
    component_raw=TEXT,
    material_raw=TEXT,
    description_raw=TEXT,
)
LINES_SCHEMA = schema_of(
    batch_seq=LONG,
    archive_id=LONG,
    file_seq=LONG,
    row_seq=LONG,
    component=TEXT,
    material=TEXT,
    description=TEXT,
    source_file=TEXT,
    source_type=TEXT,
)
MEMBERS_SCHEMA = schema_of(
    file_seq=LONG,
    batch_seq=LONG,
    archive_path=TEXT,
    member_path=TEXT,
    saved_at=TIME,
    headers=ArrayType(TEXT),
)
ARCHIVES_SCHEMA = schema_of(
    archive_id=LONG, batch_seq=LONG, source_type=TEXT, archive_path=TEXT, content=BYTES
)
LOOSE_WORKBOOKS_SCHEMA = schema_of(
    workbook_id=LONG, batch_seq=LONG, file_path=TEXT, content=BYTES
)
CRITICAL_LIST_SCHEMA = schema_of(item_id_raw=TEXT)
CRITICAL_WORKBOOK_SCHEMA = schema_of(file_path=TEXT, content=BYTES)
DELIVERIES_SCHEMA = schema_of(batch_seq=LONG, received_at=TIME)
OUTCOMES_SCHEMA = schema_of(
    file_seq=LONG, due_at=TIME, delivered_at=TIME, unavailable_parts=ArrayType(TEXT)
)
PURCHASES_SCHEMA = schema_of(l_orderkey=LONG, l_partkey=LONG, l_suppkey=LONG)

# Types that Spark can losslessly read as the declared type.
_COMPATIBLE_TYPES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "int": "bigint",
    "timestamp": "timestamp_ntz",
}


def require_columns(
    df: DataFrame, expected_schema: StructType, input_name: str
) -> None:
    """Raise an InputError listing any missing columns and type mismatches. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif expected_type not in (actual_type, _COMPATIBLE_TYPES.get(actual_type)):
            errors.append(f"column {field.name} is {actual_type}, not {expected_type}")
    if errors:
        raise InputError(f"{input_name}: " + "; ".join(errors))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns).limit(0)
