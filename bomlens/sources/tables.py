"""Read Parquet tables with schema validation."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bomlens.errors import InputError
from bomlens.schemas import require_columns
from bomlens.sources.filesystem import require_exists


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from Parquet, after checking that the table has them."""
    require_exists(spark, path)
    try:
        source_df = spark.read.parquet(path)
    except (PySparkException, Py4JJavaError) as error:
        raise InputError(f"{path} can't be read as a Parquet table") from error
    require_columns(source_df, schema, path)
    selected_df = source_df.select(*schema.names)
    if selected_df.schema == schema:
        return selected_df
    return spark.read.schema(schema).parquet(path).select(*schema.names)
