"""From raw sheet rows to the clean lines that everything else starts from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.functions.keys import extract_component_code, normalize_key
from bomlens.functions.labels import HISTORICAL, INCOMING, is_incoming
from bomlens.schemas import (
    LINES_SCHEMA,
    LOAD_ORDER,
    LONG,
    RAW_LINES_SCHEMA,
    require_columns,
)

DROP_REASONS = ("no_component", "no_material", "no_description")


def is_complete(require_description: bool = True) -> Column:
    """Whether a raw row has both keys and, if its workbook has that column, a description."""
    has_keys = F.col("component_raw").isNotNull() & F.col("material_raw").isNotNull()
    if not require_description:
        return has_keys
    return has_keys & (~F.col("has_description") | F.col("description_raw").isNotNull())


def drop_reason() -> Column:
    """The first of DROP_REASONS that applies to a raw row; null if the row is complete."""
    no_component, no_material, no_description = DROP_REASONS
    return (
        F.when(F.col("component_raw").isNull(), no_component)
        .when(F.col("material_raw").isNull(), no_material)
        .when(~is_complete(), no_description)
    )


def clean_columns() -> dict[str, Column]:
    """The component, material and description of a raw row. Missing cells give empty text.

    Declaring the keys never null also keeps joins from adding a null check of their own, which
    would be pushed down to the scan and clean every cell a second time.
    """
    cleaned = {
        "component": extract_component_code(F.col("component_raw")),
        "material": normalize_key(F.col("material_raw")),
        "description": F.when(F.col("has_description"), F.col("description_raw")),
    }
    return {name: F.coalesce(value, F.lit("")) for name, value in cleaned.items()}


def clean_lines(raw: DataFrame, require_description: bool = True) -> DataFrame:
    """Drop incomplete rows and clean the keys of the others. Repeated lines and empty keys stay.

    Rule mining doesn't use descriptions, and keeps rows that lack one with `require_description` off.
    Rows that came from no archive get `archive_id` 0.
    """
    require_columns(raw, RAW_LINES_SCHEMA, "BOM lines")
    if "archive_id" not in raw.columns:
        raw = raw.withColumn("archive_id", F.lit(0))
    columns = {name: F.col(name).cast(LONG) for name in LOAD_ORDER} | clean_columns()
    return (
        raw.filter(is_complete(require_description))
        .withColumns(columns)
        .select(*LINES_SCHEMA.names)
    )


def split_sides(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history and the delivery."""
    return lines.filter(~is_incoming()), lines.filter(is_incoming())


def union_lines(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Both sides as one table. Lines that the history took from earlier deliveries count as history."""
    settled = F.when(is_incoming(), HISTORICAL).otherwise(F.col("source_type"))
    incoming = delivery.withColumn("source_type", F.lit(INCOMING))
    return history.withColumn("source_type", settled).unionByName(incoming)
