"""Row count summary for a run's output tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.functions.labels import NEW, RARE


def count_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total, "New" and "Rare" rows per table. Status counts are null for tables without a status column."""

    def count_status(df: DataFrame, status: str) -> Column:
        return (
            F.count_if(F.col("status") == status)
            if "status" in df.columns
            else F.lit(None).cast("long")
        )

    counts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            count_status(df, NEW).alias("new_rows"),
            count_status(df, RARE).alias("rare_rows"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)
