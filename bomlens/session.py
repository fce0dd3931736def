"""Spark session setup for the CLI. The library itself works with any session."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Safe on any cluster. Joins rely on adaptive query execution (AQE) to split skewed partitions.
_BASE_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LOCAL_JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:NewRatio=7 -XX:+UseTransparentHugePages"


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition settings come from `spark-submit`."""
    return (
        SparkSession.builder.appName("bomlens")
        .config(map=_BASE_SPARK_CONF | (settings or {}))
        .getOrCreate()
    )


def get_local_session(
    cores: int | None = None, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local Spark session, tuned so that small inputs still use every core."""
    cores = cores or os.cpu_count() or 1
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "2m",
        "spark.shuffle.sort.bypassMergeThreshold": "0",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
    }
    return get_session(local_conf | (settings or {}))
