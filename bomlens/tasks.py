"""Helpers for running Python functions in Spark tasks and independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

import bomlens

Batches = Iterator[pa.RecordBatch]

_MAX_CONCURRENT_STEPS = 8


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `mapInArrow`, pickling this package by value so that executors don't need it installed."""
    cloudpickle.register_pickle_by_value(bomlens)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Like `map_batches`, but apply `func` to each group. The caller must bound the group size."""
    cloudpickle.register_pickle_by_value(bomlens)
    return df.groupBy(*keys).applyInArrow(func, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Like `map_groups`, but for two cogrouped DataFrames."""
    cloudpickle.register_pickle_by_value(bomlens)
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(func, schema)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle.

    Each step inherits the caller's job group, tags and context variables. Waits for all steps to
    finish, then returns their results in order or raises the first error.
    """
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
