"""Consecutive row numbering that avoids moving a whole table or a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.operators.groups import group_limit, large_groups
from bomlens.operators.joins import keep_matching, lookup
from bomlens.schemas import LOAD_ORDER
from bomlens.workspace import materialize

# monotonically_increasing_id() stores the row position in this many low bits and the partition ID above them.
_POSITION_BITS = 33
_BLOCK_KEYS = ("batch_seq", "archive_id", "file_seq", "row_range")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number all rows from 1 in the given sort order, which should have no ties.

    The sorted data is materialized to fix its range partition boundaries. A row's number is
    its position within its partition plus the row count of all preceding partitions.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id()),
        "sorted",
    )
    offset = _partition_offset(
        sorted_df, F.shiftright(output_col, _POSITION_BITS).cast("int"), F.lit(1)
    )
    return sorted_df.withColumn(
        output_col, offset + F.col(output_col) % (1 << _POSITION_BITS) + 1
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add one running total column per keyword argument, excluding the current row.

    As in `number_rows`, each task sums one range partition rather than the whole table.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("place", F.monotonically_increasing_id()),
        "sorted",
    )
    partition_id = F.shiftright("place", _POSITION_BITS).cast("int")
    running_window = (
        Window.partitionBy(partition_id)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: _partition_offset(sorted_df, partition_id, amount)
        + F.sum(amount).over(running_window)
        - amount
        for name, amount in amounts.items()
    }
    return sorted_df.withColumns(totals).drop("place")


def number_lines(lines: DataFrame, first_by: str) -> DataFrame:
    """Add a 1-based `line_no`, ordered by `first_by` and then by load order.

    Only the row counts of blocks (ranges of adjacent rows in one workbook) are globally sorted and summed.
    The lines themselves are shuffled once, to join with their block's offset and be numbered within the block.
    """
    blocked_lines = _assign_blocks(lines)
    block_keys = [first_by, *_BLOCK_KEYS]
    line_no = F.col("offset") + F.row_number().over(
        Window.partitionBy(*block_keys).orderBy("row_seq")
    )
    return blocked_lines.join(
        _compute_block_offsets(blocked_lines, block_keys), block_keys
    ).select(*lines.columns, line_no.alias("line_no"))


def number_lines_per_file(lines: DataFrame) -> DataFrame:
    """Add a 1-based `line_no` in load order within each file. A file's lines are contiguous in the output.

    Files above the group limit are numbered block by block and are contiguous only within each block.
    """
    large_files = large_groups(lines, "source_file")
    if large_files.isEmpty():
        with_offsets = lines.withColumn("offset", F.lit(0).cast("long"))
    else:
        blocked_lines = _assign_blocks(lines)
        block_keys = ["source_file", *_BLOCK_KEYS]
        offsets = _compute_block_offsets(
            keep_matching(blocked_lines, large_files), block_keys
        )
        file_starts = offsets.groupBy("source_file").agg(F.min("offset").alias("start"))
        relative_offsets = lookup(offsets, file_starts, ["source_file"]).selectExpr(
            *block_keys, "offset - start AS offset"
        )
        with_offsets = lookup(
            blocked_lines, materialize(relative_offsets, "offsets"), block_keys, "left"
        ).fillna(0, ["offset"])
    block_window = Window.partitionBy("source_file", "offset").orderBy(*LOAD_ORDER)
    return with_offsets.select(
        *lines.columns,
        (F.col("offset") + F.row_number().over(block_window)).alias("line_no"),
    )


def _assign_blocks(lines: DataFrame) -> DataFrame:
    """Bucket lines into a `row_range`. Row numbers are unique within a workbook, which bounds the block size."""
    return lines.withColumn(
        "row_range", F.expr(f"row_seq div {group_limit(lines.sparkSession)}")
    )


def _compute_block_offsets(
    blocked_lines: DataFrame, block_keys: Sequence[str]
) -> DataFrame:
    """Return each block with its `offset`: the number of lines in all preceding blocks."""
    return with_running_totals(
        blocked_lines.groupBy(*block_keys).count(), block_keys, offset=F.col("count")
    ).drop("count")


def _partition_offset(
    sorted_df: DataFrame, partition_id: Column, amount: Column
) -> Column:
    """Return the sum of `amount` over all preceding partitions. Collects one value per partition to the driver."""
    partition_sums = dict(sorted_df.groupBy(partition_id).agg(F.sum(amount)).collect())
    offsets = accumulate(
        (
            partition_sums.get(index, 0)
            for index in range(max(partition_sums, default=0))
        ),
        initial=0,
    )
    return F.from_json(F.lit(str(list(offsets))), "array<bigint>")[partition_id]
