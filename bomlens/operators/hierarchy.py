"""Roll up multi-level BOMs, whose hierarchy is encoded by row order and level."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bomlens.schemas import LONG, schema_of
from bomlens.tasks import map_groups


def roll_up(
    df: DataFrame, sheet_keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return each row's `sheet_keys`, `row_seq` and `parent_row`, with `sum_cols` summed over its descendants.

    A row's parent is the nearest preceding row in the same sheet with a lower `bom_level`. Descendants therefore
    directly follow their ancestor, and their total is a difference of cumulative sums at any depth. Each task
    holds the numeric columns of one sheet at a time, and a sheet has at most 2^20 rows.
    """

    def roll_up_sheet(table: pa.Table) -> pa.Table:
        table = table.sort_by("row_seq")
        parents, subtree_ends = _parse_hierarchy(table["bom_level"].to_pylist())
        cumsums = {
            name: np.cumsum(table[name].to_numpy(), dtype=np.int64) for name in sum_cols
        }
        columns = {name: table[name] for name in (*sheet_keys, "row_seq")}
        columns["parent_row"] = table["row_seq"].take(pa.array(parents, pa.int64()))
        return pa.table(
            columns
            | {name: cumsum[subtree_ends] - cumsum for name, cumsum in cumsums.items()}
        )

    schema = schema_of(
        **dict.fromkeys([*sheet_keys, "row_seq", "parent_row", *sum_cols], LONG)
    )
    return map_groups(
        df.select(*sheet_keys, "row_seq", "bom_level", *sum_cols),
        sheet_keys,
        roll_up_sheet,
        schema,
    )


def _parse_hierarchy(levels: Sequence[int]) -> tuple[list[int | None], list[int]]:
    """Return the index of each row's parent and of its last descendant (its own index for a leaf)."""
    parents = []
    subtree_ends = [len(levels) - 1] * len(levels)
    stack = []
    for row_idx, level in enumerate(levels):
        while stack and levels[stack[-1]] >= level:
            subtree_ends[stack.pop()] = row_idx - 1
        parents.append(stack[-1] if stack else None)
        stack.append(row_idx)
    return parents, subtree_ends
