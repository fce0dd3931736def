"""Aggregate expressions whose results are independent of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Return the value with the highest weight, breaking ties by the smallest value."""
    return F.min(F.struct((-F.col(weight_col)).alias("lightness"), value_col))[
        value_col
    ]


def set_fingerprint(*columns: str) -> Column:
    """Compute a string fingerprint for a set of distinct rows from the row count and 128 bits of row hashes.

    Uses constant memory, so groups of any size can be compared without collecting them.
    """
    xor_hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *columns)) for seed in (1, 2)]
    return F.md5(F.concat_ws(":", F.count("*"), *xor_hashes))


def multiset_fingerprint(column: str) -> Column:
    """Like `set_fingerprint`, but allows duplicates. Groups with the same value counts get the same fingerprint.

    Hashes are summed in 20-bit chunks to avoid overflow.
    """
    sum_exprs = [
        f"sum(xxhash64({seed}, `{column}`) >> {shift} & 1048575)"
        for seed in (1, 2)
        for shift in (0, 20, 40)
    ]
    return F.expr(f"md5(concat_ws(':', {', '.join(sum_exprs)}))")
