"""Bin packing of documents into fixed-capacity shards, without splitting groups.

Group aggregation, ranking by size and slot numbering all run in Spark. Only the histogram of group sizes is
collected to the driver to plan the packing, and it has at most sqrt(2 * total bytes) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.llm.bin_packing import Placement, best_fit_decreasing, pack_into_bins
from bomlens.llm.documents import document_key, sha256, sanitised_text
from bomlens.llm.storage import keeping_only_result, store
from bomlens.operators.joins import lookup
from bomlens.operators.numbering import number_rows

# Per-document overhead for the ID, added to the text size.
OVERHEAD_BYTES = 8
_RANKS_PER_BLOCK = 1024


@keeping_only_result
def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous zero-based `slot`, alongside `doc_id`, `key`, `size` and `text_crc32`.

    Pass either `capacity` in bytes, to keep the shard count low, or a maximum number of `shards`, to balance sizes.
    Rows in the same `group` (by default, identical text) get adjacent slots ordered by ID. Nulls form one group.

    A group that exceeds the capacity gets its own shard. Groups of equal size are ordered by group value.
    Null text is treated as empty, with checksum 0. Duplicate rows and rows with a null ID each get a slot.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise InputError("name either a capacity or a number of shards, of at least 1")
    text = sanitised_text()
    doc_sizes = docs.select(
        document_key(),
        F.struct((sha256(text) if group is None else group).alias("value")).alias(
            "group"
        ),
        (F.octet_length(text).cast("long") + OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    group_members = store(doc_sizes, "sizes")
    group_sizes = store(
        group_members.groupBy("group").agg(F.sum("size").alias("size")), "groups"
    )
    histogram = dict(group_sizes.groupBy("size").count().collect())
    placements = (
        pack_into_bins(histogram, shards)
        if shards
        else best_fit_decreasing(histogram, capacity)
    )
    assignments = store(
        group_members.join(_assign_groups_to_shards(group_sizes, placements), "group"),
        "placed",
    )
    return _with_slots(assignments).select(
        "key.doc_id", "key", "size", "text_crc32", "shard", "slot"
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write `slot` and `document` rows as Parquet, partitioned into `shard=N` directories. `path` must not exist.

    Files within a shard are ordered by slot. A large shard is written by multiple tasks.
    """
    unique_docs = docs.select(
        document_key(), F.struct("*").alias("document")
    ).dropDuplicates(["key"])
    sharded_docs = lookup(
        assignments.select("key", "shard", "slot"), unique_docs, ["key"]
    ).drop("key")
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _assign_groups_to_shards(
    group_sizes: DataFrame, placements: Sequence[Placement]
) -> DataFrame:
    """Range-join groups to placements by rank, using size and rank block as join keys to limit comparisons."""
    columns = {
        name: pa.array([row[i] for row in placements], pa.int64())
        for i, name in enumerate(Placement._fields)
    }
    plan = group_sizes.sparkSession.createDataFrame(pa.table(columns)).withColumn(
        "last", F.expr("first + count - 1")
    )

    def rank_to_block(rank_col: str) -> Column:
        return F.expr(f"{rank_col} div {_RANKS_PER_BLOCK}")

    ranked = number_rows(group_sizes, [F.desc("size"), "group"], "rank").withColumn(
        "rank", F.col("rank") - 1
    )
    return (
        ranked.withColumn("block", rank_to_block("rank"))
        .join(
            plan.withColumn(
                "block",
                F.explode(F.sequence(rank_to_block("first"), rank_to_block("last"))),
            ),
            ["size", "block"],
        )
        .filter(F.col("rank").between(F.col("first"), F.col("last")))
        .select("group", F.col("bin").cast("int").alias("shard"))
    )


def _with_slots(assignments: DataFrame) -> DataFrame:
    """Add a per-shard `slot`. A range-partitioned sort avoids sending a whole shard or group to a single task."""
    numbered = number_rows(assignments, ["shard", "group", "key"], "place")
    shard_offsets = numbered.groupBy("shard").agg(F.min("place").alias("start"))
    return lookup(numbered, store(shard_offsets, "starts"), ["shard"]).withColumn(
        "slot", F.col("place") - F.col("start")
    )
