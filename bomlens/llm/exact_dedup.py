"""Incremental exact deduplication of a corpus, one batch at a time.

Texts are compared after collapsing each run of whitespace to a single space. Each batch is written as an
immutable snapshot containing its distinct texts and binary fuse filters over their digests.

A new batch is first deduplicated internally. Its digests are then probed against the filters of earlier
snapshots, and only the positives are compared byte by byte with the stored texts that share their digest, so
filter false positives and digest collisions never affect the result. Filters grow with the corpus, so they are
sharded by digest and joined rather than broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.llm.documents import WHITESPACE_CHARS, sha256, sanitised_text
from bomlens.llm.fuse_filter import FuseFilter
from bomlens.llm.storage import keeping_only_result, store, store_at
from bomlens.operators.joins import lookup
from bomlens.schemas import LONG, create_empty_df, schema_of
from bomlens.sources.filesystem import exists
from bomlens.tasks import map_cogroups, map_groups
from bomlens.workspace import releasing_working_tables, new_scoped_temp_path

# Approximate number of digests per filter, and the number that one task probes at a time.
KEYS_PER_FILTER = 1_000_000
_MAX_BROADCAST_POSITIVES = 500_000
# Matches runs of whitespace, except single spaces, which are already normalised.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<! ))"


@dataclass(frozen=True)
class Snapshot:
    """An immutable, deduplicated batch stored in its own directory."""

    spark: SparkSession
    path: str

    def texts(self) -> DataFrame:
        """Return each distinct normalised `text` with its `digest`, `text_id` and smallest doc id (`first_id`)."""
        return self._read("texts")

    def filters(self) -> DataFrame:
        """Return one `filter` per `shard` of the digests that were new in this batch, and the number of `shards`."""
        return self._read("filters")

    def decisions(self) -> DataFrame:
        """Return each row's `doc_id`, `digest`, `keep_id` (the retained document) and `seen_before` flag."""
        return self._read("decisions")

    def _read(self, table_name: str) -> DataFrame:
        if not exists(self.spark, f"{self.path}/decisions/_SUCCESS"):
            raise InputError(f"{self.path} is not a finished snapshot")
        return self.spark.read.parquet(f"{self.path}/{table_name}")


@releasing_working_tables()
def add_snapshot(docs: DataFrame, earlier: Sequence[Snapshot], path: str) -> Snapshot:
    """Deduplicate a batch against itself and the `earlier` snapshots (oldest first), and write it to a new path.

    Each text is retained in the first batch that contains it, under its smallest id in that batch. Null and empty
    texts are equal. Rows with a null id are retained only if no row in the batch has the same text and a non-null id.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise InputError(f"{path} exists, and a snapshot is never replaced")
    rows = docs.select(
        "doc_id",
        F.regexp_replace(sanitised_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    rows = rows.withColumn("digest", sha256(F.col("text")))
    distinct_texts = rows.groupBy("digest", "text").agg(
        F.min("doc_id").alias("first_id")
    )
    texts = store_at(
        distinct_texts.withColumn("text_id", F.monotonically_increasing_id()),
        f"{path}/texts",
    )
    known_texts = _find_known_texts(texts, earlier)
    store_at(
        _build_filters(texts.join(known_texts, "text_id", "left_anti"), texts.count()),
        f"{path}/filters",
    )

    seen_before = F.col("age").isNotNull()
    keep_id = F.when(seen_before, F.col("known_id")).otherwise(F.col("first_id"))
    joined = _with_text_ids(rows, texts).join(known_texts, "text_id", "left")
    decisions = joined.select(
        "doc_id", "digest", keep_id.alias("keep_id"), seen_before.alias("seen_before")
    )
    store_at(decisions, f"{path}/decisions")
    return Snapshot(spark, path)


@keeping_only_result
def find_exact_copies(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return `doc_id`, `keep_id` (the smallest id with the same text), `group_size`, `kept` and `text_sha256` per row.

    The input is processed as `batches` snapshots in ascending id order, which limits how many texts are grouped at
    once. The batch count doesn't affect the result. Duplicate rows are all counted and share their id's decision.
    """
    if batches < 1:
        raise InputError(f"there must be at least one batch, not {batches}")
    rows = docs.select("doc_id", "text")
    bounds = rows.approxQuantile(
        "doc_id", [i / batches for i in range(1, batches)], 0.001
    )
    batch_id = sum(
        (
            F.coalesce(F.col("doc_id") > int(bound), F.lit(True)).cast("int")
            for bound in bounds
        ),
        F.lit(0),
    )
    snapshots: list[Snapshot] = []
    for i in range(len(bounds) + 1):
        snapshots.append(
            add_snapshot(
                rows.filter(batch_id == i),
                snapshots,
                new_scoped_temp_path(docs.sparkSession, "batch"),
            )
        )

    decisions = reduce(
        DataFrame.unionByName, (snapshot.decisions() for snapshot in snapshots)
    )
    members = decisions.withColumn("group", F.struct("digest", "keep_id"))
    group_sizes = members.groupBy("group").agg(F.count("*").alias("group_size"))
    return lookup(members, group_sizes, ["group"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _filter_key() -> Column:
    return F.xxhash64("digest")


def _extract_filter_keys(table: pa.Table) -> np.ndarray:
    return table["filter_key"].to_numpy().view(np.uint64)


def _build_filters(new_texts: DataFrame, max_keys: int) -> DataFrame:
    """Build one filter per shard, using enough shards to keep each filter small and all cores busy."""
    num_shards = max(
        new_texts.sparkSession.sparkContext.defaultParallelism,
        max_keys // KEYS_PER_FILTER + 1,
    )
    keys = new_texts.select(
        _filter_key().alias("filter_key"),
        F.pmod(_filter_key(), F.lit(num_shards)).alias("shard"),
    )

    def build_shard_filter(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "filter": [FuseFilter.build(_extract_filter_keys(shard)).to_bytes()],
            }
        )

    return map_groups(
        keys, ["shard"], build_shard_filter, "shard long, filter binary"
    ).withColumn("shards", F.lit(num_shards))


def _screen(texts: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the `digest` of each text that passes. Large shards are salted, with the filter replicated per salt."""
    num_shards = filters.agg(F.max("shards")).first()[0] or 1
    num_salts = texts.count() // (num_shards * KEYS_PER_FILTER) + 1
    probe_keys = texts.select(
        "digest",
        _filter_key().alias("filter_key"),
        F.pmod(_filter_key(), F.lit(num_shards)).alias("shard"),
        F.pmod(F.hash("digest"), F.lit(num_salts)).alias("portion"),
    )
    replicated_filters = filters.select(
        "filter",
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias("portion"),
    )

    def probe_filters(keys: pa.Table, shard_filters: pa.Table) -> pa.Table:
        is_positive = np.zeros(len(keys), bool)
        for shard_filter in shard_filters["filter"].to_pylist():
            is_positive |= FuseFilter.from_bytes(shard_filter).may_contain(
                _extract_filter_keys(keys)
            )
        return keys.select(["digest"]).filter(is_positive)

    return map_cogroups(
        probe_keys,
        replicated_filters,
        ["shard", "portion"],
        probe_filters,
        "digest binary",
    )


def _find_known_texts(texts: DataFrame, earlier: Sequence[Snapshot]) -> DataFrame:
    """Return each `text_id` whose text is in an earlier snapshot, with the `age` and `known_id` of the oldest match."""
    matches = create_empty_df(
        texts.sparkSession, schema_of(text_id=LONG, known_id=LONG, age=LONG)
    )
    for age, snapshot in enumerate(reversed(earlier)):
        positives = store(_screen(texts, snapshot.filters()), "positives")
        if not (num_positives := positives.count()):
            continue
        # Broadcasting the positives filters the texts during the scan. Above the threshold, the texts are shuffled.
        positives = positives.hint(
            "broadcast" if num_positives <= _MAX_BROADCAST_POSITIVES else "shuffle_hash"
        )
        stored_texts = snapshot.texts().select(
            "digest", F.col("text").alias("stored"), F.col("first_id").alias("known_id")
        )
        candidates = texts.join(positives, "digest", "left_semi").join(
            stored_texts.join(positives, "digest", "left_semi"), "digest"
        )
        # An equality predicate would become a join key and shuffle the texts a second time.
        is_same_text = F.col("text").between(F.col("stored"), F.col("stored"))
        matches = matches.union(
            store(
                candidates.filter(is_same_text).select(
                    "text_id", "known_id", F.lit(age).alias("age")
                ),
                "same",
            )
        )
    oldest_match_aggs = F.max_by("known_id", "age").alias("known_id"), F.max(
        "age"
    ).alias("age")
    return matches.groupBy("text_id").agg(*oldest_match_aggs)


def _with_text_ids(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join rows to their distinct text. The text itself is shuffled only when there is a digest collision."""
    collisions = store(texts.groupBy("digest").count().filter("count > 1"), "clashes")

    def prepare_join_key(df: DataFrame) -> DataFrame:
        text_key = F.when(F.col("count").isNotNull(), F.col("text")).otherwise("")
        return (
            df.join(collisions, "digest", "left")
            .withColumn("text", text_key)
            .drop("count")
        )

    return lookup(prepare_join_key(rows), prepare_join_key(texts), ["digest", "text"])
