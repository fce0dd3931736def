"""Versioned tables that are updated with each delivery or new version of the critical list.

Each update writes a new table version. The previous one stays readable until the write completes.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.operators.classify import flag_critical
from bomlens.operators.increments import filter_to_resent_files
from bomlens.operators.itemsets import (
    ITEMSETS_SCHEMA,
    match_itemsets_to_baskets,
    mine_frequent_itemsets,
)
from bomlens.operators.joins import drop_matching
from bomlens.schemas import LOAD_ORDER, LONG, PAIR_KEYS, TEXT, schema_of
from bomlens.settings import HISTORY_RULE_THRESHOLDS
from bomlens.sources.journal import Journal
from bomlens.tasks import run_concurrently
from bomlens.workspace import materialize, releasing_working_tables

_TOTALS_SCHEMA = schema_of(
    component=TEXT,
    material=TEXT,
    total_count=LONG,
    file_occurrence=LONG,
    description=TEXT,
    change=TEXT,
)
_USAGE_SCHEMA = schema_of(source_file=TEXT, component=TEXT, material=TEXT)
_FLAGS_SCHEMA = schema_of(
    component=TEXT,
    material=TEXT,
    old_flag=TEXT,
    critical_flag=TEXT,
    file_occurrence=LONG,
)


class PairTotals:
    """Line count, file count and first description per pair, with the `change` type from the last merge."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = Journal(spark, f"{path}/totals", _TOTALS_SCHEMA)
        self._uses = Journal(spark, f"{path}/uses", _USAGE_SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest totals."""
        return self._versions.latest()

    @releasing_working_tables()
    def merge(self, delivery_name: str, lines: DataFrame) -> None:
        """Upsert a delivery's pairs into the totals. Idempotent per delivery name."""
        merged_deliveries = self._versions.names()
        if delivery_name in merged_deliveries:
            return
        # Which usage rows are new depends on earlier merges, so part names include the position in the merge order.
        *previous_parts, part_name = [
            f"{i}-{name}" for i, name in enumerate([*merged_deliveries, delivery_name])
        ]
        usage = lines.select(*_USAGE_SCHEMA.names).distinct()
        if previous_parts:
            usage = drop_matching(
                usage, filter_to_resent_files(self._uses.parts(*previous_parts), lines)
            )
        new_file_counts = (
            self._uses.append(part_name, usage)
            .groupBy(*PAIR_KEYS)
            .agg(F.count("*").alias("new_files"))
        )
        updates = lines.groupBy(*PAIR_KEYS).agg(
            F.count("*").alias("new_lines"),
            F.min_by("description", F.struct(*LOAD_ORDER)).alias("new_description"),
        )
        change_type = (
            F.when(F.col("new_lines").isNull(), "unchanged")
            .when(F.col("total_count").isNull(), "inserted")
            .otherwise("updated")
        )
        merged = self.read().join(
            updates.join(new_file_counts, list(PAIR_KEYS), "left"),
            list(PAIR_KEYS),
            "full",
        )
        totals = merged.select(
            *PAIR_KEYS,
            (F.zeroifnull("total_count") + F.zeroifnull("new_lines")).alias(
                "total_count"
            ),
            (F.zeroifnull("file_occurrence") + F.zeroifnull("new_files")).alias(
                "file_occurrence"
            ),
            F.coalesce("description", "new_description").alias("description"),
            change_type.alias("change"),
        )
        self._versions.append(delivery_name, totals)


class FlaggedPairs:
    """All pairs with their current `critical_flag` and the `old_flag` from before the last critical list update."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = Journal(spark, path, _FLAGS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the latest version of the table."""
        return self._versions.latest()

    def rebuild(self, lines: DataFrame, critical: DataFrame) -> None:
        """Rebuild the table from the pairs in `lines`, flagged against the critical list."""
        pairs = lines.groupBy(*PAIR_KEYS).agg(
            F.count_distinct("source_file").alias("file_occurrence")
        )
        self._store(
            flag_critical(pairs, critical).withColumn(
                "old_flag", F.col("critical_flag")
            )
        )

    def apply_edition(self, critical: DataFrame) -> None:
        """Recompute the flags against a replacement critical list. Nothing is written if no flag changes."""
        current = (
            self.read().drop("old_flag").withColumnRenamed("critical_flag", "old_flag")
        )
        reflagged = flag_critical(current, critical)
        if not _filter_changed_flags(reflagged).isEmpty():
            self._store(reflagged)

    def changes(self) -> DataFrame:
        """Return the pairs whose flag changed in the last critical list update."""
        return _filter_changed_flags(self.read()).withColumnRenamed(
            "critical_flag", "new_flag"
        )

    def _store(self, pairs: DataFrame) -> None:
        self._versions.append(f"version-{len(self._versions.names())}", pairs)


class StoredItemsets:
    """Frequent itemsets of the history, recomputed after each delivery."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_support: float = HISTORY_RULE_THRESHOLDS.min_support,
    ) -> None:
        self._versions = Journal(spark, path, ITEMSETS_SCHEMA)
        self.min_support = min_support

    def read(self) -> DataFrame:
        """Return the latest itemsets."""
        return self._versions.latest()

    def refresh(self, name: str, history: DataFrame, delivery: DataFrame) -> DataFrame:
        """Store the itemsets of the combined history and delivery, and return which entered, left or stayed.

        An empty store is first initialized with the itemsets of the history. For an itemset that is frequent in
        only one version, the exact count in the other is derived from the baskets affected by the delivery,
        since all other baskets are unchanged.
        """
        if name not in self._versions:
            inputs = {} if self._versions.names() else {"start": history}
            inputs[name] = history.unionByName(delivery)
            results = run_concurrently(
                history.sparkSession,
                *[partial(self._mine, lines) for lines in inputs.values()],
            )
            for version, itemsets in zip(inputs, results):
                self._versions.append(version, itemsets)
        return self._changes(name, history, delivery)

    def _mine(self, lines: DataFrame) -> DataFrame:
        return materialize(mine_frequent_itemsets(lines, self.min_support), "itemsets")

    def _changes(self, name: str, history: DataFrame, delivery: DataFrame) -> DataFrame:
        before = self._versions.latest(before=name).select(
            "items", F.col("basket_count").alias("count_before")
        )
        after = self._versions.parts(name).select(
            "items", F.col("basket_count").alias("count_after")
        )
        change_type = F.when(F.isnull("count_before"), "entered").when(
            F.isnull("count_after"), "left"
        )
        diff = before.join(after, "items", "full").withColumn(
            "change", change_type.otherwise("stayed")
        )
        diff = materialize(diff, "itemset-changes")

        deltas = _compute_basket_count_deltas(
            diff.filter(F.col("change") != "stayed").select("items"), history, delivery
        )
        count_delta = F.zeroifnull("gain")
        return diff.join(deltas, "items", "left").select(
            "items",
            F.coalesce("count_before", F.col("count_after") - count_delta).alias(
                "count_before"
            ),
            F.coalesce("count_after", F.col("count_before") + count_delta).alias(
                "count_after"
            ),
            "change",
        )


def _filter_changed_flags(pairs: DataFrame) -> DataFrame:
    return pairs.filter(F.col("old_flag") != F.col("critical_flag"))


def _compute_basket_count_deltas(
    itemsets: DataFrame, history: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Compute how much the delivery increases each itemset's basket count."""
    resent = filter_to_resent_files(history, delivery)
    signed_lines = resent.withColumn("sign", F.explode(F.lit([-1, 1]))).unionByName(
        delivery.withColumn("sign", F.lit(1))
    )
    matches = match_itemsets_to_baskets(signed_lines, itemsets, "source_file", "sign")
    return matches.groupBy("items").agg(F.sum("sign").alias("gain"))
