"""Catalogs of all pairs and all lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.labels import is_incoming
from bomlens.operators.classify import get_first_uses_with_descriptions
from bomlens.operators.groups import group_limit, estimate_num_partitions
from bomlens.operators.metrics import FileCounts
from bomlens.operators.numbering import number_lines, number_rows
from bomlens.operators.text_lists import list_distinct
from bomlens.operators.uses import get_first_use_candidates, line_count
from bomlens.schemas import PAIR_KEYS
from bomlens.workspace import materialize

_SCORED_PAIR_COLUMNS = (*PAIR_KEYS, "file_occurrence", "support", "confidence")


def pair_catalog(
    lines: DataFrame, uses: DataFrame, labelled_pairs: DataFrame, counts: FileCounts
) -> DataFrame:
    """Add a sorted file list and the first description to each pair from `label_pairs`, highlighting new pairs.

    File lists come from `pair_uses`; `lines` only supplies descriptions. List sizes are read from the materialized
    `counts` used to build the labels, which avoids an extra scan of the uses or the labels.
    """
    is_large = F.col("files") > group_limit(lines.sparkSession)
    hot_keys = materialize(
        counts.per(*PAIR_KEYS).filter(is_large).select(*PAIR_KEYS), "large-groups"
    )
    num_lines = sum(row.line_count for row in counts.per().collect())
    file_lists = list_distinct(
        uses.select(*PAIR_KEYS, "source_file"),
        hot_keys,
        ["source_file"],
        ", ",
        most_rows=num_lines,
    )
    first_uses = get_first_uses_with_descriptions(
        get_first_use_candidates(uses).drop("source_file", "source_type"), lines
    )
    details = first_uses.join(labelled_pairs, list(PAIR_KEYS))
    return file_lists.join(details, list(PAIR_KEYS)).select(
        *_SCORED_PAIR_COLUMNS,
        F.col("listing").alias("source_files"),
        "description",
        "critical_flag",
        "status",
        F.col("is_new").alias("highlight"),
    )


def new_pairs_report(catalog: DataFrame) -> DataFrame:
    """Filter the output of `pair_catalog` to pairs that are not in the history."""
    return catalog.filter("highlight").drop("highlight")


def build_priority_report(metrics: DataFrame) -> DataFrame:
    """Rank all pairs by support plus confidence in descending order, breaking ties by the pair keys."""
    scores = metrics.select(*_SCORED_PAIR_COLUMNS, "support_confidence_sum")
    ranked = number_rows(
        scores, [F.desc("support_confidence_sum"), *PAIR_KEYS], "priority_rank"
    )
    return ranked.select("priority_rank", *scores.columns)


def build_line_ledger(lines: DataFrame) -> DataFrame:
    """Number all lines sequentially: historical lines in load order, then the highlighted incoming lines."""
    numbered = number_lines(
        lines.withColumn("highlight", is_incoming()), first_by="highlight"
    )
    return numbered.select(
        "line_no", *PAIR_KEYS, "description", "source_file", "source_type", "highlight"
    )


def where_used(lines: DataFrame) -> DataFrame:
    """Return one row per pair and file, sorted by component so lookups on the written table can skip row groups.

    Aggregation barely reduces the row count, so lines are first range-partitioned into partitions of bounded size.
    Each partition is then aggregated and sorted without another shuffle.
    """
    partitioned = lines.repartitionByRange(
        estimate_num_partitions(lines.sparkSession, lines.count()),
        *PAIR_KEYS,
        "source_file",
    )
    uses = partitioned.groupBy(*PAIR_KEYS, "source_file").agg(
        line_count(lines),
        F.min("batch_seq").alias("first_batch"),
        F.max("batch_seq").alias("last_batch"),
        F.max(is_incoming()).alias("in_delivery"),
    )
    return uses.sortWithinPartitions(*PAIR_KEYS, "source_file")
