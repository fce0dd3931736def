"""The pair usage aggregate shared by reports, catalogs and mining, and its description lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bomlens.functions.labels import is_incoming
from bomlens.operators.groups import repartition_with_salt
from bomlens.operators.joins import lookup
from bomlens.schemas import LOAD_ORDER, PAIR_KEYS
from bomlens.workspace import materialize

_FINGERPRINT_COLUMNS = ("description_hash", "description_check")
DESCRIPTION_KEY_COLUMNS = ("short_description", *_FINGERPRINT_COLUMNS)
# Text compresses and fingerprints don't, so descriptions of up to this many bytes are stored inline.
_MAX_INLINE_BYTES = 32


def pair_uses(lines: DataFrame, may_lead: Column | bool = True) -> DataFrame:
    """Materialize one row (a "use") per pair, workbook and source type, with its first line and `line_count`.

    A use has the columns of a line and can be passed in its place, but long descriptions are replaced by
    fingerprints to avoid sorting or shuffling them for every line. Only a `leading` use can be its pair's first
    occurrence in a source type, so other uses have their description keys and position within the batch nulled.

    The lines are shuffled once. The same pass sets flags such as `pair_files` and `component_history_files`:
    each is true on one use per key and file name, so summing it over all uses gives a distinct file count.

    `may_lead` is a predicate on `source_type` selecting the sources whose first lines are needed. Other lines are
    still counted, but are shuffled without description or position, so they are merged per file name and batch.
    """
    workbook_keys = ["source_type", *LOAD_ORDER[:-1], "source_file"]
    fingerprinted = lines.withColumns(_description_key_columns()).select(
        *workbook_keys, *PAIR_KEYS, "row_seq", *DESCRIPTION_KEY_COLUMNS
    )
    detail_cols = (*LOAD_ORDER[1:], *DESCRIPTION_KEY_COLUMNS)
    fingerprinted = fingerprinted.withColumns(
        {name: F.when(F.lit(may_lead), F.col(name)) for name in detail_cols}
    )
    uses = _deduplicate_per_workbook(
        repartition_with_salt(fingerprinted, ["component"], ["source_file"])
    )
    load_order_window = Window.partitionBy("piece", *PAIR_KEYS, "source_type").orderBy(
        *LOAD_ORDER
    )
    is_leading = F.lit(may_lead) & (F.row_number().over(load_order_window) == 1)
    flagged = uses.withColumns(_first_in_file_flags()).withColumn("leading", is_leading)
    masked_details = {
        name: F.when(F.col("leading"), F.col(name)) for name in detail_cols
    }
    return materialize(
        flagged.withColumns(masked_details).drop("piece"), "uses", compact=True
    )


def get_first_use_candidates(uses: DataFrame) -> DataFrame:
    """Return the few `pair_uses` rows that may be a pair's first in a source type, projected to line columns."""
    return uses.filter("leading").select(
        *PAIR_KEYS, "source_file", "source_type", *LOAD_ORDER, *DESCRIPTION_KEY_COLUMNS
    )


def line_count(df: DataFrame) -> Column:
    """Build a `line_count` aggregate that works on both raw lines and pre-aggregated uses."""
    return (F.sum("line_count") if "line_count" in df.columns else F.count("*")).alias(
        "line_count"
    )


def with_descriptions(uses: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `description` to a small subset of uses. Only long descriptions are looked up in `lines`."""
    is_short = F.col("description_hash").isNull()
    long_descriptions = (
        lines.select("description")
        .filter(_is_long_description())
        .distinct()
        .withColumns(_description_key_columns())
    )
    resolved_uses = lookup(
        uses.filter(~is_short).drop("short_description"),
        long_descriptions.drop("short_description"),
        _FINGERPRINT_COLUMNS,
    )
    inline_uses = uses.filter(is_short).withColumnRenamed(
        "short_description", "description"
    )
    return inline_uses.unionByName(resolved_uses).drop(*_FINGERPRINT_COLUMNS)


def _deduplicate_per_workbook(salted_lines: DataFrame) -> DataFrame:
    """Deduplicate and count lines, sharing the sort order of the file flags to avoid a per-task hash table."""
    keys = [
        "piece",
        "component",
        "source_file",
        "material",
        "source_type",
        *LOAD_ORDER[:-1],
    ]
    dedup_window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("row_seq"))
    group_size = F.count("*").over(
        dedup_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    numbered = salted_lines.withColumns(
        {"line_count": group_size, "repeat_no": F.row_number().over(dedup_window)}
    )
    return numbered.filter(F.col("repeat_no") == 1).drop("repeat_no")


def _first_in_file_flags() -> dict[str, Column]:
    """Flag the first use of each pair and component in a file. Both share one window per component and file name."""
    file_window = Window.partitionBy("piece", "component", "source_file").orderBy(
        "material"
    )
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    flags = {}
    subsets = {
        "files": F.lit(True),
        "history_files": ~is_incoming(),
        "incoming_files": is_incoming(),
    }
    for name, in_subset in subsets.items():
        previous_material = F.last(
            F.when(in_subset, F.col("material")), ignorenulls=True
        ).over(preceding_window)
        flags[f"pair_{name}"] = in_subset & ~previous_material.eqNullSafe(
            F.col("material")
        )
        flags[f"component_{name}"] = in_subset & previous_material.isNull()
    return flags


def _is_long_description() -> Column:
    return F.octet_length("description") > _MAX_INLINE_BYTES


def _description_key_columns() -> dict[str, Column]:
    fingerprint = (
        F.when(_is_long_description(), hash_fn("description"))
        for hash_fn in (F.xxhash64, F.hash)
    )
    return dict(
        zip(
            DESCRIPTION_KEY_COLUMNS,
            (F.when(~_is_long_description(), F.col("description")), *fingerprint),
        )
    )
