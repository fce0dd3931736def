"""Data quality audits: skipped workbooks, lines dropped or merged by cleaning, and file name collisions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.functions.aggregates import set_fingerprint, max_by_weight, total
from bomlens.functions.items import decode_item, encode_item
from bomlens.functions.keys import extract_component_code
from bomlens.functions.labels import is_incoming
from bomlens.functions.members import (
    BOM_HEADERS,
    DESCRIPTION_HEADER,
    base_name,
    has_bom_headers,
    has_header,
    is_workbook_path,
)
from bomlens.operators.clean import (
    DROP_REASONS,
    clean_columns,
    drop_reason,
    is_complete,
)
from bomlens.operators.joins import flag_matching, keep_matching, lookup
from bomlens.schemas import PAIR_KEYS
from bomlens.workspace import materialize


def screen_members(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Classify each archive member as ignored, unreadable, missing_columns, no_lines or accepted."""
    line_counts = lines.groupBy("file_seq").agg(F.count("*").alias("clean_lines"))
    verdict = (
        F.when(~is_workbook_path(F.col("member_path")), "ignored")
        .when(F.col("headers").isNull(), "unreadable")
        .when(~has_bom_headers(), "missing_columns")
        .when(F.col("clean_lines").isNull(), "no_lines")
        .otherwise("accepted")
    )
    return members.join(line_counts, "file_seq", "left").select(
        "file_seq",
        "batch_seq",
        base_name(F.col("member_path")).alias("source_file"),
        verdict.alias("verdict"),
        has_header(DESCRIPTION_HEADER).alias("has_description"),
        F.coalesce("clean_lines", F.lit(0)).alias("clean_lines"),
    )


def header_census(members: DataFrame) -> DataFrame:
    """Count total and skipped workbooks per header, and match misspelled headers to the expected ones."""
    header = F.col("header")
    normalized = F.upper(F.replace(header, F.lit(" ")))
    near_matches = [
        F.when(
            (header != known) & (normalized == known.replace(" ", "").upper()), known
        )
        for known in BOM_HEADERS
    ]
    return (
        members.filter(is_workbook_path(F.col("member_path")))
        .withColumn("is_skipped", ~has_bom_headers())
        .select(
            "is_skipped",
            F.explode(F.array_distinct(F.array_compact("headers"))).alias("header"),
        )
        .groupBy("header")
        .agg(
            F.count("*").alias("workbooks"),
            F.count_if("is_skipped").alias("skipped_workbooks"),
        )
        .withColumn("resembles", F.coalesce(*near_matches))
    )


def find_dropped_lines(raw_lines: DataFrame) -> DataFrame:
    """Return the raw lines that cleaning drops, with their original values and a `reason` column."""
    return raw_lines.filter(~is_complete()).withColumn("reason", drop_reason())


def dropped_lines_audit(raw_lines: DataFrame) -> DataFrame:
    """Per batch and file, count dropped lines by reason and kept lines that have blank or duplicate keys."""
    cleaned_columns = clean_columns()
    keys = [F.when(is_complete(), cleaned_columns[key]).alias(key) for key in PAIR_KEYS]
    line_counts = raw_lines.groupBy(
        "batch_seq", "source_file", drop_reason().alias("reason"), *keys
    ).count()
    count = F.col("count")
    is_kept = F.col("reason").isNull()
    has_blank_key = (F.col("component") == "") | (F.col("material") == "")
    return line_counts.groupBy("batch_seq", "source_file").agg(
        total(count).alias("raw_lines"),
        *[
            total(F.when(F.col("reason") == reason, count)).alias(reason)
            for reason in DROP_REASONS
        ],
        total(F.when(is_kept, count)).alias("kept_lines"),
        total(F.when(has_blank_key, count)).alias("blank_key_lines"),
        total(F.when(is_kept, count - 1)).alias("repeated_lines"),
    )


def component_spellings(raw_lines: DataFrame) -> DataFrame:
    """Summarize the raw spellings that normalize to each component, and the component it was split from, if any.

    Code extraction doesn't match a lower-case "km10g01", so it becomes a separate component from "KM10".
    Rows are pre-aggregated by spelling, so each spelling is cleaned only once.
    """
    components = materialize(
        raw_lines.filter(is_complete())
        .groupBy("component_raw")
        .count()
        .groupBy(clean_columns()["component"].alias("component"))
        .agg(
            F.sum("count").alias("line_count"),
            F.count("*").alias("spellings"),
            max_by_weight("component_raw", "count").alias("top_spelling"),
        ),
        "spellings",
    )
    with_codes = components.withColumn(
        "code", extract_component_code(F.col("component"))
    )
    flagged = flag_matching(
        with_codes, components.select(F.col("component").alias("code")), "code_is_used"
    )
    split_from = F.when(
        F.col("code_is_used") & (F.col("code") != F.col("component")), F.col("code")
    )
    return flagged.select(*components.columns, split_from.alias("split_from"))


def file_name_collisions(lines: DataFrame) -> DataFrame:
    """Find file names shared by multiple workbooks and count the distinct sets of pairs for each name."""
    workbook_keys = ["source_file", "archive_id", "file_seq"]
    duplicate_names = materialize(
        lines.select(*workbook_keys, "batch_seq", is_incoming().alias("is_incoming"))
        .groupBy(*workbook_keys, "batch_seq")
        .agg(
            F.min("is_incoming").alias("only_incoming"),
            F.max("is_incoming").alias("any_incoming"),
        )
        .groupBy("source_file")
        .agg(
            F.count_distinct("archive_id", "file_seq").alias("workbooks"),
            F.count_distinct("batch_seq").alias("batches"),
            (F.max("any_incoming") & ~F.min("only_incoming")).alias("on_both_sides"),
        )
        .filter(F.col("workbooks") > 1),
        "shared-names",
    )
    version_counts = (
        keep_matching(
            lines.select(*workbook_keys, *PAIR_KEYS),
            duplicate_names.select("source_file"),
        )
        .distinct()
        .groupBy(*workbook_keys)
        .agg(set_fingerprint(*PAIR_KEYS).alias("version"))
        .groupBy("source_file")
        .agg(F.count_distinct("version").alias("versions"))
    )
    collisions = duplicate_names.join(version_counts, "source_file")
    return collisions.select(
        "source_file", "workbooks", "batches", "versions", "on_both_sides"
    )


def resent_file_changes(lines: DataFrame) -> DataFrame:
    """Return the pairs added to or removed from files resent in the delivery, flagging material substitutions."""
    side_flags = F.max(~is_incoming()).alias("in_old"), F.max(is_incoming()).alias(
        "in_new"
    )
    in_both = F.col("in_old") & F.col("in_new")
    resent = materialize(
        lines.groupBy("source_file")
        .agg(*side_flags)
        .filter(in_both)
        .select("source_file"),
        "resent",
    )
    pairs = materialize(
        keep_matching(lines, resent)
        .groupBy("source_file", *PAIR_KEYS)
        .agg(*side_flags),
        "resent-pairs",
    )
    components = pairs.groupBy("source_file", "component").agg(
        (F.max("in_old") & F.max("in_new")).alias("is_substitution")
    )
    change_type = F.when(F.col("in_new"), "added").otherwise("removed")
    changed_pairs = lookup(
        pairs.filter(~in_both), components, ["source_file", "component"]
    )
    return changed_pairs.select(
        "source_file", *PAIR_KEYS, change_type.alias("change"), "is_substitution"
    )


def decode_item_tokens(statuses: DataFrame) -> DataFrame:
    """Encode each pair and its status as a token, decode it, and flag whether the round trip is lossless."""
    fields = [*PAIR_KEYS, "status"]
    decoded = decode_item(F.col("token"), with_status=True)
    is_lossless = reduce(
        and_, [F.col(f"decoded_{field}").eqNullSafe(F.col(field)) for field in fields]
    )
    return (
        statuses.select(*fields, encode_item(*fields).alias("token"))
        .withColumns({f"decoded_{field}": decoded[field] for field in fields})
        .withColumn("is_lossless", is_lossless)
    )
