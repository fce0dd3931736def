"""Corpus-wide deduplication of exact and near-duplicate lines, such as menus and notices.

Text is split on line feeds, and lines that are identical after normalisation are deduplicated first. The
remaining lines are linked if their edit similarity meets the threshold. Short lines are compared exhaustively;
longer lines are compared only if they share a substring or a SimHash fingerprint block. In each connected
component, only the occurrence with the lowest document id and line number is kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from bomlens.errors import InputError
from bomlens.llm.arrays import CACHED_BYTES, chunks, counts_to_run_ids, concat_ranges
from bomlens.llm.components import connected_components
from bomlens.llm.documents import (
    document_key,
    deduplicate_by_key,
    sanitised_text,
    join_decisions,
)
from bomlens.llm.edit_bounds import line_lengths
from bomlens.llm.expressions import let
from bomlens.llm.keyed_lines import link_keyed_lines
from bomlens.llm.linking import with_representatives
from bomlens.llm.short_lines import link_short_lines
from bomlens.llm.simhash import CONTENT_PATTERN, normalise
from bomlens.llm.storage import keeping_only_result, store
from bomlens.schemas import BYTES, LONG, schema_of
from bomlens.tasks import Batches, map_batches


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for matching normalised lines as near duplicates.

    `similarity` is the minimum edit similarity: 1 - edit distance / length of the longer line. Lines of up to
    `exhaustive_length` characters are compared exhaustively, in time quadratic in the number of such lines.
    Other pairs are compared only if they share a substring or one of their fingerprint `blocks`.
    """

    similarity: float = 0.8
    blocks: int = 8
    exhaustive_length: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or self.blocks < 1:
            raise InputError(
                f"the similarity must lie between 0 and 1, and there must be a block: {self}"
            )

    @property
    def ratio(self) -> Fraction:
        """The similarity threshold as a ratio of integers."""
        return Fraction(self.similarity).limit_denominator()


def report_repeated_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed` and the remaining `text` for each row of `drop_repeated_lines`."""
    return _deduplicate_lines(docs, settings).select("key.doc_id", "sifted.*")


def drop_repeated_lines(
    docs: DataFrame,
    settings: LineDedupSettings = LineDedupSettings(),
    keep_empty: bool = True,
) -> DataFrame:
    """Remove duplicate lines from the documents, preserving the order and original text of the remaining lines.

    Lines containing only whitespace and ASCII punctuation are always kept. Null text stays null, and text with
    all its lines removed becomes empty. If `keep_empty` is false, documents with no remaining content are dropped.
    Null ids sort last when choosing which occurrence to keep. Rows with the same id and text are returned once.
    """
    deduplicated = _deduplicate_lines(docs, settings).filter(
        F.lit(keep_empty) | (F.array_size("line_numbers") > 0)
    )
    return deduplicated.select(
        F.col("row").withField("text", F.col("sifted.text")).alias("row")
    ).select("row.*")


def _deduplicate_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return each document's `key`, `row`, retained `line_numbers` and a `sifted` struct of counts and output text."""

    def filter_lines(lines: Column) -> Column:
        def build_result(retained_indices: Column) -> Column:
            text = F.array_join(
                F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
            )
            n_lines, n_retained = (
                F.zeroifnull(F.array_size(array)).cast("long")
                for array in (lines, retained_indices)
            )
            return F.struct(
                n_lines.alias("n_lines"),
                (n_lines - n_retained).alias("n_removed"),
                text.alias("text"),
            )

        blank_indices = F.array_compact(
            F.transform(
                lines,
                lambda line, line_no: F.when(~line.rlike(CONTENT_PATTERN), line_no),
            )
        )
        return let(
            F.sort_array(
                F.concat(blank_indices, F.coalesce("line_numbers", F.array()))
            ),
            build_result,
        )

    annotated_docs = deduplicate_by_key(
        join_decisions(docs, _first_occurrences(docs, settings), how="left")
    )
    return annotated_docs.withColumn(
        "sifted", let(F.split("row.text", "\n"), filter_lines)
    )


@keeping_only_result
def _first_occurrences(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """For each document `key`, return the `line_numbers` that are the first occurrence in their duplicate group."""
    keyed_docs = docs.select(document_key(), sanitised_text().alias("text"))
    first_occurrence = F.min(F.struct("key", "line_no")).alias("first")
    shared_columns = (F.first(name).alias(name) for name in ("size", "length", "text"))
    distinct_lines = (
        _extract_normalised_lines(keyed_docs)
        .groupBy("digest")
        .agg(first_occurrence, *shared_columns)
        .drop("digest")
    )
    lines = store(
        distinct_lines.withColumn("node", F.monotonically_increasing_id()),
        "lines",
        compact=True,
    )
    short_line_edges = link_short_lines(
        lines, settings.exhaustive_length, settings.ratio
    )
    edges = store(
        short_line_edges.union(
            link_keyed_lines(lines, settings.blocks, settings.ratio)
        ),
        "links",
    )
    linked_lines = with_representatives(
        connected_components(edges), lines.select("node", "first")
    )
    duplicates = linked_lines.filter(F.col("first") != F.col("leader")).selectExpr(
        "first.key", "first.line_no AS follower"
    )
    # A document's lines are spread across partitions, so map-side aggregation would not reduce the shuffle.
    # A leading numeric grouping column lets Spark sort the rows without comparing structs.
    by_document = (
        lines.select("first.*")
        .unionByName(duplicates, True)
        .repartition("key")
        .groupBy("key.content", "key")
    )
    retained_line_numbers = F.array_except(
        F.collect_list("line_no"), F.collect_list("follower")
    )
    return by_document.agg(retained_line_numbers.alias("line_numbers")).drop("content")


def _extract_normalised_lines(keyed_docs: DataFrame) -> DataFrame:
    """Return one row per content line, with its normalised `text` and a 128-bit digest for exact deduplication."""

    def split_lines(batches: Batches) -> Batches:
        for chunk in chunks(batches, max_bytes=CACHED_BYTES):
            lines_per_doc = pc.split_pattern(chunk["text"], "\n")
            counts = pc.list_value_length(lines_per_doc).to_numpy()
            lines = normalise(lines_per_doc.flatten())
            line_values = lines.to_numpy(zero_copy_only=False)
            columns = {
                "key": chunk["key"].take(counts_to_run_ids(counts)),
                "line_no": concat_ranges(0, counts).astype(np.int32),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, line_values), pa.binary()
                ),
                "size": pc.binary_length(lines).cast(pa.int64()),
                "length": line_lengths(lines),
                "text": lines,
            }
            yield pa.record_batch(columns).filter(
                pc.binary_length(lines).to_numpy() > 0
            )

    key_type = keyed_docs.schema["key"].dataType
    schema = schema_of(
        key=key_type,
        line_no=IntegerType(),
        digest=BYTES,
        size=LONG,
        length=LONG,
        text=BYTES,
    )
    return map_batches(keyed_docs, split_lines, schema)
