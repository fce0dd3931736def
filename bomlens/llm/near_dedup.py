"""Near-duplicate document detection using the Jaccard similarity of word shingles.

Each document is represented by its set of shingles, with ASCII letters lowercased. A text shorter than the
shingle size forms a single shingle. Banded sketches generate candidates, which are verified on the full sets.
Exact duplicates are collapsed first, so a text with a million copies is searched once. Documents that share a
bucket only because of a common passage are pruned by their unique shingle counts, without pairwise comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bomlens.errors import InputError
from bomlens.llm.arrays import chunks, distinct_per_row, counts_to_run_ids
from bomlens.llm.documents import (
    document_key,
    deduplicate_by_key,
    sha256,
    sanitised_text,
    join_decisions,
)
from bomlens.llm.linking import link_groups
from bomlens.llm.shingles import hash_shingles, compute_overlap_sizes
from bomlens.llm.similarity_sketch import band_keys, bands_needed, sketch_sets
from bomlens.llm.storage import keeping_only_result, store
from bomlens.schemas import BYTES, LONG, schema_of
from bomlens.tasks import Batches, map_batches

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class NearDedupSettings:
    """Settings for matching documents by minimum Jaccard `similarity` over shingles of `shingle_words` words.

    The number of LSH bands, each with `band_rows` rows, is chosen so that the false negative rate for pairs
    exactly at the threshold is at most `miss_rate`. The rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    band_rows: int = 5
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.similarity <= 1 and 0 < self.miss_rate < 1
        ):
            raise InputError(
                f"counts must be at least 1, and shares between 0 and 1: {self}"
            )
        if self.bands * self.band_rows >= 1 << 15:
            raise InputError(
                f"{self.bands} bands are too many; lower band_rows for so low a similarity"
            )

    @property
    def bands(self) -> int:
        return bands_needed(self.similarity, self.band_rows, self.miss_rate)

    def links(self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Return whether the Jaccard similarity meets the threshold. Integer arithmetic keeps the boundary exact."""
        threshold = Fraction(self.similarity).limit_denominator()
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )


@keeping_only_result
def find_near_copies(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `n_shingles`, `component_id` (its component's minimum id) and `kept` flag.

    Null texts and texts without words have no shingles and never match. Rows with a null id sort last in their
    component. Duplicate rows get the same result. Rows with the same id but different text are separate documents.
    """
    keyed_docs = docs.select(document_key(), sanitised_text().alias("text"))
    sketches = store(
        _compute_sketches(
            keyed_docs.withColumn("digest", sha256(F.col("text"))), settings
        ),
        "sketches",
    )
    shared_columns = [
        F.first(name).alias(name) for name in ("size", "n_shingles", "buckets")
    ]
    distinct_texts = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("first"), *shared_columns)
    )
    items = store(
        distinct_texts.withColumn("node", F.monotonically_increasing_id()), "texts"
    )

    def fetch_texts(candidates: DataFrame) -> DataFrame:
        """Fetch candidate texts with a shuffle hash join. Candidates grow with the corpus, so never broadcast them."""
        keys = candidates.withColumnRenamed("first", "key").hint("shuffle_hash")
        return deduplicate_by_key(keyed_docs.join(keys, "key")).select("node", "text")

    groups = link_groups(
        items,
        fetch_texts,
        partial(_JaccardVerifier, settings),
        partial(_find_singletons, settings, items),
    )
    linked_items = items.join(groups.drop("first"), "node", "left")
    representatives = linked_items.select(
        "digest", F.coalesce("leader", "first").alias("leader")
    )
    representative = F.coalesce("leader", "key")
    result_columns = representative["doc_id"].alias("component_id"), (
        representative == F.col("key")
    ).alias("kept")
    return sketches.join(representatives, "digest", "left").select(
        "key.doc_id", "key", "n_shingles", *result_columns
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return exactly one unmodified row from each group found by `find_near_copies`."""
    retained_keys = find_near_copies(docs, settings).filter("kept").select("key")
    return deduplicate_by_key(
        join_decisions(docs, retained_keys, how="left_semi")
    ).select("row.*")


def _compute_sketches(keyed_docs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            hashes, counts = hash_shingles(chunk["text"], settings.shingle_words)
            sketches = sketch_sets(
                hashes, counts, settings.bands * settings.band_rows, settings.seed
            )
            columns = {
                "key": chunk["key"],
                "digest": chunk["digest"],
                "size": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "n_shingles": counts,
                "buckets": distinct_per_row(band_keys(sketches, settings.bands)),
            }
            yield pa.record_batch(columns)

    key_type = keyed_docs.schema["key"].dataType
    schema = schema_of(
        key=key_type, digest=BYTES, size=LONG, n_shingles=LONG, buckets=ArrayType(LONG)
    )
    return map_batches(keyed_docs, sketch_batches, schema)


def _find_singletons(
    settings: NearDedupSettings, items: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each `node` that has too many unique shingles to match any other row of `texts`.

    The best possible match has exactly the node's non-unique shingles. Counts are pre-aggregated per chunk, so a
    passage common to all texts creates no hot key. Hash collisions between texts can only cause extra comparisons.
    """

    def count_shingles(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            hashes, counts = hash_shingles(chunk["text"], settings.shingle_words)
            shingles, first_indices, doc_counts = np.unique(
                hashes.view(np.int64), return_index=True, return_counts=True
            )
            nodes = chunk["node"].take(counts_to_run_ids(counts)[first_indices])
            yield pa.record_batch(
                {"shingle": shingles, "node": nodes, "holders": doc_counts}
            )

    partial_counts = map_batches(
        texts, count_shingles, "shingle long, node long, holders long"
    ).repartition("shingle")
    doc_frequencies = partial_counts.groupBy("shingle").agg(
        F.min("node").alias("node"), F.sum("holders").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_own"))
    )
    can_link = settings.links(F.col("n_shingles") - F.col("n_own"), F.col("n_shingles"))
    return (
        unique_counts.join(items.select("node", "n_shingles"), "node")
        .filter(~can_link)
        .select("node")
    )


class _JaccardVerifier:
    """Verifies pairs by the exact Jaccard similarity of their shingle sets."""

    def __init__(self, settings: NearDedupSettings, texts: pa.Array) -> None:
        self._texts = texts
        self._width = settings.shingle_words
        self._links = settings.links

    def candidates(self, probes: np.ndarray, members: np.ndarray) -> np.ndarray:
        indices = np.concatenate((probes, members))
        start = indices.min()
        intersection_size, union_size = compute_overlap_sizes(
            self._texts[start : indices.max() + 1],
            self._width,
            probes - start,
            members - start,
        )
        return self._links(intersection_size, union_size)

    def confirm(self, probe: int, member: int) -> bool:
        return True
