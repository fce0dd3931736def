"""Mix sources to target weights, using blocks with a fixed number of words.

Output blocks are allocated to sources by the Sainte-Lague highest-quotient method, with sources as parties and
blocks as seats. Consecutive blocks form a shard, so each shard has a weighted integer block quota per source.

Each source's documents are shuffled by the seed and concatenated into a stream, repeated up to the repeat
limit. The source's k-th seat is filled with the k-th block of that stream. As a result, no document repeats
until every document in its source has been used, and at most one document per source is truncated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.llm.apportionment import capped_share, allocate_sainte_lague
from bomlens.llm.documents import (
    document_key,
    deduplicate_by_key,
    sanitised_text,
    join_decisions,
    extract_words,
)
from bomlens.llm.storage import keeping_only_result, store
from bomlens.operators.numbering import number_rows, with_running_totals

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix with `budget_share` of the corpus's words and at most `max_repeats` copies per document."""

    budget_share: float = 1.0
    max_repeats: int = 3
    block_words: int = 128
    shard_blocks: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget_share < 0
            or min(self.max_repeats, self.block_words, self.shard_blocks) < 1
        ):
            raise InputError(
                f"the budget must not be negative, and the counts must be at least 1: {self}"
            )


@dataclass(frozen=True)
class MixResult:
    """The document selection and block allocation returned by `mix_sources`.

    documents
        One row per input row: `doc_id`, `key`, `source`, `size` in words, `start` offset in the source's stream,
        the source's `source_size` and `target`, and the number of words selected (`taken`), including repeats.
    blocks
        One row per output block: its position (`seat`), `shard`, `source` and `block` index in the source's stream.
    """

    documents: DataFrame
    blocks: DataFrame
    settings: MixSettings

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` per `shard` and `source`."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def pieces(self) -> DataFrame:
        """Return the word range [`word_from`, `word_to`) a loader reads from each `doc_id`, per `shard` and `seat`."""
        block_words = self.settings.block_words
        size = F.col("size")
        selected_words = F.col("taken")
        copies = self.documents.filter(selected_words > 0).withColumn(
            "copy", F.explode(_index_sequence(F.ceil(selected_words / size)))
        )
        start = F.col("start") + F.col("copy") * F.col("source_size")
        end = start + F.least(size, selected_words - F.col("copy") * size)
        block_index = F.explode(
            F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))
        )
        segments = copies.withColumn("block", block_index).withColumn(
            "party", _source_key()
        )
        return segments.join(
            self.blocks.select(_source_key(), "block", "shard", "seat"),
            ["party", "block"],
        ).select(
            "shard",
            "seat",
            "doc_id",
            (F.greatest(start, F.col("block") * block_words) - start).alias(
                "word_from"
            ),
            (F.least(end, (F.col("block") + 1) * block_words) - start).alias("word_to"),
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return one full document per selected copy. A truncated copy is included if at least half is selected."""
        n_copies = F.round(F.try_divide(F.sum("taken"), F.max("size"))).cast("long")
        copy_counts = (
            self.documents.groupBy("key")
            .agg(n_copies.alias("copies"))
            .filter("copies > 0")
        )
        selected_docs = deduplicate_by_key(join_decisions(docs, copy_counts, "source"))
        return selected_docs.select(
            "row", F.explode(_index_sequence(F.col("copies")))
        ).select("row.*")


def mix_sources(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> MixResult:
    """Allocate the word budget across `source` values by weight, and select the words for each allocation.

    `weights` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the
    sources in code point order. Null counts as a source and sorts last. Each allocation is capped at `max_repeats`
    times the source size, and the excess is redistributed. A given seed gives the same mix for any partitioning.

    Null and empty texts have size 0 and are never selected. Duplicate rows and rows with a null id are treated
    like any other row. Ties between quotients go to the source that sorts first.
    """
    sizes = store(
        docs.select(document_key("source"), _source_key(), _word_count()), "sizes"
    )
    sources = _with_targets(_assign_source_weights(sizes, weights), settings)
    seats = _seats(sources, settings)
    blocks = seats.selectExpr(
        "seat",
        f"seat div {settings.shard_blocks} AS shard",
        "party.source",
        "turn AS block",
    )
    return MixResult(_words_taken(sizes, sources, seats, settings), blocks, settings)


def _source_key() -> Column:
    return F.struct(F.isnull("source").alias("unnamed"), "source").alias("party")


def _word_count() -> Column:
    return F.size(extract_words(sanitised_text())).cast("long").alias("size")


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _assign_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise InputError("there must be a weight, and none may be negative")
    sources = sizes.groupBy("party").agg(F.sum("size").alias("source_size"))
    if isinstance(weights, Mapping):
        source_weights = sizes.sparkSession.createDataFrame(
            zip(weights, values), "source string, weight double"
        )
        return sources.join(
            source_weights.select(_source_key(), "weight"), "party", "left"
        ).fillna(0, ["weight"])
    round_robin_weight = F.lit(values)[((F.col("rank") - 1) % len(values)).cast("int")]
    return number_rows(sources, ["party"], "rank").select(
        "party", "source_size", round_robin_weight.alias("weight")
    )


def _with_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    sources_with_limits = store(
        sources.withColumn("limit", F.col("source_size") * settings.max_repeats),
        "sources",
    )
    budget = (
        sources_with_limits.agg(F.sum("source_size")).first()[0] or 0
    ) * settings.budget_share
    return sources_with_limits.withColumn(
        "target", capped_share(sources_with_limits, budget)
    )


@keeping_only_result
def _seats(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate blocks using target block counts as votes. A source at its limit also counts its final partial block."""
    max_seats = F.ceil(F.col("limit") / settings.block_words)
    votes = F.when(
        F.col("target") < F.col("limit"), F.col("target") / settings.block_words
    ).otherwise(max_seats)
    source_votes = sources.select(
        "party", votes.alias("votes"), max_seats.alias("max_seats")
    )
    return allocate_sainte_lague(
        source_votes, round(source_votes.agg(F.sum("votes")).first()[0] or 0)
    )


@keeping_only_result
def _words_taken(
    sizes: DataFrame, sources: DataFrame, seats: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each document's stream offset and selected word count.

    One range-partitioned sort orders all streams, so a large source's running total is spread across many tasks.
    """
    sort_keys = ["party", F.xxhash64("key", F.lit(settings.seed)), "key"]
    streams = with_running_totals(sizes, sort_keys, offset=F.col("size"))
    allocations = seats.groupBy("party").agg(
        (F.count("*") * settings.block_words).alias("won")
    )
    per_source = with_running_totals(
        sources.join(allocations, "party", "left"),
        ["party"],
        source_offset=F.col("source_size"),
    )

    start = F.col("offset") - F.col("source_offset")
    size = F.col("size")
    source_size = F.col("source_size")
    allocated_words = F.least(F.coalesce("won", F.lit(0)), "limit")
    remainder = F.try_mod(allocated_words, source_size)
    full_passes = F.try_divide(allocated_words - remainder, source_size).cast("long")
    selected_words = F.coalesce(
        full_passes * size + F.greatest(F.least(remainder - start, size), F.lit(0)),
        F.lit(0),
    )
    return streams.join(per_source, "party").select(
        "key.doc_id",
        "key",
        "party.source",
        "size",
        start.alias("start"),
        "source_size",
        "target",
        selected_words.alias("taken"),
    )
