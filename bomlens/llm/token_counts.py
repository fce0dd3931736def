"""Exact token statistics from one pass over the corpus.

Documents are aggregated into a histogram of token lengths. The histogram is small, since n distinct lengths
require about n^2 / 2 tokens. All other statistics are derived from its suffix sums without rereading the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.llm.bpe import Tokenizer, count_tokens
from bomlens.llm.storage import keeping_only_result, store
from bomlens.operators.numbering import with_running_totals


@keeping_only_result
def length_histogram(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per distinct length `n_tokens`. Null and empty texts have length 0; duplicates are counted.

    n_docs
        Number of documents of exactly this length.
    docs_at_least, tokens_at_least
        Suffix sums: the number of documents of at least this length, and their total tokens.
    quantile
        Fraction of documents of at most this length.
    truncated_tokens
        Tokens remaining in the corpus if every document is truncated to this length.
    total_docs, total_tokens
        Corpus totals, the same in every row.
    """
    counts = store(
        count_tokens(docs, tokenizer)
        .groupBy("n_tokens")
        .agg(F.count("*").alias("n_docs")),
        "lengths",
    )
    n_docs = F.col("n_docs")
    tokens = F.col("n_docs") * F.col("n_tokens")
    total_docs, total_tokens = (
        F.lit(total).cast("long")
        for total in counts.agg(F.sum(n_docs), F.sum(tokens)).first()
    )
    cumulative = with_running_totals(
        counts, [F.desc("n_tokens")], docs_above=n_docs, tokens_above=tokens
    )
    docs_above = F.col("docs_above")
    tokens_above = F.col("tokens_above")
    return cumulative.select(
        "n_tokens",
        "n_docs",
        (docs_above + n_docs).alias("docs_at_least"),
        (tokens_above + tokens).alias("tokens_at_least"),
        ((total_docs - docs_above) / total_docs).alias("quantile"),
        (total_tokens - tokens_above + docs_above * F.col("n_tokens")).alias(
            "truncated_tokens"
        ),
        total_docs.alias("total_docs"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (`share`), return the smallest `n_tokens` covering at least that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise InputError(f"shares must lie between 0 and 1, not {list(probabilities)}")
    exploded = _explode_values(
        histogram, [Decimal(str(p)) for p in probabilities], "share", "decimal(16,15)"
    )
    docs_at_most = F.col("total_docs") - F.col("docs_at_least") + F.col("n_docs")
    candidates = exploded.filter(docs_at_most >= F.col("share") * F.col("total_docs"))
    return candidates.groupBy(F.col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return `docs_cut`, `tokens_kept` and `tokens_lost` when documents are truncated to each `context_limit`."""
    if any(limit < 0 for limit in limits):
        raise InputError(f"context limits must not be negative: {list(limits)}")
    limit = F.col("context_limit")

    def total_above_limit(suffix_sum_col: str) -> Column:
        return F.max(
            F.when(F.col("n_tokens") > limit, F.col(suffix_sum_col)).otherwise(0)
        )

    truncated_docs = total_above_limit("docs_at_least")
    tokens_lost = total_above_limit("tokens_at_least") - truncated_docs * limit
    return (
        _explode_values(histogram, limits, "context_limit", "long")
        .groupBy(limit)
        .agg(
            truncated_docs.alias("docs_cut"),
            (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
            tokens_lost.alias("tokens_lost"),
        )
    )


def _explode_values(
    histogram: DataFrame, values: Sequence, output_col: str, data_type: str
) -> DataFrame:
    return histogram.withColumn(
        output_col, F.explode(F.lit(list(values)).cast(f"array<{data_type}>"))
    )
