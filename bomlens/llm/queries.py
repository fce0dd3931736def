"""Predefined queries that run the corpus operators on a data directory. Each takes `(spark, data_dir)`.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`) and, for the quality rules,
`labels.parquet` (`doc_id`, `quality`). Large outputs, such as token IDs, are returned as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bomlens.llm import (
    bpe,
    exact_dedup,
    language_model,
    line_dedup,
    mixing,
    near_dedup,
    personal_data,
    quality,
    sharding,
    token_counts,
)
from bomlens.schemas import LONG, TEXT, require_columns, schema_of
from bomlens.sources.filesystem import require_exists
from bomlens.sources.tables import read_table

DOCUMENTS_SCHEMA = schema_of(doc_id=LONG, text=TEXT)
LABELS_SCHEMA = schema_of(doc_id=LONG, quality=LONG)
NUM_SHARDS = 24
# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = r"""
WITH spaced AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(text) AS text_sha256
FROM spaced
WINDOW copies AS (PARTITION BY text)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the documents table and validate the required ones."""
    path = f"{data_dir}/documents.parquet"
    require_exists(spark, path)
    docs = spark.read.parquet(path)
    require_columns(docs, DOCUMENTS_SCHEMA, path)
    return docs


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels from a data directory."""
    return read_table(spark, f"{data_dir}/labels.parquet", LABELS_SCHEMA)


def packed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of similar byte size, co-locating identical texts."""
    assignments = sharding.assign_shards(
        read_documents(spark, data_dir), shards=NUM_SHARDS
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token IDs and decoded bytes."""
    encoded = bpe.encode_and_decode(
        read_documents(spark, data_dir), bpe.Tokenizer.from_file()
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a similarity threshold of 80% on four-word shingles."""
    clusters = near_dedup.find_near_copies(
        read_documents(spark, data_dir), near_dedup.NearDedupSettings(shingle_words=4)
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling 1, 2, 3 and at most three epochs."""
    mix = mixing.mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, after whitespace normalisation."""
    return exact_dedup.find_exact_copies(read_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, and all its PII spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS]
    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report the number removed per document."""
    return line_dedup.report_repeated_lines(read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and its language's cutoffs."""
    verdicts = quality.evaluate_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    ).verdicts
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return verdicts.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length, with totals, quantiles and the tokens remaining at each context limit."""
    return token_counts.length_histogram(
        read_documents(spark, data_dir), bpe.Tokenizer.from_file()
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a hidden Markov model trained on 6/7 of the corpus."""
    is_holdout = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.train_and_score(read_documents(spark, data_dir), is_holdout)[
        1
    ]
