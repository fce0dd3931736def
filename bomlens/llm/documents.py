"""Helpers shared by all corpus operators: word extraction, and the key that joins decisions back to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"
# Fields are nullable to match a stored key. Otherwise a join would cast one side and lose its partitioning.
_KEY_TYPE = "struct<unnamed:boolean,doc_id:bigint,content:bigint>"


def sanitised_text() -> Column:
    """Return the `text` column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def extract_words(text: Column) -> Column:
    """Return the whitespace-separated words of a text, in order."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return F.unhex(F.sha2(text, 256))


def document_key(*extra_columns: str) -> Column:
    """Build the join `key` that identifies rows by id, text and any extra columns, even with null or duplicate ids.

    Keys sort by id, nulls last. The key is null-safe: unlike a bare null, a struct with a null field matches in joins.
    """
    return (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text", *extra_columns))
        .cast(_KEY_TYPE)
        .alias("key")
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, *key_columns: str, how: str = "inner"
) -> DataFrame:
    """Join documents to `decisions`, which has one row per `document_key`.

    The document columns are nested in the `row` struct to avoid column name collisions.
    """
    return docs.select(document_key(*key_columns), F.struct("*").alias("row")).join(
        decisions, "key", how
    )


def deduplicate_by_key(joined: DataFrame) -> DataFrame:
    """Keep one row per `key` (id and text) from the output of `join_decisions`. Reuses the join's shuffle."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return joined.withColumn("copy", row_number).filter(F.col("copy") == 1).drop("copy")
