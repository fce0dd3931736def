"""An index from file names to journal parts, so that each micro-batch reads only the parts it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.operators.joins import keep_matching
from bomlens.schemas import TEXT, schema_of
from bomlens.sources.journal import Journal
from bomlens.workspace import materialize

_ENTRIES_SCHEMA = schema_of(source_file=TEXT, part=TEXT)


class NameIndex:
    """An index on a journal's `source_file` column, with one row per file and part rather than per line."""

    def __init__(self, journal: Journal) -> None:
        self._journal = journal
        self._entries = Journal(
            journal.spark, f"{journal.path}/_names", _ENTRIES_SCHEMA
        )

    def names_in(self, part: str) -> DataFrame:
        """Return the distinct `source_file` values in a committed part, indexing it first if needed."""
        names_df = (
            self._journal.parts(part)
            .select("source_file", F.lit(part).alias("part"))
            .distinct()
        )
        return self._entries.append(part, names_df).select("source_file")

    def rows_named(self, names_df: DataFrame, before: str) -> DataFrame:
        """Return rows in parts older than `before` that match `names_df`, which must be distinct and materialized.

        Names found in the index are materialized first so that, if there are few, Spark filters without a shuffle.
        """
        prior_parts = self._journal.names(before)
        if not prior_parts:
            return self._journal.parts()
        for part in set(prior_parts).difference(self._entries.names()):
            self.names_in(part)
        index_df = keep_matching(self._entries.parts(*prior_parts), names_df)
        known_df = materialize(
            index_df.groupBy("source_file").agg(F.collect_set("part").alias("parts")),
            "known-names",
        )
        part_rows = (
            known_df.select(F.explode("parts").alias("part")).distinct().collect()
        )
        return keep_matching(
            self._journal.parts(*(row.part for row in part_rows)),
            known_df.select("source_file"),
        )
