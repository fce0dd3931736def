"""Idempotent preparation of a delivery for comparison with the stored history."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.functions.aggregates import set_fingerprint
from bomlens.functions.labels import is_incoming
from bomlens.operators.clean import split_sides, union_lines
from bomlens.operators.joins import drop_matching, keep_matching
from bomlens.schemas import PAIR_KEYS, TEXT, schema_of
from bomlens.sources.history import History
from bomlens.sources.journal import Journal
from bomlens.workspace import materialize

_ARCHIVE_KEY = ("batch_seq", "archive_id")
_CONTENT_COLUMNS = ("file_seq", "row_seq", "source_file", *PAIR_KEYS, "description")
_CONSUMED_SCHEMA = schema_of(upload_id=TEXT, content_id=TEXT)


class DeliveryBatch(NamedTuple):
    """A delivery's lines and their union with the prior history. `name` is None if the input has no delivery lines."""

    name: str | None
    lines: DataFrame
    with_history: DataFrame

    def absorb_into(self, history: History, policy: str) -> None:
        """Idempotently merge the lines into the history, which also marks their uploads as consumed."""
        if self.name:
            history.absorb(self.name, self.lines, policy)


def prepare_delivery(
    lines: DataFrame, history: History, uploads: DataFrame | None = None
) -> DeliveryBatch:
    """Split cleaned lines into historical and incoming, initializing an empty history from the historical lines.

    Later runs only need to supply a delivery. Uploads are deduplicated by ID and content fingerprint.
    The ID is the batch and archive ID, or the `upload_id` that `uploads` maps them to, as in the output of
    `read_archive_files`. Uploads consumed by an earlier delivery are skipped, so the inbox never has to be
    cleared, while a resent archive counts as a new upload. A delivery that was already merged is compared
    against the history as of before that merge, so a rerun produces the same reports.
    """
    historical, incoming = split_sides(lines)
    archives = materialize(_identify_archives(lines, uploads), "archives")
    agg_exprs = set_fingerprint("archive_id", "content_id").alias(
        "content"
    ), set_fingerprint(*_CONSUMED_SCHEMA.names).alias("uploads")
    fingerprints = {
        row.is_incoming: row
        for row in archives.groupBy("is_incoming").agg(*agg_exprs).collect()
    }
    if False in fingerprints:
        _initialise_history(history, f"start-{fingerprints[False].content}", historical)
    if True not in fingerprints:
        return DeliveryBatch(None, incoming, union_lines(history.read(), incoming))

    name = f"delivery-{fingerprints[True].uploads}"
    incoming = _register_and_filter_new_archives(
        incoming, archives.filter("is_incoming"), history, name
    )
    return DeliveryBatch(
        name, incoming, union_lines(history.read(before=name), incoming)
    )


def _identify_archives(lines: DataFrame, uploads: DataFrame | None) -> DataFrame:
    by_archive = lines.groupBy(is_incoming().alias("is_incoming"), *_ARCHIVE_KEY)
    archives = by_archive.agg(set_fingerprint(*_CONTENT_COLUMNS).alias("content_id"))
    if uploads is None:
        return archives.withColumn("upload_id", F.concat_ws(":", *_ARCHIVE_KEY))
    return archives.join(
        uploads.select(*_ARCHIVE_KEY, "upload_id"), list(_ARCHIVE_KEY), "left"
    )


def _initialise_history(history: History, part_name: str, lines: DataFrame) -> None:
    if history.names() and part_name not in history:
        raise InputError(
            f"{history.path} was started from other history lines; "
            "give only the delivery, or store this history elsewhere"
        )
    history.append(part_name, lines)


def _register_and_filter_new_archives(
    lines: DataFrame, archives: DataFrame, history: History, name: str
) -> DataFrame:
    """Record the delivery's archives and return the lines of those not consumed by an earlier delivery.

    A journal entry only takes effect once the history has a part with the same name, so merging
    the delivery also marks its archives as consumed.
    """
    consumed_journal = Journal(
        history.spark, f"{history.path}/_consumed", _CONSUMED_SCHEMA
    )
    consumed_journal.append(name, archives)
    merged_deliveries = set(history.names(before=name)) & set(consumed_journal.names())
    if not merged_deliveries:
        return lines
    new_archives = drop_matching(
        archives, consumed_journal.parts(*merged_deliveries).distinct()
    )
    return keep_matching(
        lines, materialize(new_archives.select(*_ARCHIVE_KEY), "fresh-archives")
    )
