"""Count the words of a corpus and join the counts back to its documents without exploding to a row per token.

Each task splits its documents into chunks and dictionary-encodes each chunk. Only the dictionary entries are
aggregated and joined. The lookup results are then cogrouped with their chunk and resolved by dictionary index.
This supports a vocabulary of any size, and even the most frequent word is shuffled only once per chunk.
"""

from __future__ import annotations

from collections.abc import Sized
from dataclasses import dataclass
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bomlens.llm.arrays import (
    binary_array,
    chunks,
    flatten_to_bytes,
    counts_to_offsets,
    split_words,
)
from bomlens.llm.documents import sanitised_text
from bomlens.llm.storage import store
from bomlens.tasks import Batches, map_batches, map_cogroups

# End-of-text token. Words are never empty, so it can't collide with one.
END_TOKEN = ""
SYMBOL_TYPE = np.dtype("<u2")
_NUMBER_TYPE = np.dtype("<i4")
_SLICES_PER_CHUNK = 16
_SUFFIX_CHARS = 3
# Each row is either a document or a dictionary entry of a chunk; the other row type's columns are null.
_INDEX_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "doc_id": pa.int64(),
        "held_out": pa.bool_(),
        "tokens": pa.binary(),
        "number": pa.int32(),
        "word": pa.string(),
        "uses": pa.int64(),
    }
)
_SEQUENCES_SCHEMA = (
    "doc_id long, held_out boolean, n_known long, log_counts double, symbols binary"
)


def index_words(docs: DataFrame, held_out: Column) -> DataFrame:
    """Store the documents as token ids, with each chunk's dictionary. Word counts (`uses`) exclude held-out documents."""
    rows = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)),
        sanitised_text(),
    )
    indexed = map_batches(
        rows.toDF("doc_id", "held_out", "text"),
        _index_chunks,
        from_arrow_schema(_INDEX_SCHEMA),
    )
    return store(indexed, "index", compact=True)


def count_words(index: DataFrame) -> DataFrame:
    """Return each `word` in the training documents with its `count`."""
    return index.where("uses > 0").groupBy("word").agg(F.sum("uses").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """The `counts` of all training words, and the mapping from words to the symbols of a fixed-size model.

    Each of the `common` words has its own symbol. All others, including out-of-vocabulary words, are hashed
    by suffix into `ending_classes` shared buckets.
    """

    counts: DataFrame
    common: tuple[str, ...]
    ending_classes: int

    @property
    def symbols(self) -> int:
        return len(self.common) + self.ending_classes

    def symbol_totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of training tokens and distinct words for each symbol."""
        token_counts, word_counts = np.zeros((2, self.symbols), np.int64)
        by_symbol = (
            self._with_symbols(self.counts)
            .groupBy("symbol")
            .agg(F.sum("count"), F.count("*"))
        )
        for symbol, *totals in by_symbol.collect():
            token_counts[symbol], word_counts[symbol] = totals
        return token_counts, word_counts

    def sequences(self, index: DataFrame) -> DataFrame:
        """Return packed `symbols`, `n_known` in-vocabulary tokens and `log_counts` (sum of log10(count + 1)) per document."""
        chunk_words = index.where(F.col("number").isNotNull()).select(
            "chunk", "number", "word"
        )
        with_counts = chunk_words.join(
            self.counts.hint("shuffle_hash"), "word", "left"
        ).fillna(0, ["count"])
        token_lookup = store(
            self._with_symbols(with_counts).drop("word"), "answers", compact=True
        )
        documents = index.where(F.col("tokens").isNotNull()).select(
            "chunk", "doc_id", "held_out", "tokens"
        )
        return map_cogroups(
            documents,
            token_lookup,
            ["chunk"],
            _map_tokens_to_symbols,
            _SEQUENCES_SCHEMA,
        )

    def _with_symbols(self, words: DataFrame) -> DataFrame:
        """Add each word's `symbol`. The size of the broadcast table is bounded by the range of SYMBOL_TYPE."""
        common_symbols = pa.table(
            {
                "word": pa.array(self.common, pa.string()),
                "own": np.arange(len(self.common)),
            }
        )
        suffix_symbol = len(self.common) + F.pmod(
            F.xxhash64(F.right("word", F.lit(_SUFFIX_CHARS))), self.ending_classes
        )
        joined = words.join(
            F.broadcast(words.sparkSession.createDataFrame(common_symbols)),
            "word",
            "left",
        )
        return joined.withColumn(
            "symbol", F.coalesce("own", suffix_symbol).cast("int")
        ).drop("own")


def _index_chunks(batches: Batches) -> Batches:
    """Dictionary-encode each chunk in small slices, buffering only the encoded words until the chunk is complete."""
    slices = chunks(batches)
    for chunk_index in count():
        parts = [
            _dictionary_encode_words(batch)
            for batch in islice(slices, _SLICES_PER_CHUNK)
        ]
        if not parts:
            return
        chunk_id = TaskContext.get().partitionId() << 32 | chunk_index
        encoded = pa.chunked_array([words for words, *_ in parts]).unify_dictionaries()
        dictionary = pa.concat_arrays(
            [encoded.chunk(0).dictionary, pa.array([END_TOKEN])]
        )
        frequencies = np.zeros(len(dictionary), np.int64)
        for words, (_, counts, doc_ids, held_out) in zip(encoded.chunks, parts):
            tokens = np.insert(
                words.indices.to_numpy(), np.cumsum(counts), len(dictionary) - 1
            ).astype(_NUMBER_TYPE)
            np.add.at(frequencies, tokens[~np.repeat(held_out, counts + 1)], 1)
            packed = binary_array(
                tokens, counts_to_offsets(counts + 1) * _NUMBER_TYPE.itemsize
            )
            yield _build_index_batch(
                chunk_id, doc_id=doc_ids, held_out=held_out, tokens=packed
            )
        yield _build_index_batch(
            chunk_id,
            number=np.arange(len(dictionary)),
            word=dictionary,
            uses=frequencies,
        )


def _dictionary_encode_words(
    batch: pa.RecordBatch,
) -> tuple[pa.DictionaryArray, np.ndarray, list, list]:
    """Dictionary-encode a batch's words. Ids and flags are copied, since views would keep its texts in memory."""
    words, counts = split_words(pc.ascii_lower(batch["text"]))
    return (
        words.cast(pa.string()).dictionary_encode(),
        counts,
        batch["doc_id"].to_pylist(),
        batch["held_out"].to_pylist(),
    )


def _build_index_batch(chunk_id: int, **columns: Sized) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    nulls = {field.name: pa.nulls(num_rows, field.type) for field in _INDEX_SCHEMA}
    return pa.record_batch(
        nulls | columns | {"chunk": np.full(num_rows, chunk_id)}, _INDEX_SCHEMA
    )


def _map_tokens_to_symbols(documents: pa.Table, answers: pa.Table) -> pa.Table:
    data, offsets = flatten_to_bytes(documents["tokens"].combine_chunks())
    tokens = data.view(_NUMBER_TYPE)
    offsets = offsets // _NUMBER_TYPE.itemsize
    answers = answers.sort_by("number")
    counts = answers["count"].to_numpy()
    symbols = answers["symbol"].to_numpy().astype(SYMBOL_TYPE)
    columns = {
        "doc_id": documents["doc_id"],
        "held_out": documents["held_out"],
        "n_known": np.add.reduceat((counts > 0)[tokens], offsets[:-1], dtype=np.int64),
        "log_counts": np.add.reduceat(np.log10(counts + 1)[tokens], offsets[:-1]),
        "symbols": binary_array(symbols[tokens], offsets * SYMBOL_TYPE.itemsize),
    }
    return pa.table(columns)
