"""Byte-level BPE encoding and decoding, using a vocabulary from a rank file.

Texts are pre-tokenized with a regex, and each match is encoded independently. There are no special tokens.
Encoding and decoding run row by row without a shuffle, so duplicate rows and null ids are preserved.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from bomlens.errors import InputError
from bomlens.llm.arrays import binary_array, chunks, flatten_to_bytes, counts_to_offsets
from bomlens.llm.documents import sanitised_text
from bomlens.llm.merge_table import MergeTable
from bomlens.schemas import BYTES, LONG, schema_of
from bomlens.tasks import Batches, map_batches

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern for the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Ids are stored as little-endian uint32, the format that training code memory-maps.
ID_TYPE = np.dtype("<u4")
_PIECES_PER_BATCH = 100_000


class Tokenizer:
    """BPE tokenizer with a split pattern and vocabulary ranks as token ids. Its size is independent of the corpus."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if len(tokens_by_rank) < len(ranks) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise InputError(
                "a byte-level vocabulary needs all 256 single bytes, and no rank twice"
            )
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._merges = MergeTable(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise InputError("the split pattern must not have capturing groups")

    @classmethod
    def from_file(
        cls, path: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> Tokenizer:
        """Load a file with one base64 token and its rank per line. Defaults to RANK_FILE in $TOKENIZER_DIR.

        Only the driver needs the file.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "name a file of ranks, or set TOKENIZER_DIR to the folder of "
                + RANK_FILE
            )
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = (line.rpartition(b" ") for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Encode each text as packed token ids. Merges run once per distinct piece."""
        pieces, counts = self._split(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, offsets = flatten_to_bytes(
            self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return binary_array(ids, offsets[counts_to_offsets(counts)])

    def decode(self, packed_ids: pa.Array) -> pa.BinaryArray:
        """Decode each row of packed token ids to bytes."""
        data, offsets = flatten_to_bytes(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise InputError(f"token ids take {ID_TYPE.itemsize} bytes each")
        ids = data.view(ID_TYPE)
        if (
            ids.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids)).null_count
        ):
            raise InputError("a token id is not in the vocabulary")
        decoded, token_offsets = flatten_to_bytes(tokens)
        return binary_array(decoded, token_offsets[offsets // ID_TYPE.itemsize])

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, converting pieces to Arrow in batches because Python strings use 10x the memory."""
        arrays, pending, counts = [], [], []
        for text in texts.to_pylist():
            pieces = self._pattern.findall(text, concurrent=False)
            counts.append(len(pieces))
            pending += pieces
            if len(pending) >= _PIECES_PER_BATCH:
                arrays.append(pa.array(pending, pa.binary()))
                pending = []
        return pa.concat_arrays([*arrays, pa.array(pending, pa.binary())]), np.array(
            counts, np.int64
        )

    def _encode_pieces(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Encode each piece. A piece in the vocabulary maps directly to its id, even if merges would not produce it."""
        merged_ids, counts = self._merges.encode(*flatten_to_bytes(pieces))
        vocab_ids = pc.index_in(pieces, value_set=self._tokens)
        packed_vocab_ids = _pack_token_ids(
            vocab_ids.fill_null(0).to_numpy(), np.ones_like(counts)
        )
        return pc.if_else(
            vocab_ids.is_valid(), packed_vocab_ids, _pack_token_ids(merged_ids, counts)
        )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns, `n_tokens` and `token_ids` packed as ID_TYPE. Null and empty texts yield no ids."""
    encoded = _convert_column(docs, keep, sanitised_text(), tokenizer.encode, BYTES)
    n_tokens = (F.length("value") / ID_TYPE.itemsize).cast("long")
    return _flatten_results(encoded, n_tokens=n_tokens, token_ids=F.col("value"))


def decode_documents(
    encoded: DataFrame, tokenizer: Tokenizer, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the bytes `decoded` from `token_ids`.

    Null decodes to empty bytes. Unknown ids raise an error.
    """
    decoded = _convert_column(
        encoded, keep, F.coalesce("token_ids", F.lit(b"")), tokenizer.decode, BYTES
    )
    return _flatten_results(decoded, decoded=F.col("value"))


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the columns of `encode_documents` plus the `decoded` bytes, in one pass through the Python worker."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode(ids)], ["ids", "decoded"]
        )

    converted = _convert_column(
        docs, keep, sanitised_text(), round_trip, schema_of(ids=BYTES, decoded=BYTES)
    )
    n_tokens = (F.length("value.ids") / ID_TYPE.itemsize).cast("long")
    return _flatten_results(
        converted,
        n_tokens=n_tokens,
        token_ids=F.col("value.ids"),
        decoded=F.col("value.decoded"),
    )


def count_tokens(
    docs: DataFrame, tokenizer: Tokenizer, keep: Sequence[Column | str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and `n_tokens`. The token ids never leave the Python worker."""

    def count_ids(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(flatten_to_bytes(tokenizer.encode(texts))[1]) // ID_TYPE.itemsize
        )

    return _flatten_results(
        _convert_column(docs, keep, sanitised_text(), count_ids, LONG),
        n_tokens=F.col("value"),
    )


def _pack_token_ids(ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    return binary_array(
        ids.astype(ID_TYPE), counts_to_offsets(counts) * ID_TYPE.itemsize
    )


def _convert_column(
    df: DataFrame,
    keep: Sequence[Column | str],
    value: Column,
    convert_fn: Callable[[pa.Array], pa.Array],
    result_type: DataType,
) -> DataFrame:
    """Apply `convert_fn` to `value` in Arrow batches, passing the `keep` columns through in the `row` struct."""

    def convert_batches(batches: Batches) -> Batches:
        for chunk in chunks(batches, "value"):
            yield pa.record_batch(
                {"row": chunk["row"], "value": convert_fn(chunk["value"])}
            )

    packed = df.select(F.struct(*keep).alias("row"), value.alias("value"))
    return map_batches(
        packed,
        convert_batches,
        schema_of(row=packed.schema["row"].dataType, value=result_type),
    )


def _flatten_results(converted: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the `row` struct and add the result columns, overwriting any columns with the same name."""
    row = F.col("row")
    for name, column in result_columns.items():
        row = row.withField(name, column)
    return converted.select(row.alias("row")).select("row.*")
