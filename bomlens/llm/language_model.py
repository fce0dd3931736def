"""Score documents with a hidden Markov language model trained on the corpus.

A text is tokenised into words, with A to Z lowercased, followed by an end token. A hidden state emits a
`Vocabulary` symbol, and the symbol emits a word with probability proportional to the word's count plus one.
Each suffix class reserves probability mass for an unknown word. Every training word therefore has its own
probability, while the tables trained by Baum-Welch and sent to tasks have a fixed size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bomlens.errors import InputError
from bomlens.llm.arrays import (
    chunks,
    flatten_to_bytes,
    counts_to_run_ids,
    concat_ranges,
)
from bomlens.llm.hidden_markov import HiddenMarkovModel
from bomlens.llm.storage import keeping_only_result, store
from bomlens.llm.vocabulary import SYMBOL_TYPE, Vocabulary, count_words, index_words
from bomlens.tasks import Batches, map_batches
from bomlens.workspace import releasing_working_tables

_TRAINING_BATCH_TOKENS = 1 << 18
_SCORING_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. Every iteration is a full pass over the training tokens.

    For training, longer texts are split into sequences of `training_window` tokens, which bounds the memory used
    by the backward pass. Scoring always treats a text as a single sequence.
    """

    states: int = 8
    iterations: int = 6
    common_words: int = 8192
    ending_classes: int = 2048
    training_window: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(
                self.states,
                self.ending_classes,
                self.training_window,
                self.iterations + 1,
                self.common_words + 1,
            )
            < 1
        ):
            raise InputError(f"a count is too small: {self}")
        if self.common_words + self.ending_classes > np.iinfo(SYMBOL_TYPE).max:
            raise InputError(
                f"common words and ending classes may be {np.iinfo(SYMBOL_TYPE).max} together"
            )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `symbol_weights` holds the sum of the add-one smoothed word counts for each symbol."""

    vocabulary: Vocabulary
    symbol_weights: np.ndarray
    train_tokens: int
    distinct_tokens: int
    chain: HiddenMarkovModel

    @keeping_only_result
    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents as held-out data, returning the same columns as `train_and_score`."""
        return _scores(self.vocabulary.sequences(index_words(docs, F.lit(True))), self)


@releasing_working_tables()
def train_and_score(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the documents where `held_out` isn't true, then score all documents. The texts are read once.

    Each output row has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens` and
    two log10 probabilities: `base_score` from an add-one smoothed unigram baseline, and `score` from the model.

    A null or empty text has only the end token. Duplicate rows and rows with a null id are each counted and scored.
    If there is no training data, every token is unknown and all symbols are equally likely.
    """
    word_index = index_words(docs, held_out)
    word_counts = keeping_only_result(count_words)(word_index)
    common_words = (
        word_counts.orderBy(F.desc("count"), "word")
        .limit(settings.common_words)
        .collect()
    )
    vocabulary = Vocabulary(
        word_counts, tuple(row.word for row in common_words), settings.ending_classes
    )
    sequences = store(vocabulary.sequences(word_index), "sequences", compact=True)

    tokens_per_symbol, words_per_symbol = vocabulary.symbol_totals()
    weights = (
        tokens_per_symbol
        + words_per_symbol
        + (np.arange(vocabulary.symbols) >= len(common_words))
    )
    hmm = _train_baum_welch(
        sequences.filter(~F.col("held_out")).select("symbols"),
        weights / weights.sum(),
        settings,
    )
    model = LanguageModel(
        vocabulary,
        weights,
        int(tokens_per_symbol.sum()),
        int(words_per_symbol.sum()),
        hmm,
    )
    return model, keeping_only_result(_scores)(sequences, model)


def _train_baum_welch(
    train_sequences: DataFrame, frequencies: np.ndarray, settings: ModelSettings
) -> HiddenMarkovModel:
    """Train the HMM. Each state's emission prior is the overall frequencies scaled by the number of symbols."""
    hmm = HiddenMarkovModel.initial(frequencies, settings.states, settings.seed)
    for _ in range(settings.iterations):
        counts = _compute_expected_counts(
            train_sequences, hmm, settings.training_window
        )
        hmm = HiddenMarkovModel.from_counts(counts, frequencies * len(frequencies))
    return hmm


def _compute_expected_counts(
    train_sequences: DataFrame, hmm: HiddenMarkovModel, window_size: int
) -> np.ndarray:
    """Sum expected counts per partition, then by cell across partitions, so the driver collects only one matrix."""
    num_states, num_symbols = hmm.emission.shape
    shape = num_states, 1 + num_states + num_symbols

    def compute_partition_counts(batches: Batches) -> Batches:
        totals = np.zeros(shape)
        batch_size = max(1, 2 * _TRAINING_BATCH_TOKENS // window_size)
        for chunk in chunks(
            batches, "symbols", _TRAINING_BATCH_TOKENS * SYMBOL_TYPE.itemsize
        ):
            symbols, *spans = _unpack_sequences(chunk["symbols"])
            starts, lengths = _split_into_windows(*spans, window_size)
            for i in range(0, len(starts), batch_size):
                totals += hmm.expected_counts(
                    symbols, starts[i : i + batch_size], lengths[i : i + batch_size]
                )
        yield pa.record_batch(
            {"cell": np.flatnonzero(totals), "expected": totals[totals != 0]}
        )

    cell_totals = (
        map_batches(
            train_sequences, compute_partition_counts, "cell long, expected double"
        )
        .groupBy("cell")
        .sum("expected")
        .toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return counts


def _scores(sequences: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each sequence. Emissions are divided by symbol weight; `log_counts` then applies each word's weight."""
    hmm = replace(model.chain, emission=model.chain.emission / model.symbol_weights)

    def score_partition(batches: Batches) -> Batches:
        for chunk in chunks(batches, "symbols", _SCORING_BATCH_BYTES):
            symbols, starts, lengths = _unpack_sequences(chunk["symbols"])
            scores = (
                hmm.log10_likelihoods(symbols, starts, lengths)
                + chunk["log_counts"].to_numpy()
            )
            passthrough = chunk.drop_columns("symbols")
            yield passthrough.append_column(
                "n_tokens", pa.array(lengths)
            ).append_column("score", pa.array(scores))

    schema = (
        sequences.drop("symbols").schema.add("n_tokens", "long").add("score", "double")
    )
    base_score = F.col("log_counts") - F.col("n_tokens") * math.log10(
        model.train_tokens + model.distinct_tokens + 1
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return map_batches(sequences, score_partition, schema).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        base_score.alias("base_score"),
        "score",
    )


def _unpack_sequences(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened symbols, and the start offset and length of each sequence."""
    data, offsets = flatten_to_bytes(packed)
    offsets = offsets // SYMBOL_TYPE.itemsize
    return data.view(SYMBOL_TYPE), offsets[:-1], np.diff(offsets)


def _split_into_windows(
    starts: np.ndarray, lengths: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    window_counts = -(-lengths // window_size)
    sequence_idx = counts_to_run_ids(window_counts)
    offsets = concat_ranges(0, window_counts) * window_size
    return starts[sequence_idx] + offsets, np.minimum(
        lengths[sequence_idx] - offsets, window_size
    )
