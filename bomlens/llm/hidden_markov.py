"""A discrete hidden Markov model, vectorised over many sequences.

Sequences are sorted longest first and processed in lockstep, so each time step is a few matrix operations over
the active ones. Forward probabilities are scaled to sum to 1 at every step (Rabiner, 1989). The exact
likelihood is the product of the scaling factors, so it can be computed without underflow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Added to every expected count to avoid zero probabilities.
_PSEUDO_COUNT = 0.01
_INITIAL_SELF_TRANSITION_PROB = 0.8


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its start, transition and emission probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, num_states: int, seed: int
    ) -> HiddenMarkovModel:
        """Initialise a model with sticky transitions and randomly perturbed symbol frequencies to break symmetry."""
        emission = frequencies * np.random.default_rng(seed).lognormal(
            size=(num_states, len(frequencies))
        )
        transition = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(num_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / num_states
        )
        return cls(
            np.full(num_states, 1 / num_states),
            transition,
            _normalise_weights(emission),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, emission_prior: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the Baum-Welch M-step on summed `expected_counts`, adding the prior to each state's emission counts."""
        start, transition, emission = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + len(counts)], axis=1
        )
        return cls(
            _normalise_weights(start.ravel()),
            _normalise_weights(transition),
            _normalise_weights(emission + emission_prior),
        )

    def log10_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalised over all state paths."""
        order = np.argsort(-lengths, kind="stable")
        totals = np.zeros(len(lengths))
        for *_, scale in self._forward(symbols, starts[order], lengths[order]):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run the E-step. Return one row per state: its expected start, transition and emission counts, in order."""
        order = np.argsort(-lengths, kind="stable")
        num_states = len(self.start)
        steps = list(self._forward(symbols, starts[order], lengths[order]))
        transition_weights = np.zeros((num_states, num_states))
        weighted_beta = np.empty((num_states, 0))
        for _, emission_probs, state_probs, scale in reversed(steps):
            num_continuing = weighted_beta.shape[1]
            beta = self.transition @ weighted_beta
            transition_weights += state_probs[:, :num_continuing] @ weighted_beta.T
            state_probs[:, :num_continuing] *= beta
            weighted_beta = emission_probs / scale
            weighted_beta[:, :num_continuing] *= beta
        observations = np.concatenate([step[0] for step in steps])
        posterior = np.hstack([step[2] for step in steps])
        emission_counts = [
            np.bincount(observations, weights, self.emission.shape[1])
            for weights in posterior
        ]
        return np.column_stack(
            [
                steps[0][2].sum(axis=1),
                transition_weights * self.transition,
                emission_counts,
            ]
        )

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (observations, emission_probs, state_probs, scale) per step. Sequences must be sorted longest first."""
        predicted_probs = np.broadcast_to(
            self.start[:, None], (len(self.start), len(starts))
        )
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        for t, num_active in enumerate(active_counts.tolist()):
            observations = symbols[starts[:num_active] + t].astype(np.intp)
            emission_probs = self.emission.take(observations, axis=1)
            state_probs = predicted_probs[:, :num_active] * emission_probs
            scale = state_probs.sum(axis=0)
            state_probs /= scale
            yield observations, emission_probs, state_probs, scale
            predicted_probs = self.transition.T @ state_probs


def _normalise_weights(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
