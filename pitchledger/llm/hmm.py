"""A hidden Markov model over symbol sequences, trained with Baum-Welch (Rabiner, 1989).

In each iteration, every task runs the forward-backward algorithm on its partition and Spark sums
the expected counts. Only the totals, which are the size of the model, are collected to the driver.
Within a task, each time step is vectorized across many sequences using matrix multiplication.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.arrays import Batches, chunk_slices, unpack
from pitchledger.llm.word_counts import SYMBOL_DTYPE

_TOKENS_PER_BATCH = 2**20


@dataclass(frozen=True)
class HmmTrainingConfig:
    """Hyperparameters for HMM training.

    Every iteration uses all tokens, but long texts are split into consecutive segments of
    `segment_tokens` to bound task memory. Emissions are interpolated with the unigram distribution
    using weight `smoothing`, so that no text has zero probability.
    """

    states: int = 8
    rounds: int = 5
    segment_tokens: int = 1024
    smoothing: float = 0.01
    seed: int = 42


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters: P(initial state), P(next state | state) and P(symbol | state).

    Each array has one row per state.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def fit(
        cls, sequences: DataFrame, symbol_counts: np.ndarray, config: HmmTrainingConfig
    ) -> Self:
        """Train on a materialized DataFrame of packed `symbols`, given the count of each symbol."""
        n_states = config.states
        unigram_probs = _normalize_counts(symbol_counts + 1.0)
        # Sticky transitions distinguish passages in a few iterations; uniform ones would take dozens.
        noise = np.random.default_rng(config.seed).exponential(
            size=(n_states, len(unigram_probs))
        )
        sticky_transitions = 0.9 * np.eye(n_states) + 0.1 / n_states
        model = cls(
            np.full(n_states, 1 / n_states),
            sticky_transitions,
            _normalize_counts(unigram_probs * noise),
        )
        for _ in range(config.rounds):
            initial_counts, transition_counts, emission_counts = model.expected_counts(
                sequences, config.segment_tokens
            )
            raw_emissions = _normalize_counts(emission_counts + unigram_probs)
            emissions = (
                1 - config.smoothing
            ) * raw_emissions + config.smoothing * unigram_probs
            model = cls(
                _normalize_counts(initial_counts + 1 / n_states),
                _normalize_counts(transition_counts + 1 / n_states),
                emissions,
            )
        return model

    def expected_counts(
        self, sequences: DataFrame, segment_tokens: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the expected initial-state, transition and emission counts (the E-step)."""
        n_states, n_symbols = self.emissions.shape
        names = [f"state_{n}" for n in range(n_states)]
        schema = ", ".join(["event bigint", *(f"{name} double" for name in names)])
        compute_counts = partial(
            _compute_expected_counts,
            model=self,
            segment_tokens=segment_tokens,
            names=names,
        )
        partial_counts = sequences.select("symbols").mapInArrow(compute_counts, schema)
        totals = (
            partial_counts.groupBy("event")
            .agg(*(F.sum(n).alias(n) for n in names))
            .toArrow()
        )
        counts = np.zeros((n_states, 1 + n_states + n_symbols))
        counts[:, totals["event"].to_numpy()] = [
            totals[name].to_numpy() for name in names
        ]
        return counts[:, 0], counts[:, 1 : 1 + n_states], counts[:, 1 + n_states :]

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each full sequence's exact log10 likelihood, marginalized over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        log_likelihoods = np.zeros(len(order))
        for _, scale in self._forward(
            _iter_time_steps(symbols, offsets[order], np.diff(offsets)[order])
        ):
            log_likelihoods[: len(scale)] += np.log10(scale)
        return log_likelihoods[np.argsort(order)]

    def _forward(
        self, steps: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield P(state | symbols so far) and the scale, P(symbol | previous symbols), per step."""
        state_prior = self.initial[:, None]
        for symbols in steps:
            alpha = self.emissions.take(symbols, axis=1)
            alpha *= state_prior[:, : len(symbols)]
            scale = alpha.sum(axis=0)
            alpha /= scale
            state_prior = self.transitions.T @ alpha
            yield alpha, scale

    def _count(self, steps: list[np.ndarray]) -> np.ndarray:
        """Run forward-backward and column-stack expected initial, transition and emission counts."""
        alphas, scales = zip(*self._forward(steps))
        transition_sums = np.zeros(self.transitions.shape)
        weighted_beta = alphas[0][:, :0]
        for symbols, alpha, scale in zip(steps[::-1], alphas[::-1], scales[::-1]):
            active = slice(weighted_beta.shape[1])
            transition_sums += alpha[:, active] @ weighted_beta.T
            beta = self.transitions @ weighted_beta
            alpha[:, active] *= beta
            weighted_beta = self.emissions.take(symbols, axis=1)
            weighted_beta /= scale
            weighted_beta[:, active] *= beta
        symbols, n_symbols = np.concatenate(steps), self.emissions.shape[1]
        emission_counts = [
            np.bincount(symbols, posterior, n_symbols)
            for posterior in np.concatenate(alphas, axis=1)
        ]
        return np.column_stack(
            [alphas[0].sum(axis=1), transition_sums * self.transitions, emission_counts]
        )


def _iter_time_steps(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the symbols at each time step. Sequences must be sorted by descending length."""
    n_active = len(lengths)
    for position in range(lengths[0] if n_active else 0):
        while lengths[n_active - 1] <= position:
            n_active -= 1
        yield symbols[position:].take(starts[:n_active]).astype(np.intp)


def _compute_expected_counts(
    batches: Batches, model: HiddenMarkovModel, segment_tokens: int, names: list[str]
) -> Batches:
    # Probabilities are rescaled at every step, so single precision is sufficient for training.
    params = model.initial, model.transitions, model.emissions
    model = HiddenMarkovModel(*(param.astype(np.float32) for param in params))
    counts = np.zeros((len(names), 1 + len(names) + model.emissions.shape[1]))
    for batch in batches:
        symbols, offsets = unpack(batch["symbols"], SYMBOL_DTYPE)
        segment_starts = [
            np.arange(*bounds, segment_tokens) for bounds in zip(offsets, offsets[1:])
        ]
        offsets = np.concatenate([*segment_starts, offsets[-1:]])
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        for chunk in chunk_slices(lengths, _TOKENS_PER_BATCH):
            counts += model._count(
                list(_iter_time_steps(symbols, starts[chunk], lengths[chunk]))
            )
    events = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch([events, *counts[:, events]], ["event", *names])


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)
