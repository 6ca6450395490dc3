"""Hashed features for two independent document views (content and metadata), and a per-view classifier."""

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from pitchledger.llm.arrays import SPACE

FEATURE_BITS = 22
NUM_FEATURES = 2**FEATURE_BITS

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_STEM_BYTES = (4, 5, 6)
# A term is frequent in a text if it repeats and occurs at least once per this many tokens.
_FREQUENT_TERM_TOKENS = 250

_BLANK, _WORD, _MARK = range(3)
_BYTE_KINDS = bytes(
    _BLANK if n <= SPACE else _MARK if chr(n) in string.punctuation else _WORD
    for n in range(256)
)
# Character classes whose relative frequencies are used as page layout features.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.punctuation,
    ".,",
    " \t",
    "\n",
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(n) in chars for n in range(256)] for chars in _CHAR_CLASSES], float
)
_RATIO_THRESHOLDS = 2.0 ** np.arange(-10, 0, 1 / 3)


def content_features(text: bytes) -> np.ndarray:
    """Extract hashed features for the words, stems and punctuation runs in a text.

    A long text contains almost any term at least once, so frequent terms get a second feature.
    """
    byte_kinds = np.frombuffer(b"\0" + text.translate(_BYTE_KINDS) + b"\0", np.uint8)
    is_boundary = byte_kinds[1:] != byte_kinds[:-1]
    in_token = byte_kinds != _BLANK
    (starts,), (ends,) = (is_boundary & in_token[1:]).nonzero(), (
        is_boundary & in_token[:-1]
    ).nonzero()
    lengths = ends - starts

    # Identify each token by its first eight bytes, plus its last eight if it is longer.
    windows = np.ndarray(len(text), "<u8", text.lower() + bytes(8), strides=(1,))
    prefixes = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    suffixes = windows[np.maximum(ends - 8, 0)] * (lengths > 8)
    stems = [prefixes[lengths > size] & _LOW_BYTE_MASKS[size] for size in _STEM_BYTES]
    token_keys = ~prefixes + (suffixes * _HASH_MULTIPLIER >> np.uint64(7))
    terms = _hash_features(np.concatenate([token_keys, *stems]))
    terms.sort()
    min_repeats = max(1, (len(starts) - 1) // _FREQUENT_TERM_TOKENS)
    frequent_terms = _dedup_sorted(
        terms[min_repeats:].compress(terms[min_repeats:] == terms[:-min_repeats])
    )
    return np.concatenate(
        [_dedup_sorted(terms), _hash_features(frequent_terms.astype(np.uint64))]
    )


def metadata_features(text: bytes, tags: Sequence[int]) -> np.ndarray:
    """Extract non-lexical features for a page: tags, size, layout and repetitiveness.

    `tags` are hashes of the page's metadata. Each metric is binarized against a series of
    thresholds, giving one feature per threshold that indicates whether the metric exceeds it.
    """
    size = len(text) + 1
    class_counts = _CHAR_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = np.append(class_counts, [len(zlib.compress(text, 1)), size**0.5]) / size
    above_threshold = (ratios[:, None] > _RATIO_THRESHOLDS).ravel()
    ratio_features = (
        2 * np.arange(len(above_threshold), dtype=np.int32) + above_threshold
    )
    return np.concatenate(
        [ratio_features, _hash_features(np.array(tags, np.int64).view(np.uint64))]
    )


def _hash_features(values: np.ndarray) -> np.ndarray:
    mixed = (values ^ values >> np.uint64(29)) * _HASH_MULTIPLIER
    return (mixed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _dedup_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:].compress(values[1:] != values[:-1])])


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled feature sets. `given` is true for ground truth, false for the other view's pseudo-labels."""

    features: Sequence[np.ndarray]
    labels: np.ndarray
    given: np.ndarray

    def only(self, mask: np.ndarray) -> Self:
        """Return the examples selected by a boolean mask."""
        features = [self.features[row] for row in np.flatnonzero(mask)]
        return TrainingExamples(features, self.labels[mask], self.given[mask])


@dataclass(frozen=True)
class ViewClassifier:
    """Sparse linear classifier: the log odds are `bias` plus the `weights` of the `features` present."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def calibrated(cls, examples: TrainingExamples, num_folds: int = 4) -> Self:
        """Fit a classifier and calibrate it on out-of-fold predictions of the ground-truth labels.

        Uses Platt scaling with cross-validation. An uninformative view falls back to the prior,
        so it neither supplies pseudo-labels to the other view nor affects the combined score.
        """
        fold_ids = np.cumsum(examples.given) % num_folds
        oof_scores = np.zeros(len(examples.labels))
        for fold in range(num_folds):
            held_out = examples.given & (fold_ids == fold)
            fold_model = cls._fitted(examples.only(~held_out))
            weights = fold_model.table()
            oof_scores[held_out] = [
                fold_model.bias + weights[f].sum()
                for f in examples.only(held_out).features
            ]
        slope, intercept = _fit_platt_scaling(
            oof_scores[examples.given], examples.labels[examples.given]
        )
        model = cls._fitted(examples)
        return cls(
            model.features, slope * model.weights, slope * model.bias + intercept
        )

    def table(self) -> np.ndarray:
        """Return the weights as a dense vector indexed by feature id."""
        dense_weights = np.zeros(NUM_FEATURES, np.float32)
        dense_weights[self.features] = self.weights
        return dense_weights

    @classmethod
    def _fitted(cls, examples: TrainingExamples) -> Self:
        """Fit logistic regression on features scaled by log-count ratio (Wang and Manning, 2012).

        The scaling lets a few discriminative words outweigh the hundreds of others in a text.
        """
        features, scale = _select_features(examples)
        if not len(features):
            return cls(features, scale, prior_log_odds(examples.labels))
        feature_to_column = np.full(NUM_FEATURES, -1, np.int32)
        feature_to_column[features] = np.arange(len(features))
        active_columns = [
            cols[cols >= 0] for cols in map(feature_to_column.take, examples.features)
        ]
        rows = np.repeat(
            np.arange(len(active_columns)), [len(cols) for cols in active_columns]
        )
        weights, bias = _fit_logistic_regression(
            rows, np.concatenate(active_columns), scale, examples.labels
        )
        return cls(features, weights, bias)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of a positive label, with add-one smoothing."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def _select_features(
    examples: TrainingExamples, min_ratio: float = 3, min_g_stat: float = 10.83
) -> tuple[np.ndarray, np.ndarray]:
    """Select features that are much more frequent in one class and pass a G-test (0.1% by default)."""
    counts = np.zeros((2, NUM_FEATURES), np.int32)
    for label, features in zip(examples.labels, examples.features):
        counts[label, features] += 1
    class_sizes = np.bincount(examples.labels, minlength=2)[:, None]
    candidates = (
        np.flatnonzero(counts[0] + counts[1] > 1) if class_sizes.all() else np.arange(0)
    )
    observed = counts[:, candidates]
    expected = class_sizes * observed.sum(axis=0) / max(class_sizes.sum(), 1)
    obs_cells = np.vstack([observed, class_sizes - observed])
    exp_cells = np.vstack([expected, class_sizes - expected])
    g_stat = 2 * (obs_cells * np.log((obs_cells + 1e-9) / (exp_cells + 1e-9))).sum(
        axis=0
    )
    rates = observed / np.maximum(class_sizes, 1) + 1 / max(class_sizes.sum(), 1)
    log_ratio = np.abs(np.log(rates[1] / rates[0]))
    is_selected = (g_stat >= min_g_stat) & (log_ratio >= np.log(min_ratio))
    return candidates[is_selected], log_ratio[is_selected]


def _fit_logistic_regression(
    rows: np.ndarray,
    columns: np.ndarray,
    scale: np.ndarray,
    labels: np.ndarray,
    iterations: int = 60,
) -> tuple[np.ndarray, float]:
    """Minimise log loss with Rprop, under a Gaussian weight prior with standard deviation `scale`."""
    params = np.append(np.zeros(len(scale)), prior_log_odds(labels))
    step_sizes = np.full(len(params), 0.05)
    last_signs = np.zeros(len(params))
    for _ in range(iterations):
        errors = (
            _sigmoid(np.bincount(rows, params[columns], len(labels)) + params[-1])
            - labels
        )
        gradient = (
            np.bincount(columns, errors[rows], len(scale)) + params[:-1] / scale**2
        )
        signs = np.sign(np.append(gradient, errors.sum()))
        step_sizes *= np.choose((signs * last_signs).astype(int) + 1, [0.5, 1, 1.2])
        last_signs = np.where(signs * last_signs < 0, 0, signs)
        params -= last_signs * step_sizes
    return params[:-1], float(params[-1])


def _fit_platt_scaling(
    scores: np.ndarray, labels: np.ndarray, iterations: int = 50
) -> tuple[float, float]:
    """Fit the non-negative slope and the intercept that map scores to calibrated log odds."""
    prior = prior_log_odds(labels)
    positives = labels.sum()
    if not 0 < positives < len(labels):
        return 0.0, prior
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    inputs, params = np.column_stack([scores, np.ones(len(scores))]), np.array(
        [0.0, prior]
    )

    def log_loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        ).sum()

    for _ in range(iterations):
        probs = _sigmoid(inputs @ params)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        params = min(
            (params - newton_step * step_size for step_size in (0, 1, 0.5, 0.1, 0.01)),
            key=log_loss,
        )
    return (float(params[0]), float(params[1])) if params[0] > 0 else (0.0, prior)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
