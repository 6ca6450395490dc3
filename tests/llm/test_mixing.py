"""Tests for domain mixing against per-domain token targets and a least-squares reference."""

from collections import Counter

import numpy as np
import pytest

from pitchledger.llm.domains import DomainClassifier
from pitchledger.llm.mixing import (
    MixtureConfig,
    resample_to_mixture,
    compute_sampling_rates,
)
from tests.llm import corpus
from tests.support import collect_rows

WEIGHTS = {"de": 3, "en": 5, "fr": 2}
BILINGUAL = [
    f"{corpus.prose(n, 30 + n % 3)} {corpus.prose(n, 30, 'de')}" for n in range(60)
]
ROWS = [
    *corpus.make_documents_by_language(en=400, de=100, fr=60),
    *corpus.documents(BILINGUAL, None, 1000),
    *corpus.documents((corpus.prose(-n, 40, "fr") for n in range(20)), None, 2000),
]


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.table(spark, ROWS)


@pytest.fixture(scope="module")
def classifier(spark):
    training_df = corpus.with_extra_columns(
        corpus.table(spark, ROWS + corpus.make_edge_case_documents()[:7])
    )
    return DomainClassifier.fit(training_df, "lang", per_domain=50)


@pytest.fixture(scope="module")
def rates(docs, classifier):
    return corpus.sort_by_id(
        collect_rows(compute_sampling_rates(docs, classifier, MixtureConfig(WEIGHTS)))
    )


def rates_to_arrays(rates: list[dict]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n_tokens, rate = (
        np.array([row[name] for row in rates]) for name in ("n_tokens", "rate")
    )
    return (
        n_tokens,
        rate,
        np.array([[p for _, p in row["posteriors"]] for row in rates]),
    )


def test_posteriors_classify_held_out_texts_and_are_uncertain_for_bilingual_texts(
    rates,
):
    n_tokens, _, posteriors = rates_to_arrays(rates)
    assert n_tokens.tolist() == [len(row["text"].split()) for row in ROWS]
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert [row["domain"] for row in rates[:560]] == [row["lang"] for row in ROWS[:560]]
    assert {row["domain"] for row in rates[-20:]} == {"fr"}
    assert (posteriors[560:620].max(axis=1) < 0.95).sum() >= 3


def test_sampling_rates_meet_targets_and_match_least_squares_solution(rates):
    n_tokens, rate, posteriors = rates_to_arrays(rates)
    targets = np.array([0.3, 0.5, 0.2]) * n_tokens.sum()
    assert rate * n_tokens @ posteriors == pytest.approx(targets, rel=1e-4)
    adjustments = np.linalg.solve(
        posteriors.T * n_tokens @ posteriors, targets - n_tokens @ posteriors
    )
    assert rate == pytest.approx(1 + posteriors @ adjustments, abs=1e-3)


def test_rounding_rates_to_copy_counts_is_unbiased(rates):
    assert all(abs(row["copies"] - row["rate"]) < 1 for row in rates)
    n_tokens, rate, posteriors = rates_to_arrays(rates)
    sampled_tokens = np.array([row["copies"] for row in rates]) * n_tokens @ posteriors
    assert sampled_tokens == pytest.approx(rate * n_tokens @ posteriors, rel=0.1)


def test_solver_converges_to_targets_for_overlapping_domains(spark):
    texts = ["a " * (1 + n % 3) + "b " * (1 + n % 4) + "ab"[n % 2] for n in range(120)]
    rows = [{**row, "lang": "xy"[row["doc_id"] % 2]} for row in corpus.documents(texts)]
    docs = corpus.table(
        spark, rows + corpus.documents(["a " * 16, "b " * 16] * 10, None, 500)
    )
    classifier = DomainClassifier.fit(docs, "lang")
    scaled_weights = classifier.weights.selectExpr(
        "bucket", "9 * w0 AS w0", "9 * w1 AS w1"
    )
    classifier = DomainClassifier(
        classifier.domains, classifier.log_priors, scaled_weights
    )
    rates_df = compute_sampling_rates(
        docs, classifier, MixtureConfig({"x": 2, "y": 3}, tokens=500, tolerance=1e-4)
    )
    n_tokens, rate, posteriors = rates_to_arrays(collect_rows(rates_df))
    assert rate * n_tokens @ posteriors == pytest.approx([200, 300], rel=0.01)


def test_sampling_rates_respect_bounds_and_exclude_missing_domains(docs, classifier):
    mixture = MixtureConfig({"en": 1, "fr": 1, "xx": 5}, max_rate=1, tolerance=1e-3)
    n_tokens, rate, posteriors = rates_to_arrays(
        collect_rows(compute_sampling_rates(docs, classifier, mixture))
    )
    assert 0 <= rate.min() and rate.max() <= 1
    totals = rate * n_tokens @ posteriors
    assert totals / totals.sum() == pytest.approx([0, 0.5, 0.5], abs=0.02)
    assert totals[2] > 0.95 * (n_tokens @ posteriors)[2]


def test_resampled_edge_case_rows_match_copy_counts(spark, classifier, tiny_limits):
    rows = ROWS[::10] + corpus.make_edge_case_documents()
    docs = corpus.with_extra_columns(corpus.table(spark, rows))
    mixture = MixtureConfig(WEIGHTS, most_steps=3)
    rates = corpus.index_by_id(
        collect_rows(compute_sampling_rates(docs, classifier, mixture))
    )
    assert [rates[n]["rate"] for n in (9000, 9001, 9002)] == [0, 0, 0]
    assert rates[9100]["n_tokens"] == 120
    resampled = collect_rows(resample_to_mixture(docs, classifier, mixture))
    expected_counts = Counter(
        row["doc_id"] for row in rows for _ in range(rates[row["doc_id"]]["copies"])
    )
    assert (
        Counter(row["doc_id"] for row in resampled) == expected_counts
        and max(expected_counts.values()) > 1
    )
    assert corpus.preserves_extra_columns(resampled)


def test_resampling_is_noop_without_labels(spark):
    docs = corpus.table(spark, corpus.documents(["one", "two"], lang=None))
    assert (
        resample_to_mixture(
            docs, DomainClassifier.fit(docs, "lang"), MixtureConfig(WEIGHTS)
        ).count()
        == 2
    )


def test_rejects_negative_weights_and_too_many_domains(docs):
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"en": -1})
    with pytest.raises(ValueError, match="more than"):
        DomainClassifier.fit(docs, "doc_id")
