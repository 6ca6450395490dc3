"""Tests for the HMM language model against brute-force path enumeration and on held-out texts."""

import math
from collections import Counter
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitchledger.llm.arrays import sizes_to_offsets
from pitchledger.llm.hmm import HiddenMarkovModel, HmmTrainingConfig
from pitchledger.llm.lm_scoring import TextModel, fit_and_score
from pitchledger.llm.word_counts import SYMBOL_DTYPE, WordCounts
from tests.llm import corpus
from tests.support import collect_rows

RNG = np.random.default_rng(0)
CHAIN = HiddenMarkovModel(
    RNG.dirichlet([1] * 3), RNG.dirichlet([1] * 3, 3), RNG.dirichlet([1] * 4, 3)
)
SEQUENCES = [[0], [1, 2, 3, 1, 0], [2, 2, 0], [3, 1, 1, 0], [2, 2, 0]]


def path_probabilities(symbols: list[int]) -> dict[tuple, float]:
    return {
        path: CHAIN.initial[path[0]]
        * math.prod(CHAIN.transitions[transition] for transition in pairwise(path))
        * math.prod(CHAIN.emissions[emission] for emission in zip(path, symbols))
        for path in product(range(3), repeat=len(symbols))
    }


def tokenize(text: str | None) -> list[str]:
    return [*(word.decode() for word in (text or "").encode().lower().split()), ""]


def test_forward_algorithm_matches_sum_over_all_paths():
    offsets = sizes_to_offsets(np.array([len(symbols) for symbols in SEQUENCES]))
    actual = CHAIN.log10_likelihoods(np.concatenate(SEQUENCES), offsets)
    assert actual == pytest.approx(
        [math.log10(sum(path_probabilities(s).values())) for s in SEQUENCES]
    )


@pytest.mark.parametrize("segment_tokens", [100, 2])
def test_expected_counts_across_partitions_match_brute_force(spark, segment_tokens):
    initial_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((3, 4))
    for sequence in SEQUENCES:
        for symbols in batched(sequence, segment_tokens):
            path_probs = path_probabilities(symbols)
            for path, posterior in zip(
                path_probs, np.array([*path_probs.values()]) / sum(path_probs.values())
            ):
                initial_counts[path[0]] += posterior
                for transition in pairwise(path):
                    transition_counts[transition] += posterior
                np.add.at(emission_counts, (path, symbols), posterior)

    packed = pa.table(
        {"symbols": [np.array(s, SYMBOL_DTYPE).tobytes() for s in SEQUENCES]}
    )
    actual = CHAIN.expected_counts(
        spark.createDataFrame(packed).coalesce(2), segment_tokens
    )
    for counts, expected in zip(
        actual, (initial_counts, transition_counts, emission_counts)
    ):
        np.testing.assert_allclose(counts, expected, rtol=1e-4)


def test_edge_case_scores_use_exact_counts_for_tail_words(spark, tiny_limits):
    training_rows = corpus.make_documents_by_language(en=30) + corpus.documents(
        ["x" * 100, "X" * 100], first_id=50
    )
    rows = corpus.sort_by_id(training_rows + corpus.make_edge_case_documents())
    word_counts = WordCounts.of(
        corpus.table(spark, training_rows), symbols=3, head_words=40
    )
    assert 3 < len(word_counts.head) <= 40
    scores = TextModel(word_counts, CHAIN).score(
        corpus.with_extra_columns(corpus.table(spark, rows))
    )

    counts = Counter(token for row in training_rows for token in tokenize(row["text"]))
    symbols = sorted(counts, key=lambda word: (-counts[word], word))[:3]
    rare_mass = (
        sum(count + 1 for word, count in counts.items() if word not in symbols) + 1
    )
    for row, actual in zip(rows, corpus.sort_by_id(collect_rows(scores)), strict=True):
        tokens, state_probs, score = tokenize(row["text"]), CHAIN.initial, 0
        for token in tokens:
            if token in symbols:
                state_probs = state_probs * CHAIN.emissions[:, symbols.index(token)]
            else:
                state_probs = (
                    state_probs
                    * CHAIN.emissions[:, 3]
                    * (counts[token] + 1)
                    / rare_mass
                )
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ CHAIN.transitions
        total_mass = counts.total() + len(counts) + 1
        assert actual == {
            "doc_id": row["doc_id"],
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "score": pytest.approx(score),
            "unigram_score": pytest.approx(
                sum(math.log10((counts[t] + 1) / total_mass) for t in tokens)
            ),
        }


def test_hmm_beats_unigram_baseline_on_held_out_texts_and_penalizes_interleaved_languages(
    spark,
):
    rows = corpus.make_documents_by_language(en=80, de=80, fr=80)
    halves = corpus.prose(1, 40).split(), corpus.prose(2, 40, "de").split()
    interleaved_words = [word for pair in zip(*halves) for word in pair]
    rows += corpus.documents(
        [" ".join(halves[0] + halves[1]), " ".join(interleaved_words)], first_id=1000
    )
    training_filter = (F.col("doc_id") % 4 > 0) & (F.col("doc_id") < 1000)
    model, scores = fit_and_score(
        corpus.table(spark, rows), training_filter, HmmTrainingConfig(states=4)
    )

    *monolingual, concatenated, interleaved = corpus.sort_by_id(collect_rows(scores))
    gain = sum(row["score"] - row["unigram_score"] for row in monolingual[::4])
    assert gain / sum(row["n_tokens"] for row in monolingual[::4]) > 0.1
    assert interleaved["score"] < concatenated["score"] - 10
    assert interleaved["unigram_score"] == pytest.approx(concatenated["unigram_score"])
    for probs in (model.chain.initial, model.chain.transitions, model.chain.emissions):
        assert probs.sum(axis=-1) == pytest.approx(1)


def test_empty_training_set_yields_zero_scores(spark):
    _, scores = fit_and_score(
        corpus.table(spark, corpus.documents(["a b"])), F.lit(False)
    )
    assert tuple(scores.first()) == pytest.approx((0, 3, 0, 0, 0))
