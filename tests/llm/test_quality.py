"""Tests for the co-trained quality classifier on documents with held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.llm.quality import CoTrainingConfig, QualityModel
from pitchledger.llm.quality_views import (
    TrainingExamples,
    ViewClassifier,
    content_features,
    metadata_features,
)
from tests.llm import corpus
from tests.support import collect_rows

LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})
LABELLED_COUNT = 240


def document_category(number: int) -> str:
    if number % 4 == 1:
        return "new spam" if number >= LABELLED_COUNT and number % 8 == 1 else "spam"
    return "toxic" if number % 8 == 2 else "clean"


def made_up_text(number: int) -> str:
    """Generate text for the document's category, using synthetic spam and made-up insults."""
    words = corpus.prose(number, 40 + number % 37).split()
    if document_category(number) == "toxic":
        words[5:5] = ["snarfblat", "grobnik"]
    return (
        {"spam": "!!! ", "new spam": "$$$ "}
        .get(document_category(number), " ")
        .join(words)
    )


ROWS = corpus.documents(map(made_up_text, range(640)))


@pytest.fixture(scope="module")
def docs(spark):
    return corpus.with_extra_columns(
        corpus.table(spark, ROWS + corpus.make_edge_case_documents())
    )


@pytest.fixture(scope="module")
def labels(spark):
    rows = [
        {
            "doc_id": n,
            "quality": int(document_category(n) != "spam"),
            "toxic": int(document_category(n) == "toxic"),
        }
        for n in range(LABELLED_COUNT)
    ]
    invalid_labels = [
        (0, 0, 1),
        (3, 1, 0),
        (None, 0, 1),
        (9000, None, None),
        (9004, 7, None),
        (-5, 0, 1),
    ]
    return corpus.table(
        spark,
        rows + [dict(zip(LABELS_SCHEMA.names, row)) for row in invalid_labels],
        LABELS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return QualityModel.fit(
        docs, labels, CoTrainingConfig(confidence=0.9, per_round=40)
    )


@pytest.fixture(scope="module")
def scores(docs, model):
    return collect_rows(model.score(docs))


def unlabelled(scores: list[dict], category: str) -> list[dict]:
    scores_by_id = corpus.index_by_id(scores)
    return [
        scores_by_id[n]
        for n in range(LABELLED_COUNT, len(ROWS))
        if document_category(n) == category
    ]


def test_keeps_clean_documents_and_rejects_spam_and_toxic_documents(scores):
    assert all(row["keep"] for row in unlabelled(scores, "clean"))
    assert all(row["score"] < 0.5 for row in unlabelled(scores, "spam"))
    assert all(
        row["toxic_score"] > 0.5 < row["score"] for row in unlabelled(scores, "toxic")
    )
    for category in ("spam", "new spam", "toxic"):
        assert not any(row["keep"] for row in unlabelled(scores, category))


def test_co_training_learns_spam_pattern_missing_from_labelled_data(
    docs, labels, scores
):
    baseline = QualityModel.fit(
        docs, labels, CoTrainingConfig(rounds=0, most_labelled=150)
    )
    assert baseline.examples.select("doc_id").distinct().count() == 150
    baseline_scores = unlabelled(collect_rows(baseline.score(docs)), "new spam")
    assert all(row["content_score"] > 0.5 for row in baseline_scores)
    assert all(row["content_score"] < 0.5 for row in unlabelled(scores, "new spam"))


def test_fit_ignores_invalid_labels_and_never_overrides_seed_labels(model):
    examples = collect_rows(model.examples.drop("features"))
    assert {row["doc_id"] for row in examples if row["round"] == 0} == set(
        range(1, LABELLED_COUNT)
    )
    assert not {row["doc_id"] for row in examples if row["round"] > 0} & set(
        range(LABELLED_COUNT)
    )
    assert {row["round"] for row in examples} == {0, 1, 2}


def test_scores_edge_case_rows_and_rejects_blank_texts(scores):
    assert len(scores) == len(ROWS + corpus.make_edge_case_documents())
    assert all(
        0 <= row["score"] <= 1 and 0 <= row["toxic_score"] <= 1 for row in scores
    )
    scores_by_id = corpus.index_by_id(scores)
    assert [
        (scores_by_id[n]["score"], scores_by_id[n]["keep"]) for n in (9000, 9001, 9002)
    ] == [(0, False)] * 3
    assert scores_by_id[9007]["keep"] and scores_by_id[None]["keep"]


def test_filter_returns_accepted_rows_and_preserves_schema(docs, model, scores):
    filtered_df = model.filter(docs)
    assert filtered_df.dtypes == docs.dtypes
    expected_ids = [row["doc_id"] for row in corpus.sort_by_id(scores) if row["keep"]]
    rows = corpus.sort_by_id(collect_rows(filtered_df))
    assert [row["doc_id"] for row in rows] == expected_ids
    assert corpus.preserves_extra_columns(rows)


@pytest.mark.parametrize("given", [[], [{"doc_id": 0, "quality": 1, "toxic": None}]])
def test_filter_keeps_all_rows_when_no_low_quality_labels_exist(spark, given):
    docs = corpus.table(spark, ROWS[:10])
    assert (
        QualityModel.fit(docs, corpus.table(spark, given, LABELS_SCHEMA))
        .filter(docs)
        .count()
        == 10
    )


@pytest.mark.parametrize("chance", [0.8, 0.3])
def test_view_classifier_probabilities_are_calibrated(chance):
    rng = np.random.default_rng(0)
    feature_mask = rng.random(4000) < 0.1
    labels = (rng.random(4000) < np.where(feature_mask, chance, 0.3)).astype(np.int32)
    features = [
        np.array([1] * int(has_feature) + [2 + rng.integers(300)])
        for has_feature in feature_mask
    ]
    classifier = ViewClassifier.calibrated(
        TrainingExamples(features, labels, np.ones(4000, bool))
    )
    probs = 1 / (1 + np.exp(-classifier.bias - np.array([classifier.table()[1], 0])))
    assert probs == pytest.approx([chance, 0.3], abs=0.05)


def test_content_features_distinguish_repeated_words_from_single_occurrences():
    # The insult is made up for this test. Every text contains it, but only toxic texts repeat it.
    labels = (np.arange(300) % 5 == 0).astype(np.int32)
    texts = (
        corpus.prose(n, 200) + " grobnik" * (1 + 3 * toxic)
        for n, toxic in enumerate(labels)
    )
    features = [content_features(text.encode()) for text in texts]
    classifier = ViewClassifier.calibrated(
        TrainingExamples(features[:200], labels[:200], np.ones(200, bool))
    )
    weights = classifier.table()
    assert [
        classifier.bias + weights[indices].sum() > 0 for indices in features[200:]
    ] == list(labels[200:] == 1)


def test_metadata_features_ignore_word_content():
    first, second = (
        metadata_features(text, [1]) for text in (b"Good day.", b"Boom hit.")
    )
    assert first.tolist() == second.tolist()
