"""Tests for language identification on held-out texts and against reference cosine similarities."""

import numpy as np
import pytest

from pitchledger.llm import language
from pitchledger.llm.folding import TextNormalizer
from pitchledger.llm.language import LanguageModel, LanguageSettings
from tests.llm import corpus
from tests.support import collect_rows

FOLD = TextNormalizer(keep_digits=False)
TRAINING = [
    *corpus.make_documents_by_language(en=120, de=40, fr=40),
    # One label shared by two unrelated scripts, plus a few mislabelled documents.
    *corpus.documents((corpus.prose(n, 60, "es") for n in range(20)), "mixed", 300),
    *corpus.documents((corpus.prose(n, 60, "ru") for n in range(20)), "mixed", 400),
    *corpus.documents((corpus.prose(n, 60, "en") for n in range(6)), "de", 500),
    *corpus.documents([None, "", "123"], "letterless", 600),
    *corpus.documents([corpus.prose("unlabelled")], None, 700),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = corpus.with_extra_columns(corpus.table(spark, TRAINING))
    return LanguageModel.fit(docs, settings=LanguageSettings(per_language=50))


def test_identifies_held_out_texts_and_rejects_unknown_languages(spark, model):
    label_by_lang = {"en": "en", "de": "de", "fr": "fr", "es": "mixed", "ru": "mixed"}
    texts = [
        corpus.prose(("new", n), 80, lang).upper()
        for lang in label_by_lang
        for n in range(10)
    ]
    rows = corpus.documents(
        [*texts, "αυτό δεν είναι γνωστή γλώσσα " * 20], lang="misleading"
    )
    *known, unknown = corpus.sort_by_id(
        collect_rows(model.identify(corpus.table(spark, rows)))
    )
    assert [row["nearest"] for row in known] == [
        label_by_lang[lang] for lang in label_by_lang for _ in range(10)
    ]
    assert not any(row["rejected"] for row in known)
    assert (unknown["rejected"], unknown["language"]) == (True, "und")
    assert unknown["nearest"] in model.languages


def test_language_can_have_multiple_unit_norm_centroids(model):
    assert set(model.languages) == {"en", "de", "fr", "mixed"}
    assert model.languages.count("mixed") > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_idf_uses_all_labelled_texts_not_just_the_sample(model):
    texts = [
        FOLD(row["text"].encode()) for row in TRAINING if row["lang"] and row["text"]
    ]
    doc_buckets = [language.ngram_counts(text)[0] for text in texts if len(text) > 1]
    doc_freqs = np.bincount(np.concatenate(doc_buckets), minlength=language.BUCKETS)
    np.testing.assert_allclose(
        model.idf, 1 + np.log((1 + len(doc_buckets)) / (1 + doc_freqs)), 1e-6
    )


def test_edge_case_rows_match_nearest_centroid_or_are_undetermined(spark, model):
    rows = corpus.sort_by_id(corpus.make_edge_case_documents())
    results = corpus.sort_by_id(
        collect_rows(
            model.identify(corpus.with_extra_columns(corpus.table(spark, rows)))
        )
    )
    for row, result in zip(rows, results, strict=True):
        if not any(map(str.isalpha, row["text"] or "")):
            assert (result["nearest"], result["score"], result["rejected"]) == (
                "und",
                0,
                True,
            )
            continue
        buckets, counts = language.ngram_counts(FOLD(row["text"].encode()))
        tfidf = np.zeros(language.BUCKETS)
        tfidf[buckets] = (1 + np.log(counts)) * model.idf[buckets]
        similarities = tfidf @ model.centroids / np.linalg.norm(tfidf)
        assert result["score"] == pytest.approx(similarities.max(), abs=1e-5)
        assert result["nearest"] == model.languages[similarities.argmax()]


def test_breaks_language_ties_alphabetically(spark):
    rows = [
        *corpus.documents(["same text"], "zz"),
        *corpus.documents(["same text"], "aa", 1),
    ]
    docs = corpus.table(spark, rows + corpus.make_edge_case_documents())
    results_by_id = corpus.index_by_id(
        collect_rows(LanguageModel.fit(docs).identify(docs))
    )
    assert results_by_id[0]["nearest"] == results_by_id[1]["nearest"] == "aa"


def test_model_fitted_without_labels_returns_undetermined(spark):
    docs = corpus.table(spark, corpus.documents(["some text"], lang=None))
    assert [
        row["language"] for row in collect_rows(LanguageModel.fit(docs).identify(docs))
    ] == ["und"]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="centroids"):
        LanguageModel.fit(
            corpus.table(spark, corpus.documents(["a"] * 300)), label="doc_id"
        )
