"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1-, 2- and 3-grams. A
single centroid cannot capture a language's different registers, scripts and text lengths, so each
language's vectors are clustered with spherical k-means. A text is assigned the language of the
centroid with the highest cosine similarity, and is rejected if its distance exceeds that language's
radius, which is calibrated on the training texts.
"""

from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm.arrays import Batches
from pitchledger.llm.folding import TextNormalizer
from pitchledger.llm.model_files import read_parameters, write_parameters
from pitchledger.llm.rows import bounded_sample, doc_id, text_bytes
from pitchledger.scaling.limits import get_shuffle_partitions

UNDETERMINED = "und"
BUCKET_BITS = 15
BUCKETS = 2**BUCKET_BITS
# Caps the model size at 128 MiB, since it is shipped to every task.
MAX_CENTROIDS = 1024
# Odd hash multipliers: one combines an n-gram's characters, the other spreads hashes over buckets.
_CHAIN = np.uint32(1_114_117)
_SPREAD = np.uint32(0x9E3779B1)
_MODEL_SCHEMA = pa.schema(
    {
        "idf": pa.list_(pa.float32()),
        "centroids": pa.list_(pa.float32()),
        "languages": pa.list_(pa.string()),
        "radii": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for language identification.

    Up to `centroids` clusters are fitted per language, on at most `per_language` texts. Document
    frequencies and radii use all labelled texts. A language's radius is the cosine distance that
    covers the `coverage` fraction of its texts at each of its centroids, plus `slack`.
    """

    centroids: int = 4
    per_language: int = 2_000
    rounds: int = 10
    coverage: float = 0.995
    slack: float = 0.03


@dataclass(frozen=True)
class LanguageModel:
    """Per-bucket IDF weights and the centroids (one per column) with their languages and radii."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: list[float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        label: str = "lang",
        settings: LanguageSettings = LanguageSettings(),
    ) -> Self:
        """Fit the model on texts that contain a letter and have a non-null `label` column."""
        labelled_df = docs.select(
            doc_id(), text_bytes(), F.col(label).cast("string").alias("label")
        )
        labelled_df = labelled_df.filter("label IS NOT NULL")
        if (
            labelled_df.select("label").distinct().count() * settings.centroids
            > MAX_CENTROIDS
        ):
            raise ValueError(
                f"the values of {label} need more than {MAX_CENTROIDS} centroids"
            )

        idf = _inverse_document_frequencies(labelled_df)
        clusters = (
            bounded_sample(labelled_df, settings.per_language, "label")
            .repartition(get_shuffle_partitions(docs.sparkSession), "doc_id")
            .mapInArrow(
                partial(_vectorize, idf=idf),
                "doc_id bigint, label string, buckets array<int>, weights array<float>",
            )
            .filter("size(buckets) > 0")
            .groupBy("label")
            .applyInArrow(
                lambda vectors: _cluster(vectors, settings),
                "label string, number bigint, centroid array<float>, radius double",
            )
            .toArrow()
            .sort_by([("label", "ascending"), ("number", "ascending")])
        )
        centroids = (
            clusters["centroid"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, BUCKETS)
        )
        languages = clusters["label"].to_pylist()
        radii = clusters["radius"].to_pylist()
        return cls(idf, centroids.T.copy(), languages, radii)._calibrated(
            labelled_df, settings
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by `write`."""
        idf, centroids, languages, radii = read_parameters(spark, folder).values()
        centroids = centroids.reshape(BUCKETS, len(languages))
        return cls(idf, centroids, languages.tolist(), radii.tolist())

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder."""
        flattened = replace(self, centroids=self.centroids.ravel())
        write_parameters(spark, folder, _MODEL_SCHEMA, **vars(flattened))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `nearest` language, cosine `score`, `rejected` and `language` per row.

        Only the text is used. `language` is the nearest language, or `und` if the text is rejected.
        If the text has no letters or the model has no centroids, the row is rejected with score 0
        and `nearest` set to `und`. Ties go to the language whose name sorts first.
        """
        rejected = F.coalesce(
            1 - F.col("score") > _look_up_by_centroid(self.radii, "double"), F.lit(True)
        )
        nearest = F.coalesce(
            _look_up_by_centroid(self.languages, "string"), F.lit(UNDETERMINED)
        )
        return self._nearest_centroids(docs.select(doc_id(), text_bytes())).select(
            "doc_id",
            nearest.alias("nearest"),
            "score",
            rejected.alias("rejected"),
            F.when(rejected, UNDETERMINED).otherwise(nearest).alias("language"),
        )

    def _nearest_centroids(self, df: DataFrame) -> DataFrame:
        """Replace `text` with the nearest `centroid` index (-1 if none) and its cosine `score`."""
        passthrough_fields = [
            f"{name} {dtype}" for name, dtype in df.drop("text").dtypes
        ]
        find_nearest = partial(
            _find_nearest_centroids, idf=self.idf, centroids=self.centroids
        )
        return df.mapInArrow(
            find_nearest,
            ", ".join([*passthrough_fields, "centroid int", "score double"]),
        )

    def _calibrated(self, labelled_df: DataFrame, settings: LanguageSettings) -> Self:
        """Calibrate the radii and drop centroids that are mostly assigned other languages' texts.

        Such centroids come from mislabelled texts. Each language always keeps its best centroid.
        """
        is_correct = F.col("label") == _look_up_by_centroid(self.languages, "string")
        distance_quantile = F.percentile_approx(
            F.when(is_correct, 1 - F.col("score")), settings.coverage
        )
        assigned_df = self._nearest_centroids(labelled_df.drop("doc_id")).filter(
            "centroid >= 0"
        )
        stats_df = assigned_df.groupBy("centroid").agg(
            F.count_if(is_correct), F.count("*"), distance_quantile
        )
        correct_counts, total_counts, radii = np.zeros((3, len(self.languages)))
        for i, num_correct, num_assigned, distance in stats_df.collect():
            correct_counts[i], total_counts[i], radii[i] = (
                num_correct,
                num_assigned,
                distance or 0,
            )

        best_by_language = {
            self.languages[i]: i for i in np.argsort(correct_counts, kind="stable")
        }
        retained_ids = sorted(
            {
                *best_by_language.values(),
                *np.flatnonzero(2 * correct_counts > total_counts),
            }
        )
        radii = np.maximum(radii, self.radii)
        max_radii = {
            self.languages[i]: radii[i] for i in sorted(retained_ids, key=radii.take)
        }
        return replace(
            self,
            centroids=np.ascontiguousarray(self.centroids[:, retained_ids]),
            languages=[self.languages[i] for i in retained_ids],
            radii=[
                float(max_radii[self.languages[i]]) + settings.slack
                for i in retained_ids
            ],
        )


def ngram_counts(chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a normalized text's distinct n-gram buckets and counts; empty if it has no letters."""
    bigrams = chars[:-1] * _CHAIN + chars[1:]
    ngrams = np.concatenate([chars[1:-1], bigrams, bigrams[:-1] * _CHAIN + chars[2:]])
    return np.unique(
        ngrams * _SPREAD >> np.uint32(32 - BUCKET_BITS), return_counts=True
    )


def tfidf_vector(chars: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a normalized text's buckets and unit-norm TF-IDF weights, using sublinear TF."""
    buckets, counts = ngram_counts(chars)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    return buckets, weights / (np.sqrt(weights @ weights) or 1)


def _look_up_by_centroid(values: list, dtype: str) -> Column:
    return F.get(
        F.array(*map(F.lit, values)).cast(f"array<{dtype}>"), F.col("centroid")
    )


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    partial_counts_df = labelled_df.select("text").mapInArrow(
        _count_document_frequencies, "bucket bigint, texts bigint"
    )
    bucket_counts = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(BUCKETS + 1)
    doc_freqs[bucket_counts["bucket"].to_numpy()] = bucket_counts["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[BUCKETS]) / (1 + doc_freqs[:BUCKETS]))).astype(
        np.float32
    )


def _count_document_frequencies(batches: Batches) -> Batches:
    """Count a partition's documents per bucket. An extra bucket counts those with any n-gram."""
    normalize = TextNormalizer(keep_digits=False)
    doc_freqs = np.zeros(BUCKETS + 1, np.int64)
    for batch in batches:
        for text in batch["text"]:
            buckets, _ = ngram_counts(normalize(text.as_py()))
            doc_freqs[buckets] += 1
            doc_freqs[BUCKETS] += len(buckets) > 0
    yield pa.record_batch(
        {"bucket": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _vectorize(batches: Batches, idf: np.ndarray) -> Batches:
    normalize = TextNormalizer(keep_digits=False)
    for batch in batches:
        vectors = [tfidf_vector(normalize(text.as_py()), idf) for text in batch["text"]]
        buckets = pa.array(
            [indices.astype(np.int32) for indices, _ in vectors], pa.list_(pa.int32())
        )
        weights = pa.array([values for _, values in vectors], pa.list_(pa.float32()))
        output_batch = batch.drop_columns("text")
        yield output_batch.append_column("buckets", buckets).append_column(
            "weights", weights
        )


def _cluster(vectors: pa.Table, settings: LanguageSettings) -> pa.Table:
    """Run spherical k-means on one language's sample, with k-means++ initialization."""
    vectors = vectors.sort_by("doc_id").combine_chunks()
    bucket_lists = vectors["buckets"].chunk(0)
    parent_rows = bucket_lists.value_parent_indices().to_numpy()
    buckets = bucket_lists.flatten().to_numpy()
    weights = vectors["weights"].chunk(0).flatten().to_numpy()

    def compute_centroid(member_mask: np.ndarray) -> np.ndarray:
        total = np.bincount(buckets, weights * member_mask[parent_rows], BUCKETS)
        return (total / np.linalg.norm(total)).astype(np.float32)

    def compute_similarities(centroids: list[np.ndarray]) -> np.ndarray:
        return np.stack(
            [
                np.bincount(parent_rows, weights * centroid[buckets])
                for centroid in centroids
            ]
        )

    row_indices = np.arange(len(vectors))
    rng = np.random.default_rng(0)
    centroids, distances = [], np.ones(len(vectors))
    while len(centroids) < settings.centroids and distances.max() > 1e-4:
        centroids.append(
            compute_centroid(
                row_indices == rng.choice(row_indices, p=distances / distances.sum())
            )
        )
        distances = np.clip(1 - compute_similarities(centroids).max(axis=0), 0, 1)
    for _ in range(settings.rounds):
        assignments = compute_similarities(centroids).argmax(axis=0)
        centroids = [compute_centroid(assignments == i) for i in np.unique(assignments)]
    similarities = compute_similarities(centroids)
    member_scores = (
        scores[similarities.argmax(axis=0) == i]
        for i, scores in enumerate(similarities)
    )
    return pa.table(
        {
            "label": pa.repeat(vectors["label"][0], len(centroids)),
            "number": np.arange(len(centroids)),
            "centroid": centroids,
            "radius": [
                _leave_one_out_radius(scores, settings.coverage)
                for scores in member_scores
            ],
        }
    )


def _leave_one_out_radius(similarities: np.ndarray, coverage: float) -> float:
    """Return the `coverage` quantile of a cluster's leave-one-out distances to its centroid.

    A small cluster's centroid overfits its members, so an in-sample radius would wrongly reject
    unseen texts.
    """
    if len(similarities) < 2:
        return 0.0
    norm = similarities.sum()
    held_out_similarities = (norm * similarities - 1) / np.sqrt(
        norm**2 - 2 * norm * similarities + 1
    )
    return float(np.quantile(1 - held_out_similarities, coverage))


def _find_nearest_centroids(
    batches: Batches, idf: np.ndarray, centroids: np.ndarray
) -> Batches:
    normalize = TextNormalizer(keep_digits=False)
    for batch in batches:
        nearest = np.full(len(batch), -1, np.int32)
        scores = np.zeros(len(batch))
        for row, text in enumerate(batch["text"]):
            buckets, weights = tfidf_vector(normalize(text.as_py()), idf)
            if len(buckets) and centroids.size:
                similarities = weights @ centroids.take(buckets, axis=0)
                nearest[row] = similarities.argmax()
                scores[row] = min(similarities[nearest[row]], 1)
        output_batch = batch.drop_columns("text").append_column(
            "centroid", pa.array(nearest)
        )
        yield output_batch.append_column("score", pa.array(scores))
