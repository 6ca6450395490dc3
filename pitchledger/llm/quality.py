"""Classify document quality and toxicity with co-training (Blum and Mitchell, 1998).

Each target has two classifiers: one uses only the text content, the other only the page's metadata
and structure. Both are first trained on the labelled documents. In each round they score the whole
corpus, and each one's high-confidence predictions become pseudo-labels for the other. The final
score sums their calibrated log odds, assuming the views are conditionally independent.

Only the bounded training set is shuffled, as hashed features. Each classifier is fitted in its own
task, and only its weights are collected to the driver.
"""

import math
from dataclasses import dataclass
from itertools import product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm.arrays import Batches
from pitchledger.llm.model_files import read_parameters, write_parameters
from pitchledger.llm.quality_views import (
    NUM_FEATURES,
    TrainingExamples,
    ViewClassifier,
    content_features,
    metadata_features,
    prior_log_odds,
)
from pitchledger.llm.rows import (
    bounded_sample,
    doc_id,
    sample_ids,
    text,
    text_bytes,
    uniform_draw,
    unpack_rows,
    pack_row,
)
from pitchledger.scaling.scratch import materialize

TARGETS = ("quality", "toxic")
VIEWS = ("content", "metadata")
_CLASSIFIERS = list(product(VIEWS, TARGETS))
_CLASSIFIER_FIELDS = {
    "view": pa.string(),
    "target": pa.string(),
    "features": pa.list_(pa.int64()),
    "weights": pa.list_(pa.float64()),
    "bias": pa.float64(),
}
_MODEL_SCHEMA = pa.schema(
    {
        "classifiers": pa.list_(pa.struct(_CLASSIFIER_FIELDS)),
        "priors": pa.struct(dict.fromkeys(TARGETS, pa.float64())),
        "metadata": pa.list_(pa.string()),
    }
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings.

    Training starts from at most `most_labelled` labelled documents. In each of the `rounds`, each
    classifier pseudo-labels up to `per_round` documents per class, sampled from those it predicts
    with probability at least `confidence`. `metadata` lists the page metadata columns.
    """

    metadata: tuple[str, ...] = ("source", "lang")
    most_labelled: int = 10_000
    rounds: int = 2
    per_round: int = 250
    confidence: float = 0.98


@dataclass(frozen=True)
class QualityModel:
    """Classifiers keyed by (view, target), per-target prior log odds, and training `examples`."""

    classifiers: dict[tuple[str, str], ViewClassifier]
    priors: dict[str, float]
    metadata: tuple[str, ...]
    examples: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        settings: CoTrainingConfig = CoTrainingConfig(),
    ) -> Self:
        """Fit the model from `labels_df`, which has `doc_id` and 0/1 `quality` and `toxic` columns.

        Null, invalid and conflicting labels are ignored, as are labels with no matching document.
        If a target has no labels, every document gets probability 0.5 for it.
        """
        seed_labels_df = _sample_seed_labels(docs, labels_df, settings.most_labelled)
        model = cls._of(
            materialize(_with_features(seed_labels_df, docs, settings.metadata)),
            settings,
        )
        for round_num in range(1, settings.rounds + 1):
            pseudo_labels_df = materialize(
                model._pseudo_labels(docs, labels_df, round_num, settings)
            )
            if pseudo_labels_df.isEmpty():
                break
            new_examples_df = materialize(
                _with_features(pseudo_labels_df, docs, settings.metadata)
            )
            model = cls._of(model.examples.unionByName(new_examples_df), settings)
        return model

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model saved by `write`."""
        classifier_records, priors, metadata_cols = read_parameters(
            spark, folder
        ).values()
        classifiers = {
            (view, target): ViewClassifier(*params)
            for view, target, *params in map(dict.values, classifier_records)
        }
        return cls(
            classifiers,
            priors,
            tuple(metadata_cols),
            spark.read.parquet(f"{folder}/examples"),
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Save the model and its training examples to a new folder."""
        self.examples.write.parquet(f"{folder}/examples")
        classifier_records = [
            {"view": view, "target": target, **vars(classifier)}
            for (view, target), classifier in self.classifiers.items()
        ]
        write_parameters(
            spark,
            folder,
            _MODEL_SCHEMA,
            classifiers=classifier_records,
            priors=self.priors,
            metadata=self.metadata,
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `keep` flag and the predicted probabilities per row.

        `score` is the probability of good quality, `content_score` and `metadata_score` are the
        per-view equivalents, and `toxic_score` is the probability of toxicity. `keep` is true when
        `score` >= 0.5 and `toxic_score` <= 0.5. A blank text scores 0.
        """
        scored_df = self._with_log_odds(docs, doc_id())
        return scored_df.select(
            "doc_id",
            self._probability("quality").alias("score"),
            self._keep().alias("keep"),
            *(
                _sigmoid(_log_odds(view, "quality")).alias(f"{view}_score")
                for view in VIEWS
            ),
            self._probability("toxic").alias("toxic_score"),
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that `score` flags as `keep`, without a shuffle."""
        return unpack_rows(self._with_log_odds(docs, pack_row()).filter(self._keep()))

    @classmethod
    def _of(cls, examples_df: DataFrame, settings: CoTrainingConfig) -> Self:
        param_schema = (
            "features array<bigint>, weights array<double>, bias double, prior double"
        )
        fitted_df = (
            examples_df.repartitionById(len(_CLASSIFIERS), "classifier")
            .groupBy("classifier")
            .applyInArrow(_fit_classifier, f"classifier int, {param_schema}")
        )
        classifiers = {}
        priors = dict.fromkeys(TARGETS, 0.0)
        for classifier_id, features, weights, bias, prior in fitted_df.collect():
            view, target = _CLASSIFIERS[classifier_id]
            features = np.array(features, np.int64)
            classifiers[view, target] = ViewClassifier(
                features, np.array(weights), bias
            )
            priors[target] = prior
        return cls(classifiers, priors, settings.metadata, examples_df)

    def _with_log_odds(self, docs: DataFrame, passthrough_col: Column) -> DataFrame:
        classifiers = self.classifiers

        @F.arrow_udf("array<double>")
        def log_odds(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            return _score_batch(texts, metadata_hashes, classifiers)

        # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
        scores = log_odds.asNondeterministic()(
            text_bytes(), _hash_metadata(self.metadata)
        )
        return docs.select(
            passthrough_col,
            text().rlike(r"\S").alias("has_text"),
            scores.alias("log_odds"),
        )

    def _probability(self, target: str) -> Column:
        content_log_odds, metadata_log_odds = (
            _log_odds(view, target) for view in VIEWS
        )
        probability = _sigmoid(
            content_log_odds + metadata_log_odds - self.priors[target]
        )
        return F.when(F.col("has_text"), probability).otherwise(0.0)

    def _keep(self) -> Column:
        return (self._probability("quality") >= 0.5) & (
            self._probability("toxic") <= 0.5
        )

    def _pseudo_labels(
        self,
        docs: DataFrame,
        labels_df: DataFrame,
        round_num: int,
        settings: CoTrainingConfig,
    ) -> DataFrame:
        """Sample each classifier's pseudo-labels from the other view's predictions of its target."""
        labelled_ids_df = labels_df.select(doc_id()).unionByName(
            self.examples.select("doc_id")
        )
        scored_df = self._with_log_odds(docs, doc_id()).filter(
            "has_text AND doc_id IS NOT NULL"
        )
        log_odds_threshold = math.log(settings.confidence / (1 - settings.confidence))
        student_id = (F.col("teacher") + len(TARGETS)) % len(_CLASSIFIERS)
        confident_df = materialize(
            scored_df.join(labelled_ids_df, "doc_id", "left_anti")
            .select("doc_id", F.posexplode("log_odds").alias("teacher", "belief"))
            .filter(F.abs("belief") >= log_odds_threshold)
            .select(
                "doc_id",
                (2 * student_id + (F.col("belief") > 0).cast("int")).alias("lesson"),
            )
        )
        return sample_ids(
            confident_df, settings.per_round, F.col("lesson"), f"round {round_num}"
        ).select(
            "doc_id",
            F.shiftright("stratum", 1).alias("classifier"),
            (F.col("stratum") % 2).alias("label"),
            F.lit(round_num).alias("round"),
        )


def _sample_seed_labels(
    docs: DataFrame, labels_df: DataFrame, max_docs: int
) -> DataFrame:
    """Sample round 0 labels: one row per classifier and sampled document labelled for its target."""

    def unanimous_label(target: str) -> Column:
        valid_label = F.when(F.col(target).isin(0, 1), F.col(target).cast("int"))
        return F.when(
            F.min(valid_label) == F.max(valid_label), F.min(valid_label)
        ).alias(target)

    valid_labels_df = (
        labels_df.groupBy(doc_id())
        .agg(*map(unanimous_label, TARGETS))
        .dropna("all", subset=TARGETS)
        .join(docs.select(doc_id()), "doc_id", "left_semi")
    )
    classifier_labels = F.posexplode(F.array(*(target for _, target in _CLASSIFIERS)))
    return (
        bounded_sample(materialize(valid_labels_df), max_docs)
        .select(
            "doc_id",
            classifier_labels.alias("classifier", "label"),
            F.lit(0).alias("round"),
        )
        .filter("label IS NOT NULL")
    )


def _with_features(
    labelled_df: DataFrame, docs: DataFrame, metadata_cols: tuple[str, ...]
) -> DataFrame:
    """Add each example's `features` for its classifier's view. `labelled_df` must be small."""
    inputs_df = docs.select(
        doc_id(), text_bytes(), _hash_metadata(metadata_cols).alias("tags")
    )
    views_df = (
        inputs_df.join(F.broadcast(labelled_df.select("doc_id")), "doc_id", "left_semi")
        .mapInArrow(
            _extract_view_features, "doc_id bigint, content binary, metadata binary"
        )
        .groupBy("doc_id")
        .agg(F.min(F.struct(*VIEWS)).alias("views"))
    )
    is_content_view = F.col("classifier") < len(TARGETS)
    features = F.when(is_content_view, F.col("views.content")).otherwise(
        F.col("views.metadata")
    )
    examples_df = views_df.join(F.broadcast(labelled_df), "doc_id")
    return examples_df.withColumn("features", features).drop("views")


def _hash_metadata(metadata_cols: tuple[str, ...]) -> Column:
    """Hash each metadata column's value, treating null as its own category."""
    return F.array(*(F.xxhash64(F.lit(name), name) for name in metadata_cols)).cast(
        "array<bigint>"
    )


def _log_odds(view: str, target: str) -> Column:
    return F.col("log_odds")[_CLASSIFIERS.index((view, target))]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _extract_view_features(batches: Batches) -> Batches:
    for batch in batches:
        records = list(zip(batch["text"].to_pylist(), batch["tags"].to_pylist()))
        content = pa.array(
            [content_features(doc_text).tobytes() for doc_text, _ in records],
            pa.binary(),
        )
        metadata = pa.array(
            [metadata_features(*record).tobytes() for record in records], pa.binary()
        )
        yield pa.record_batch([batch["doc_id"], content, metadata], ["doc_id", *VIEWS])


def _fit_classifier(rows: pa.Table) -> pa.Table:
    order = np.argsort(rows["doc_id"].to_numpy())
    features = [
        np.frombuffer(packed.as_buffer(), np.int32) for packed in rows["features"]
    ]
    labels = rows["label"].to_numpy()[order]
    is_seed = rows["round"].to_numpy()[order] == 0
    model = ViewClassifier.calibrated(
        TrainingExamples([features[row] for row in order], labels, is_seed)
    )
    return pa.table(
        {
            "classifier": rows["classifier"][:1],
            "features": [model.features],
            "weights": [model.weights],
            "bias": [model.bias],
            "prior": [prior_log_odds(labels[is_seed])],
        }
    )


def _score_batch(
    texts: pa.Array,
    metadata_hashes: pa.Array,
    classifiers: dict[tuple[str, str], ViewClassifier],
) -> pa.Array:
    weights = np.zeros((len(VIEWS), NUM_FEATURES, len(TARGETS)), np.float32)
    scores = np.zeros((len(texts), len(VIEWS), len(TARGETS)))
    for (view, target), classifier in classifiers.items():
        weights[VIEWS.index(view), classifier.features, TARGETS.index(target)] = (
            classifier.weights
        )
        scores[:, VIEWS.index(view), TARGETS.index(target)] = classifier.bias
    for score, doc_text, doc_hashes in zip(scores, texts, metadata_hashes.to_pylist()):
        doc_text = doc_text.as_py()
        for view, features in enumerate(
            [content_features(doc_text), metadata_features(doc_text, doc_hashes)]
        ):
            # A matrix product is much faster than `sum` for reducing a few long columns.
            score[view] += np.ones(len(features), np.float32) @ weights[view].take(
                features, axis=0
            )
    offsets = np.arange(len(texts) + 1) * len(_CLASSIFIERS)
    return pa.ListArray.from_arrays(offsets, scores.ravel())
