"""Estimate each document's domain probabilities, using only DataFrame operations.

The classifier is multinomial naive Bayes over hashed words, trained with one aggregation and
applied with one broadcast join. A document's word weights are summed map-side, before the shuffle.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchledger.llm.rows import bounded_sample, doc_id, text
from pitchledger.scaling.limits import get_shuffle_partitions
from pitchledger.scaling.scratch import materialize

# These limits cap the broadcast weights table at 64 MiB of numeric data.
WORD_BUCKETS, MOST_DOMAINS = 2**17, 64
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model with sorted domains, log priors and log likelihoods per word bucket."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, domain_col: str, per_domain: int = 5_000
    ) -> Self:
        """Train on up to `per_domain` documents per domain, ignoring rows with a null `domain_col`.

        Priors are the domain proportions across all labelled rows.
        """
        rows = labelled_docs.select(
            doc_id(), text(), F.col(domain_col).cast("string").alias("domain")
        )
        rows = rows.filter("domain IS NOT NULL")
        doc_counts = dict(rows.groupBy("domain").count().take(MOST_DOMAINS + 1))
        if len(doc_counts) > MOST_DOMAINS:
            raise ValueError(f"{domain_col} has more than {MOST_DOMAINS} values")
        domains = sorted(doc_counts)

        sample = bounded_sample(rows, per_domain, "domain")
        words = _word_buckets(
            sample.repartition(get_shuffle_partitions(rows.sparkSession), "doc_id")
        )
        count_exprs = [
            F.count_if(F.col("domain") == d).alias(f"w{i}")
            for i, d in enumerate(domains)
        ]
        bucket_counts = materialize(
            words.filter("bucket IS NOT NULL")
            .groupBy("bucket")
            .agg(F.count("*"), *count_exprs)
        )
        weight_cols = [f"w{i}" for i in range(len(domains))]
        n_buckets, *word_totals = bucket_counts.agg(
            F.count("*"), *map(F.sum, weight_cols)
        ).first()
        weights = [
            F.log(
                (F.col(name) + _SMOOTHING) / ((total or 0) + _SMOOTHING * n_buckets)
            ).alias(name)
            for name, total in zip(weight_cols, word_totals)
        ]
        log_priors = [
            math.log(doc_counts[name] / sum(doc_counts.values())) for name in domains
        ]
        return cls(domains, log_priors, bucket_counts.select("bucket", *weights))

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier saved by `write`."""
        domains, log_priors = spark.read.parquet(f"{path}/parameters").first()
        return cls(domains, log_priors, spark.read.parquet(f"{path}/weights"))

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as Parquet under a new path."""
        self.weights.write.parquet(f"{path}/weights")
        parameters = spark.range(1).select(
            F.lit(self.domains).cast("array<string>").alias("domains"),
            F.lit(self.log_priors).cast("array<double>").alias("log_priors"),
        )
        parameters.coalesce(1).write.parquet(f"{path}/parameters")

    def memberships(self, docs: DataFrame, max_effective_tokens: int = 16) -> DataFrame:
        """Return `doc_id`, `n_tokens` and a `posterior` array, in `domains` order, for each id.

        Tokens are split on whitespace. Naive Bayes becomes overconfident on long texts, so log
        likelihoods are scaled to at most `max_effective_tokens` times the per-token mean, which
        keeps soft assignments for mixed-domain texts. A text with no known words gets the priors.
        Rows with the same id are treated as one document.
        """
        domain_indices = range(len(self.domains))
        log_likelihoods = (
            _word_buckets(docs.select(doc_id(), text()))
            .join(F.broadcast(self.weights), "bucket", "left")
            .groupBy("doc_id")
            .agg(
                F.count("bucket").alias("n_tokens"),
                *(
                    F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"w{i}")
                    for i in domain_indices
                ),
            )
        )
        damping = max_effective_tokens / F.greatest(
            "n_tokens", F.lit(max_effective_tokens)
        )
        scores = [self.log_priors[i] + damping * F.col(f"w{i}") for i in domain_indices]
        scored = log_likelihoods.withColumn(
            "scores", F.array(*scores).cast("array<double>")
        )
        exp_scores = [
            F.exp(F.col("scores")[i] - F.array_max("scores")) for i in domain_indices
        ]
        scored = scored.withColumn("all_odds", reduce(add, exp_scores, F.lit(0.0)))
        posterior = F.array(
            *(exp_score / F.col("all_odds") for exp_score in exp_scores)
        ).cast("array<double>")
        return scored.select("doc_id", "n_tokens", posterior.alias("posterior"))


def _word_buckets(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per word, with its hash `bucket`.

    Every document produces at least one row. Empty tokens get a null `bucket`.
    """
    words = docs.withColumn("word", F.explode(F.split(F.lower("text"), r"\s+")))
    bucket = F.when(
        F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))
    )
    return words.withColumn("bucket", bucket).drop("text", "word")
