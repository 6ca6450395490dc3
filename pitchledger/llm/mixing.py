"""Resample a corpus to target domain weights using only DataFrame operations.

Domain membership is soft, so domains cannot be scaled independently. Instead, each document gets a
sampling rate r, its expected number of copies, such that for every domain

    sum over documents of r * tokens * posterior  =  weight * budget.

The rates minimize the squared errors of these equations by projected gradient descent. Each step is
one aggregation over a narrow table, and only one total per domain is collected to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.domains import DomainClassifier
from pitchledger.llm.rows import (
    doc_id,
    join_with_auto_broadcast,
    uniform_draw,
    unpack_rows,
    pack_row,
)
from pitchledger.scaling.scratch import RollingTable

# Checkpoint interval for the rates. Steps since the last checkpoint are replayed from a literal.
_STEPS_PER_WRITE = 8
# Fraction of the scarcest domain that the default budget targets. 100% is infeasible, since some of
# its tokens are in documents that belong mostly to other domains.
_REACHABLE_FRACTION = 0.98
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MixtureConfig:
    """Target domain mixture and optimizer settings.

    `weights` are relative. Classifier domains missing from `weights` get weight 0, and domains
    absent from the corpus are ignored. `max_rate` caps the expected number of copies per document.
    `tokens` is the token budget; it defaults to the corpus size, capped by what `max_rate` allows.
    Gradient descent stops when a step changes no total by more than `tolerance` times the budget.
    """

    weights: Mapping[str, float]
    max_rate: float = 4.0
    tokens: float | None = None
    tolerance: float = 1e-5
    most_steps: int = 200

    def __post_init__(self) -> None:
        if not all(0 <= weight < math.inf for weight in self.weights.values()):
            raise ValueError("weights must be finite and not negative")
        if self.max_rate <= 0:
            raise ValueError("max_rate must be positive")


def compute_sampling_rates(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, most likely `domain`, `posteriors`, `rate` and `copies` per id.

    `copies` is the rate after unbiased stochastic rounding, seeded by the id. Rows with the same id
    are aggregated and share a rate. A document with no tokens contributes to no domain and gets
    rate 0. If the corpus has none of the weighted domains, optimization is skipped and the other
    rates stay at 1 (capped at `max_rate`). Infeasible targets are matched as closely as possible.
    """
    table = RollingTable()
    initial_rate = F.when(F.col("n_tokens") > 0, min(1.0, config.max_rate)).otherwise(
        0.0
    )
    rates_df = table.advance(
        classifier.memberships(docs).withColumn("rate", initial_rate)
    )
    if classifier.domains:
        rates_df = _fit_rates(rates_df, table, classifier.domains, config)

    domain_names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    top_domain_index = (
        F.array_position("posterior", F.array_max("posterior")).cast("int") - 1
    )
    return rates_df.select(
        "doc_id",
        "n_tokens",
        F.get(domain_names, top_domain_index).alias("domain"),
        F.map_from_arrays(domain_names, "posterior").alias("posteriors"),
        "rate",
        F.floor(F.col("rate") + uniform_draw("mixing")).alias("copies"),
    )


def resample_to_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Drop, keep or replicate each row according to its `copies` from `compute_sampling_rates`."""
    rates_df = compute_sampling_rates(docs, classifier, config)
    changed_df = rates_df.filter("copies <> 1").select("doc_id", "copies")
    joined_df = join_with_auto_broadcast(
        docs.select(doc_id(), pack_row()), changed_df, ["doc_id"], "left"
    )
    num_copies = F.coalesce("copies", F.lit(1)).cast("int")
    return unpack_rows(
        joined_df.select("row", F.explode(F.array_repeat(F.lit(0), num_copies)))
    )


def _fit_rates(
    rates_df: DataFrame,
    table: RollingTable,
    domains: Sequence[str],
    config: MixtureConfig,
) -> DataFrame:
    """Fit the sampling rates by projected gradient descent.

    Each domain's squared error is divided by its available tokens, and each document's gradient by
    its token count. Since posteriors sum to 1, the curvature is at most 1 and step size 1 is safe.
    """
    available_tokens = _domain_totals(rates_df, F.lit(1.0), len(domains))
    targets = _target_token_counts(domains, available_tokens, config)
    if targets is None:
        return rates_df

    steps, rate = [], F.col("rate")
    totals, abs_tolerance = _domain_totals(
        rates_df, rate, len(domains)
    ), config.tolerance * sum(targets)
    for _ in range(config.most_steps):
        if len(steps) == _STEPS_PER_WRITE:
            steps = []
            rates_df = table.advance(rates_df.withColumn("rate", rate))
        steps.append(
            [
                (total - target) / (n or 1)
                for total, target, n in zip(totals, targets, available_tokens)
            ]
        )
        rate = _rate_after_steps(steps, config.max_rate)
        previous_totals, totals = totals, _domain_totals(rates_df, rate, len(domains))
        if _max_abs_diff(totals, previous_totals) <= abs_tolerance:
            break
    if _max_abs_diff(totals, targets) > 0.01 * sum(targets):
        _log.warning(
            "the tokens of %s come to %s instead of %s", domains, totals, targets
        )
    return rates_df.withColumn("rate", rate)


def _target_token_counts(
    domains: Sequence[str], available_tokens: Sequence[float], config: MixtureConfig
) -> list[float] | None:
    """Return the target token count per domain, or None if no weighted domain has any tokens."""
    weights = [
        config.weights.get(domain, 0) if n >= 1 else 0
        for domain, n in zip(domains, available_tokens)
    ]
    if not any(weights):
        return None
    shares = [weight / sum(weights) for weight in weights]
    budget = config.tokens
    if budget is None:
        bottleneck_budget = min(
            tokens / share for tokens, share in zip(available_tokens, shares) if share
        )
        budget = min(
            sum(available_tokens),
            _REACHABLE_FRACTION * config.max_rate * bottleneck_budget,
        )
    return [share * budget for share in shares]


def _rate_after_steps(steps: Sequence[Sequence[float]], max_rate: float) -> Column:
    """Apply gradient steps to the stored rate. Each step holds the per-domain relative errors."""

    def apply_step(rate: Column, errors: Column) -> Column:
        gradient = reduce(
            add, (F.col("posterior")[i] * errors[i] for i in range(len(steps[0])))
        )
        return F.least(F.greatest(rate - gradient, F.lit(0.0)), F.lit(float(max_rate)))

    error_history = F.array(*(F.array(*map(F.lit, errors)) for errors in steps))
    updated_rate = F.aggregate(error_history, F.col("rate"), apply_step)
    return F.when(F.col("n_tokens") > 0, updated_rate).otherwise(0.0)


def _domain_totals(rates_df: DataFrame, rate: Column, num_domains: int) -> list[float]:
    expected_tokens_df = rates_df.select(
        (rate * F.col("n_tokens")).alias("tokens"), "posterior"
    )
    sums = (F.sum(F.col("tokens") * F.col("posterior")[i]) for i in range(num_domains))
    return [total or 0.0 for total in expected_tokens_df.agg(*sums).first()]


def _max_abs_diff(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))
