"""Train/test splits and balanced class weights for matches."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from pitchledger.schema import DRAW, FEATURES, OUTCOMES


@dataclass(frozen=True)
class Period:
    """An inclusive date range from `start` to `end`."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the period starts on {self.start}, after its end on {self.end}"
            )

    def holds_match(self) -> Column:
        """Return a predicate for matches played in this period."""
        start_date, end_date = (
            F.lit(day.isoformat()).cast("date") for day in (self.start, self.end)
        )
        return F.col("formated_date").between(start_date, end_date)

    def holds_record(self) -> Column:
        """Like `holds_match`, but on a valid record's raw `date` string to allow filter pushdown."""
        return F.col("date").between(self.start.isoformat(), self.end.isoformat())

    def cut_before(self, split_date: date) -> tuple[Self, Self]:
        """Split into two periods, with the second starting on `split_date`."""
        return replace(self, end=split_date - timedelta(days=1)), replace(
            self, start=split_date
        )

    def require_apart_from(self, other: Self) -> None:
        """Raise if the periods overlap, which would leak training data into the test set."""
        if self.start <= other.end and other.start <= self.end:
            raise ValueError("the training and test periods overlap")


TRAINING_PERIOD = Period(date(1872, 11, 30), date(2024, 12, 31))
TEST_PERIOD = Period(date(2025, 1, 1), date(2026, 12, 31))
SEED = 42


def split_by_date(
    features_df: DataFrame,
    train_period: Period = TRAINING_PERIOD,
    test_period: Period = TEST_PERIOD,
) -> DataFrame:
    """Return features and labels for both periods, excluding draws from the test split."""
    train_period.require_apart_from(test_period)
    is_test = test_period.holds_match() & (F.col("match_result") != DRAW)
    split = F.when(is_test, "test").otherwise("train").alias("split")
    filtered = features_df.filter(train_period.holds_match() | is_test)
    return filtered.select("row_id", split, "formated_date", *FEATURES, "match_result")


def split_at_random(
    matches: DataFrame, test_fraction: float = 0.25, seed: int = SEED
) -> DataFrame:
    """Add a `split` column: `test` with probability `test_fraction`, otherwise `train`."""
    return matches.withColumn(
        "split",
        F.when(deterministic_uniform(seed) < test_fraction, "test").otherwise("train"),
    )


def with_fold(matches: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add `fold_no`, sampled uniformly from 1 to `num_folds`."""
    return matches.withColumn(
        "fold_no", (deterministic_uniform(seed) * num_folds).cast("int") + 1
    )


def deterministic_uniform(seed: int) -> Column:
    """Return a uniform value in [0, 1) that depends only on `row_id` and the seed.

    Unlike `rand`, it is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_id"), 11) / 2.0**53


def balanced_weights(matches: DataFrame) -> DataFrame:
    """Compute a `sample_weight` per observed outcome so all classes have equal total weight."""
    counts = [F.count_if(F.col("match_result") == code) for code in OUTCOMES]
    num_classes = sum((count > 0).cast("int") for count in counts)
    weight_structs = [
        F.struct(
            F.lit(code).alias("match_result"),
            count.alias("match_count"),
            F.try_divide(sum(counts), num_classes * count).alias("sample_weight"),
        )
        for code, count in zip(OUTCOMES, counts)
    ]
    outcomes = matches.agg(F.array(*weight_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return outcomes.filter(F.col("match_count") > 0)


def weight_column(weights: Iterable[Row]) -> Column:
    """Build a per-match weight column from the rows of `balanced_weights` (at most three)."""
    weight_by_outcome = {row["match_result"]: row["sample_weight"] for row in weights}
    return F.lit([weight_by_outcome.get(code, 0.0) for code in OUTCOMES])[
        F.col("match_result")
    ]
