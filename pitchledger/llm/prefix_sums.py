"""Compute global prefix sums in `doc_id` order without a single-partition window.

Rows are range-partitioned by id. One small aggregation computes the partition totals, which are
accumulated into offsets, and each partition adds its offset to its local running total. Rows with
duplicate or null ids are ordered by size and may span a partition boundary.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchledger.scaling.limits import get_shuffle_partitions

# These limit the data collected to the driver: the boundary sample and the partition totals.
MAX_PARTITIONS = 100_000
_SAMPLES_PER_PARTITION = 32

# A partition's inclusive lower bound, as (doc_id, size).
Boundary = tuple[int | None, int]


@dataclass(frozen=True)
class PrefixSums:
    """Range partition boundaries, with the cumulative row count and size before each partition."""

    size: str
    cuts: list[Boundary]
    rows_before: list[int]
    size_before: list[int]

    @classmethod
    def of(cls, df: DataFrame, size: str, partition_size: int) -> Self:
        """Compute partition boundaries and offsets for a materialized DataFrame.

        `df` must have a `doc_id` and a positive `size` column. Boundaries come from a size-weighted
        sample, so that no partition greatly exceeds `partition_size`. They do not affect the sums.
        """
        total_size = df.agg(F.sum(size)).first()[0] or 1
        target_partitions = max(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(total_size / partition_size),
        )
        num_partitions = min(target_partitions, MAX_PARTITIONS)
        sample_probability = F.col(size) * (
            _SAMPLES_PER_PARTITION * num_partitions / total_size
        )
        sample = (
            df.select("doc_id", size).filter(F.rand(0) < sample_probability).toArrow()
        )
        boundaries = _quantile_boundaries(sample, num_partitions)

        by_partition = _with_partition_index(df, size, boundaries).groupBy("part")
        totals = by_partition.agg(F.count("*"), F.sum(size)).collect()
        counts = [0] * (len(boundaries) + 1)
        sizes = [0] * (len(boundaries) + 1)
        for partition_id, count, size_sum in totals:
            counts[partition_id], sizes[partition_id] = count, size_sum
        return cls(size, boundaries, [0, *accumulate(counts)], [0, *accumulate(sizes)])

    @property
    def total(self) -> int:
        """The total size of all rows."""
        return self.size_before[-1]

    def attach(self, df: DataFrame, tiebreak_col: str) -> DataFrame:
        """Range-partition and sort `df`, then add the prefix sum columns.

        `df` must hold the rows passed to `of`, and may have extra columns. `position` is the
        zero-based global row index, `start` is the total size of the preceding rows, and `part` is
        the partition index. Rows with the same id and size are ordered by `tiebreak_col`.
        """
        window = Window.partitionBy("part").orderBy("doc_id", self.size, tiebreak_col)
        running_total = F.sum(self.size).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        row_offset = constant_array(self.rows_before)[F.col("part")]
        size_offset = constant_array(self.size_before)[F.col("part")]
        return (
            _with_partition_index(df, self.size, self.cuts)
            .repartitionById(len(self.cuts) + 1, "part")
            .withColumn("position", row_offset + F.row_number().over(window) - 1)
            .withColumn("start", size_offset + running_total - F.col(self.size))
        )


def constant_array(values: Iterable[int | None]) -> Column:
    """Build a non-empty bigint array from a single literal, avoiding one expression per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").try_cast("array<bigint>")


def _quantile_boundaries(sample: pa.Table, num_partitions: int) -> list[Boundary]:
    """Return deduplicated boundaries at evenly spaced quantiles of the sample."""
    sort_keys = [(name, "ascending") for name in ["has_id", *sample.column_names]]
    ids, sizes, _ = (
        sample.append_column("has_id", sample[0].is_valid()).sort_by(sort_keys).columns
    )
    indices = (len(sample) * n // num_partitions for n in range(num_partitions))
    return list(dict.fromkeys((ids[i].as_py(), sizes[i].as_py()) for i in indices if i))


def _with_partition_index(
    df: DataFrame, size: str, boundaries: list[Boundary]
) -> DataFrame:
    """Add `part`, the number of boundaries at or before the row, via an unrolled binary search."""
    ids, sizes = (
        constant_array(boundary[field] for boundary in boundaries) for field in range(2)
    )
    partition_id = F.col("part")
    df = df.withColumn("part", F.lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        index = partition_id + 2**bit - 1
        boundary = F.struct(
            F.get(ids, index).alias("doc_id"), F.get(sizes, index).alias(size)
        )
        is_at_or_after = (index < len(boundaries)) & (
            boundary <= F.struct("doc_id", size)
        )
        df = df.withColumn(
            "part",
            F.when(is_at_or_after, partition_id + 2**bit).otherwise(partition_id),
        )
    return df
