"""Range partitioning of hot keys into consecutive slices that separate tasks can process.

As in Spark's own range partitioning, a bounded sample is used only to choose the boundaries. Every
row is assigned to exactly one slice, and keys that are not hot stay unsplit in slice 0.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.scaling.limits import HOT_KEY_ROWS, get_shuffle_partitions

SLICE = "_slice"
LAST_SLICE = "_last_slice"
PERIOD = "_period"
_BOUNDARIES_COLUMN = "_cuts"

# These two limit the size of the sample, the boundary table, and any table with one row per slice.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32
# Slices are hash-partitioned, so they must be small enough for one task to handle several.
_SLICES_PER_TASK = 4
_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SlicePlan:
    """The slice boundaries of each hot key, as a sorted array of `order` column values.

    Every boundary comes from an actual row and has rows before it, so no slice is empty.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame
    most_cuts: int

    def assign(
        self, df: DataFrame, hot_only: bool = False, periods: bool = False
    ) -> DataFrame:
        """Add `SLICE`, the zero-based slice index in each key's sort order.

        With `periods`, also add `PERIOD`, which increases with the first order column only. Each
        boundary value is a separate period, as is each range between two boundary values.
        """
        columns = [*df.columns, SLICE]
        df = df.join(
            F.broadcast(self.cuts), list(self.keys), "inner" if hot_only else "left"
        )
        sort_key = F.struct(*self.order)
        df = self._count_cuts(df, SLICE, lambda boundary: boundary <= sort_key)
        if periods:
            first_col = self.order[0]
            df = self._count_cuts(
                df, "_below", lambda boundary: boundary[first_col] < F.col(first_col)
            )
            df = self._count_cuts(
                df, "_up_to", lambda boundary: boundary[first_col] <= F.col(first_col)
            )
            columns.append((F.col("_below") + F.col("_up_to")).alias(PERIOD))
        return df.select(*columns)

    def with_last_slice(self, df: DataFrame) -> DataFrame:
        """Add `LAST_SLICE`, the index of the key's last slice, which is 0 unless the key is hot."""
        hot_keys = self.cuts.select(
            *self.keys, F.size(_BOUNDARIES_COLUMN).alias(LAST_SLICE)
        )
        return df.join(F.broadcast(hot_keys), list(self.keys), "left").fillna(
            0, [LAST_SLICE]
        )

    def _count_cuts(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Count matching boundaries by binary search, unrolled to compile into the join stage."""
        count = F.col(output_col)
        df = df.withColumn(output_col, F.lit(0))
        for bit in reversed(range(self.most_cuts.bit_length())):
            candidate = count + 2**bit
            next_count = F.when(
                predicate(F.get(_BOUNDARIES_COLUMN, candidate - 1)), candidate
            ).otherwise(count)
            df = df.withColumn(output_col, next_count)
        return df


def plan_slices(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_rows: int | None = None,
    row_count: int | None = None,
    may_grow: bool = True,
) -> SlicePlan | None:
    """Detect hot keys and compute their slice boundaries. Return None if there are no hot keys.

    A key is hot if it alone would fill a typical shuffle partition or, when `slice_rows` is given,
    two slices of that size. `df` is scanned up to twice, so it should be materialized.

    The slice size is increased if the table would exceed `MAX_SLICES`. Callers whose results depend
    on the boundaries can pass `may_grow=False` to get a `ValueError` instead.
    """
    spark = df.sparkSession
    total_rows = df.count() if row_count is None else row_count
    min_slices = 2
    if slice_rows is None:
        task_rows = max(
            HOT_KEY_ROWS.of(spark), total_rows // get_shuffle_partitions(spark)
        )
        slice_rows = task_rows // _SLICES_PER_TASK
        min_slices = _SLICES_PER_TASK
    min_slice_rows = max(math.ceil(total_rows / MAX_SLICES), 1)
    if slice_rows < min_slice_rows and not may_grow:
        raise ValueError(
            f"{total_rows} rows need slices of at least {min_slice_rows}, not {slice_rows}"
        )
    slice_rows = max(slice_rows, min_slice_rows)
    if total_rows < min_slices * slice_rows:
        return None

    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    # Hash-based sampling gives the same boundaries regardless of the physical data layout.
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*order), 11) / 2.0**53
    samples = (
        df.filter(normalized_hash < samples_per_slice / slice_rows)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_set(F.struct(*order))).alias("_sample"))
    )
    sample = F.col("_sample")
    sample_size = F.size("_sample").cast("bigint")
    num_slices = (sample_size / samples_per_slice).cast("int")
    boundaries = F.transform(
        F.sequence(F.lit(1), num_slices - 1),
        lambda i: sample[(i * sample_size / num_slices).cast("int")],
    )
    hot_keys = (
        samples.filter(num_slices >= min_slices)
        .select(*keys, boundaries.alias(_BOUNDARIES_COLUMN))
        .toArrow()
    )
    if not hot_keys.num_rows:
        return None
    max_boundaries = pc.max(pc.list_value_length(hot_keys[_BOUNDARIES_COLUMN])).as_py()
    _log.info(
        "cutting %d hot values of %s into up to %d slices",
        len(hot_keys),
        keys,
        max_boundaries + 1,
    )
    return SlicePlan(keys, order, spark.createDataFrame(hot_keys), max_boundaries)
