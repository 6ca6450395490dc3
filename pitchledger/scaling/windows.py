"""Skew-aware window functions that spread a hot key across multiple tasks.

Without hot keys, each uses a single plain window. With hot keys, the rows are still shuffled once:
the window runs per slice, and a few summary rows per slice supply the state of preceding slices.
Keys must be non-null, and the order columns must be unique within a key.
"""

from collections.abc import Callable, Mapping, Sequence
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pitchledger.scaling.slices import PERIOD, SLICE, plan_slices
from pitchledger.sources.reports import create_report_df


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed by merging partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Return a running sum aggregate, which is null for an empty frame."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Return a running maximum aggregate, which ignores nulls and is null for an empty frame."""
    return RunningAggregate(value, F.max, F.greatest)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, reducing before the shuffle. Supports batch and streaming."""
    if not df.isStreaming:
        return last_n_per_key(df, keys, order_by, 1)
    # Streaming does not support ranking windows. max_by is slower but works with the state store.
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)


def last_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last `n` rows per key. Spark also applies this limit before the shuffle."""
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    ranked_df = df.withColumn("_age", F.row_number().over(window))
    return ranked_df.filter(F.col("_age") <= n).drop("_age")


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add the window columns from `build_columns`, which may read up to `lookback` prior rows."""
    slice_plan = plan_slices(df, keys, order_by)
    if slice_plan is None:
        return df.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order_by))
        )

    # Slices are never empty, so the tails of the previous `lookback` slices cover all needed rows.
    tails_df = last_n_per_key(
        slice_plan.assign(df, hot_only=True), [*keys, SLICE], order_by, lookback
    )
    next_slices = F.explode(F.sequence(F.col(SLICE) + 1, F.col(SLICE) + lookback))
    overlap_df = tails_df.select(
        *df.columns, next_slices.alias(SLICE), F.lit(False).alias("_own")
    )
    sliced_df = slice_plan.assign(df).withColumn("_own", F.lit(True))
    window = Window.partitionBy(*keys, SLICE).orderBy(*order_by)
    return (
        sliced_df.unionByName(overlap_df)
        .withColumns(build_columns(window))
        .filter("_own")
        .drop("_own", SLICE)
    )


def with_prior_day_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add per-key aggregates over strictly earlier days. `order_by` must start with the date."""

    def build_prior_day_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(F.unix_date(order_by[0]))
        window = window.rangeBetween(Window.unboundedPreceding, -1)
        return {
            name: agg.aggregate(agg.value).over(window)
            for name, agg in aggregates.items()
        }

    slice_plan = plan_slices(df, keys, order_by)
    if slice_plan is None:
        return df.withColumns(build_prior_day_columns(*keys))

    # A period either fits in one slice or is a single day, whose rows do not depend on each other.
    period_aggs_df = (
        slice_plan.assign(df, hot_only=True, periods=True)
        .groupBy(*keys, PERIOD)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    prior_window = _preceding_rows_window(keys, PERIOD)
    prior_aggs_df = period_aggs_df.select(
        *keys,
        PERIOD,
        F.struct(
            *(
                agg.aggregate(name).over(prior_window).alias(name)
                for name, agg in aggregates.items()
            )
        ).alias("_carried"),
    )
    partial_df = slice_plan.assign(df, periods=True).withColumns(
        build_prior_day_columns(*keys, PERIOD, SLICE)
    )
    merged_cols = {
        name: agg.merge(F.col("_carried")[name], F.col(name))
        for name, agg in aggregates.items()
    }
    joined_df = partial_df.join(F.broadcast(prior_aggs_df), [*keys, PERIOD], "left")
    return joined_df.withColumns(merged_cols).drop("_carried", PERIOD, SLICE)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each key."""

    def row_number_over(*partition_cols: str) -> Column:
        return (
            F.row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            .cast("bigint")
        )

    slice_plan = plan_slices(df, keys, order_by)
    if slice_plan is None:
        return df.withColumn(output_col, row_number_over(*keys))

    slice_counts_df = slice_plan.assign(df, hot_only=True).groupBy(*keys, SLICE).count()
    offset = F.sum("count").over(_preceding_rows_window(keys, SLICE))
    offsets_df = slice_counts_df.select(*keys, SLICE, offset.alias("_offset"))
    numbered_df = slice_plan.assign(df).withColumn(
        output_col, row_number_over(*keys, SLICE)
    )
    joined_df = numbered_df.join(
        F.broadcast(offsets_df), [*keys, SLICE], "left"
    ).fillna(0, ["_offset"])
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_offset")).drop(
        "_offset", SLICE
    )


def totals_before_each_day(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Given one row of integer totals per day, replace each total with its sum over earlier days.

    The window is partitioned by year. Yearly totals (at most one row per calendar year) are
    collected to the driver and broadcast as cumulative offsets, avoiding an unpartitioned window.
    """
    value_cols = [name for name in daily_df.columns if name != date_col]
    year_col = F.year(date_col).alias("_year")
    yearly_totals = sorted(
        daily_df.groupBy(year_col).agg(*map(F.sum, value_cols)).collect()
    )
    offset_rows = []
    running_totals = [0] * len(value_cols)
    for year, *totals in yearly_totals:
        offset_rows.append((year, *running_totals))
        running_totals = list(map(add, running_totals, totals))
    offset_schema = {
        "_year": "int",
        **{f"_opening_{name}": "bigint" for name in value_cols},
    }
    offsets_df = F.broadcast(
        create_report_df(daily_df.sparkSession, offset_rows, offset_schema)
    )

    def sum_prior_days(name: str) -> Column:
        year_to_date = F.sum(name).over(_preceding_rows_window(["_year"], date_col))
        return (F.col(f"_opening_{name}") + F.coalesce(year_to_date, F.lit(0))).alias(
            name
        )

    return (
        daily_df.select("*", year_col)
        .join(offsets_df, "_year")
        .select(date_col, *map(sum_prior_days, value_cols))
    )


def _preceding_rows_window(keys: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
