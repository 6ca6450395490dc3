"""Joins that choose a strategy from measured table sizes and salt hot keys to handle skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.scaling.limits import BROADCAST_BYTES
from pitchledger.scaling.slices import LAST_SLICE, SLICE, plan_slices

_ROW_OVERHEAD_BYTES, _FIELD_BYTES = 32, 8


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast. Nested columns are not supported."""
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)).cast(
        "bigint"
    )
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif "<" in dtype:
            raise TypeError(f"cannot measure the nested column {name}")
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= BROADCAST_BYTES.of(df.sparkSession)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one row per key: broadcast if small enough, otherwise salted.

    `lookup_df` is scanned once to measure it, so it should be materialized or cheap to compute.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join a lookup table with few rows per key, salting the hot keys of `df` across tasks.

    Only lookup rows with hot keys are replicated, once per slice. No slice is empty, so every
    replica is matched and full outer joins are also correct. Rows with equal `spread_by` values
    (all columns by default) get the same salt, so aggregate heavily duplicated rows before joining.
    """
    return plan_salted_join(df, keys, spread_by or df.columns, how)(df, lookup_df)


def plan_salted_join(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], how: str = "left"
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Detect hot keys once and return a reusable salted join for `df`, which may gain columns."""
    salt = F.xxhash64(*spread_by)
    slice_plan = plan_slices(df.withColumn("_salt", salt), keys, ["_salt"])

    def join(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if slice_plan is None:
            return df.join(lookup_df, list(keys), how)
        slice_ids = F.explode(F.sequence(F.lit(0), LAST_SLICE))
        replicated_df = slice_plan.with_last_slice(lookup_df).withColumn(
            SLICE, slice_ids
        )
        joined = slice_plan.assign(df.withColumn("_salt", salt)).join(
            replicated_df, [*keys, SLICE], how
        )
        return joined.drop("_salt", SLICE, LAST_SLICE)

    return join


def join_one_to_one(
    df: DataFrame, narrow_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Join each of `narrow_dfs` to `df`, where every input has one row per value of `key`.

    All inputs scale together, so none is broadcast. Sort-merge joins reuse one partitioning and one
    sort of the wide rows, and unlike a hash table, a sort can spill to disk.
    """
    for narrow_df in narrow_dfs:
        df = df.join(narrow_df.hint("merge"), key)
    return df


def prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the keys in `keys_df` with a broadcast semi join, to reduce a later shuffle.

    This is only an optimization: if `keys_df` is too large to broadcast, all rows are kept.
    """
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_semi")
    return df
