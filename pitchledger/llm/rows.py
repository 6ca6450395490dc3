"""Helpers to select, sample, deduplicate and join documents using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchledger.scaling.joins import fits_broadcast
from pitchledger.scaling.limits import get_shuffle_partitions
from pitchledger.scaling.scratch import materialize

# Salts are hash-partitioned, so there must be enough that every task is likely to get a few.
_SALTS_PER_TASK = 4
# Extra rows to sample so that even a very small sample is unlikely to fall short.
_OVERSAMPLE_MARGIN = 50


def doc_id() -> Column:
    """Return the `doc_id` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text().cast("binary").alias("text")


def pack_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_rows(packed_df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Expand the `pack_row` struct. Extra columns replace those of the same name or are appended."""
    field_names = packed_df.schema["row"].dataType.names
    row_cols = [
        extra_cols.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in field_names
    ]
    return packed_df.select(
        *row_cols, *(column.alias(name) for name, column in extra_cols.items())
    )


def uniform_draw(seed: str) -> Column:
    """Hash `seed` and `doc_id` to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id()), 11) / 2.0**53


def bounded_sample(
    docs: DataFrame, max_rows: int, stratum_col: str | None = None
) -> DataFrame:
    """Sample up to `max_rows` rows with distinct ids, per value of `stratum_col` if given.

    The caller must ensure that `stratum_col` has no nulls and low cardinality.
    """
    sampled_ids = sample_ids(
        docs, max_rows, F.col(stratum_col) if stratum_col else F.lit("all"), "sample"
    )
    return deduplicate_by_id(
        docs.join(F.broadcast(sampled_ids.select("doc_id")), "doc_id", "left_semi")
    )


def sample_ids(df: DataFrame, max_ids: int, stratum: Column, seed: str) -> DataFrame:
    """Sample up to `max_ids` ids per value of a low-cardinality `stratum` from a materialized `df`."""
    ids = df.select(
        doc_id(), stratum.alias("stratum"), uniform_draw(seed).alias("draw")
    )
    ids = ids.filter("doc_id IS NOT NULL")
    # Counting rows instead of distinct ids would undersample when an id is heavily duplicated.
    stratum_sizes = (
        ids.groupBy("stratum").agg(F.approx_count_distinct("doc_id")).collect()
    )
    if not stratum_sizes:
        return ids.drop("draw")
    # Prefilter to an oversampled subset so the ranking window stays small at any table size.
    oversample_size = 2 * max_ids + _OVERSAMPLE_MARGIN
    fractions = F.create_map(
        *(
            F.lit(x)
            for name, size in stratum_sizes
            for x in (name, oversample_size / size)
        )
    )
    rank = F.row_number().over(Window.partitionBy("stratum").orderBy("draw", "doc_id"))
    candidates = (
        ids.filter(F.col("draw") < fractions[F.col("stratum")])
        .distinct()
        .withColumn("rank", rank)
    )
    return candidates.filter(F.col("rank") <= max_ids).select("doc_id", "stratum")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`, chosen deterministically. Requires a shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy(F.hash(F.to_json("row")))
    )
    return unpack_rows(
        docs.select(pack_row()).withColumn("rank", rank).filter("rank = 1")
    )


def deduplicate_if_needed(docs: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id` only if there are duplicate ids, to avoid shuffling full rows."""
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    return deduplicate_by_id(docs) if duplicate_ids.count() else docs


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `excluded_df`."""
    ids = materialize(excluded_df.select("doc_id"))
    return unpack_rows(
        join_with_auto_broadcast(
            docs.select(doc_id(), pack_row()), ids, ["doc_id"], "left_anti"
        )
    )


def join_with_auto_broadcast(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows to a materialized lookup table of primitive columns, on non-skewed join keys.

    The lookup table is broadcast if it is small enough, which avoids shuffling `df`. Otherwise a
    shuffle hash join is used to avoid a sort. Null keys match each other.
    """
    hint = "broadcast" if fits_broadcast(lookup_df) else "shuffle_hash"
    return _join_null_safe(df, lookup_df.hint(hint), keys, how)


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "left"
) -> DataFrame:
    """Join narrow rows with a possibly skewed key to a materialized lookup table with few rows per key.

    If the lookup table is too large to broadcast, `df` is salted with a hash of the `salt_by` column.
    Lookup rows are replicated for each distinct (key, salt) pair in `df`, a bounded number per key,
    and the two sides are then joined on key and salt.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
