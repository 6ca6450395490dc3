"""Find exact duplicate texts with an extendible hash index, using only DataFrame operations.

The index (Fagin, Nievergelt, Pippenger and Strong, 1979) is stored in two Parquet tables:

- `directory` maps the leading bits of a text's hash key, its *slot*, to a *bucket*, which is a
  key range identified by its first key. An overflowing bucket is split in two. If it has only one
  slot, the directory is doubled first.
- `entries` has one row per distinct text. It is range-partitioned by bucket, and each task writes
  its entries in key order. Distinct texts whose keys collide form a *chain*.

Hash matches are always verified byte for byte. A text is shuffled only if another row has the same
key. Duplicates are aggregated by content before any shuffle, and each group takes a single entry.

A later crawl can be looked up in the index or added incrementally. Only indexed texts that share a
key with an incoming text are compared again, and only overflowing buckets are split.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchledger.llm.rows import (
    doc_id,
    join_with_auto_broadcast,
    join_skewed,
    text,
    exclude_ids,
    deduplicate_if_needed,
)
from pitchledger.scaling.limits import get_shuffle_partitions
from pitchledger.scaling.scratch import materialize, new_scratch_path

# Caps the size of the broadcast directory. At this depth, buckets grow instead of splitting.
MAX_DIRECTORY_BITS = 20
_BUCKETS_PER_TASK = 4
# Composite key that distinguishes rows with different texts even when ids are duplicated.
_ROW_KEY = ("doc_id", "raw_hash")
_INDEX_COLUMNS = ("key", "folded", "keep_id", "group_size")


def find_exact_duplicates(
    docs: DataFrame,
    index_path: str | None = None,
    bucket_keys: int = 100_000,
    key_bits: int = 62,
) -> DataFrame:
    """Build an index at a new `index_path` (temporary by default) and return a per-row report.

    Texts are duplicates if they are identical after ASCII lowercasing. Returns `doc_id`; `keep_id`,
    the largest id in the duplicate group; `group_size`, the group's row count; `kept`, whether
    `doc_id` equals `keep_id`; and `text_sha256`, a digest of the lowercased text for use outside
    the index. Every occurrence of a repeated row is reported and counted.

    A bucket holds up to `bucket_keys` keys of `key_bits` bits. Neither setting affects the result.
    """
    index_path = index_path or new_scratch_path(docs.sparkSession, "index")
    texts = docs.select(doc_id(), F.xxhash64(text()).alias("raw_hash"), text())
    key = _key(key_bits)
    digest = F.sha2("folded", 256).alias("text_sha256")
    hashed_rows = materialize(_folded(texts).select(*_ROW_KEY, key, digest))

    def load_texts_for_keys(keys: DataFrame) -> DataFrame:
        matched_rows = join_skewed(
            hashed_rows, keys.select("key"), "key", "doc_id", "left_semi"
        )
        matched_texts = join_with_auto_broadcast(
            texts, materialize(matched_rows.select(*_ROW_KEY)), _ROW_KEY, "left_semi"
        )
        return _folded(matched_texts).select(*_ROW_KEY, key, "folded")

    agg_exprs = _group_aggregates()
    keys = materialize(hashed_rows.groupBy("key").agg(*agg_exprs))
    verified_groups = (
        load_texts_for_keys(keys.filter("group_size > 1"))
        .groupBy("key", "folded")
        .agg(*agg_exprs)
    )
    distinct_texts = keys.filter("group_size = 1").unionByName(
        verified_groups, allowMissingColumns=True
    )
    entries = _write_index(
        distinct_texts, HashDirectory.grown(keys, bucket_keys, key_bits), index_path
    )

    # Joining on the key is enough unless it has collisions, which are resolved by comparing texts.
    shared_key_entries = entries.filter("link = 0 AND (group_size > 1 OR chained)")
    joined = join_skewed(
        hashed_rows,
        shared_key_entries.drop("bucket", "link", "folded"),
        "key",
        "doc_id",
    )
    report = _build_dedup_report(joined.filter("chained IS NOT TRUE"))
    collisions = entries.filter("chained")
    if collisions.isEmpty():
        return report
    chain_entries = collisions.select(
        "key", "keep_id", "group_size", F.col("folded").alias("linked")
    )
    resolved = join_skewed(
        load_texts_for_keys(collisions), chain_entries, "key", "doc_id"
    ).filter("folded = linked")
    return report.unionByName(
        _build_dedup_report(resolved.withColumn("text_sha256", F.sha2("folded", 256)))
    )


def drop_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Deduplicate by id, then return the rows that `find_exact_duplicates` marks as `kept`."""
    docs = deduplicate_if_needed(docs)
    return exclude_ids(docs, find_exact_duplicates(docs, index_path).filter("NOT kept"))


def look_up_in_index(
    incoming_docs: DataFrame, indexed_docs: DataFrame, index_path: str
) -> DataFrame:
    """Return each incoming row's `doc_id` and its text's indexed `keep_id`, or null if it is new.

    `indexed_docs` are the documents from which `find_exact_duplicates` built the index at
    `index_path`. Only those referenced by an incoming key are compared, byte for byte. Rows with
    the same id get the same result.
    """
    spark = incoming_docs.sparkSession
    directory = HashDirectory.read(spark, f"{index_path}/directory")
    rows = _folded(incoming_docs.select(doc_id(), text()))
    rows = rows.select("doc_id", _key(directory.key_bits), "folded")
    entries = spark.read.parquet(f"{index_path}/entries")
    candidates = _load_entries_for_keys(
        rows.select("key"), entries, indexed_docs, directory
    )
    candidates = candidates.select("key", "keep_id", F.col("folded").alias("known"))
    matches = join_skewed(
        rows, materialize(candidates), "key", "doc_id", "inner"
    ).filter("folded = known")
    matches = matches.groupBy("doc_id").agg(F.max("keep_id").alias("keep_id"))
    return join_with_auto_broadcast(
        incoming_docs.select(doc_id()), materialize(matches), ["doc_id"], "left"
    )


def extend_index(
    incoming_docs: DataFrame,
    indexed_docs: DataFrame,
    index_path: str,
    output_path: str,
    bucket_keys: int = 100_000,
) -> None:
    """Merge `incoming_docs` with the index of `indexed_docs` and write the result to `output_path`.

    The entries match what `find_exact_duplicates` would write for the union of both tables, so a
    row present in both counts twice. The existing index at `index_path` is not modified and stays
    readable throughout.
    """
    spark = incoming_docs.sparkSession
    directory = HashDirectory.read(spark, f"{index_path}/directory")
    entries = spark.read.parquet(f"{index_path}/entries")
    rows = _folded(incoming_docs.select(doc_id(), text()))
    new_entries = materialize(
        rows.groupBy(_key(directory.key_bits), "folded").agg(*_group_aggregates())
    )
    merged = (
        _load_entries_for_keys(
            new_entries.select("key"), entries, indexed_docs, directory
        )
        .unionByName(new_entries)
        .groupBy("key", "folded")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    unchanged = entries.join(new_entries.select("key"), "key", "left_anti").select(
        *_INDEX_COLUMNS
    )
    keys = materialize(
        entries.select("key").union(new_entries.select("key")).distinct()
    )
    _write_index(
        unchanged.unionByName(merged), directory.holding(keys, bucket_keys), output_path
    )


@dataclass(frozen=True)
class HashDirectory:
    """Maps each of 2 ** `depth` slots to a `bucket` and that bucket's `local_depth`."""

    slots: DataFrame
    depth: int
    key_bits: int

    @classmethod
    def grown(cls, keys: DataFrame, bucket_keys: int, key_bits: int) -> Self:
        """Build a directory for materialized, distinct keys, with up to `bucket_keys` per bucket.

        Bucket capacity is reduced if some tasks would otherwise get no buckets.
        """
        spark, n_keys = keys.sparkSession, keys.count()
        target_bucket_size = n_keys // (
            _BUCKETS_PER_TASK * get_shuffle_partitions(spark)
        )
        capacity = min(bucket_keys, max(target_bucket_size, 256))
        # Start doubling from this depth, since fewer buckets would overflow on average.
        depth = min(
            max((n_keys // capacity).bit_length() - 1, 0), MAX_DIRECTORY_BITS, key_bits
        )
        slots = (
            spark.range(2**depth).toDF("slot").withColumn("local_depth", F.lit(depth))
        )
        return cls._of(slots, depth, key_bits).holding(keys, capacity)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        """Load a directory saved by `write`."""
        slots = spark.read.parquet(path)
        return cls(
            slots.drop("key_bits"),
            *slots.groupBy().max("local_depth", "key_bits").first(),
        )

    def write(self, path: str) -> None:
        """Save the slots as Parquet at a new path."""
        self.slots.withColumn("key_bits", F.lit(self.key_bits)).write.parquet(path)

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the `bucket` and `local_depth` of each row's `key`."""
        slot = F.shiftright("key", self.key_bits - self.depth)
        return (
            rows.withColumn("slot", slot)
            .join(F.broadcast(self.slots), "slot")
            .drop("slot")
        )

    def holding(self, keys: DataFrame, capacity: int) -> Self:
        """Split buckets until each has at most `capacity` keys or reaches the maximum depth.

        `keys` must be materialized and distinct.
        """
        directory = self
        max_depth = min(MAX_DIRECTORY_BITS, self.key_bits)
        while True:
            bucket_sizes = (
                directory.locate(keys).groupBy("bucket", "local_depth").count()
            )
            overflowing = materialize(
                bucket_sizes.filter(f"count > {capacity} AND local_depth < {max_depth}")
            )
            max_overflow_depth = overflowing.agg(F.max("local_depth")).first()[0]
            if max_overflow_depth is None:
                return directory
            if max_overflow_depth == directory.depth:
                directory = directory._doubled()
            directory = directory._split(overflowing)

    def _doubled(self) -> Self:
        child_slots = F.explode(F.array(2 * F.col("slot"), 2 * F.col("slot") + 1))
        return self._of(
            self.slots.withColumn("slot", child_slots), self.depth + 1, self.key_bits
        )

    def _split(self, buckets: DataFrame) -> Self:
        flagged_slots = self.slots.join(
            F.broadcast(buckets.select("bucket", "count")), "bucket", "left"
        )
        new_local_depth = F.col("local_depth") + F.col("count").isNotNull().cast("int")
        slots = materialize(
            flagged_slots.select("slot", new_local_depth.alias("local_depth"))
        )
        return self._of(slots, self.depth, self.key_bits)

    @classmethod
    def _of(cls, slots: DataFrame, depth: int, key_bits: int) -> Self:
        prefix = F.call_function(
            "shiftright", F.col("slot"), depth - F.col("local_depth")
        )
        first_key = F.call_function(
            "shiftleft", prefix, key_bits - F.col("local_depth")
        )
        return cls(slots.withColumn("bucket", first_key), depth, key_bits)


def _write_index(
    distinct_texts: DataFrame, directory: HashDirectory, index_path: str
) -> DataFrame:
    """Partition texts by bucket range, chain hash collisions, and write the index.

    Only chained entries store their text. Returns the written entries.
    """
    spark = distinct_texts.sparkSession
    n_partitions = min(get_shuffle_partitions(spark), 2**directory.depth)
    first_slot = F.shiftright("bucket", directory.key_bits - directory.depth)
    partition_id = F.shiftright(first_slot * n_partitions, directory.depth).cast("int")
    key_window = Window.partitionBy("owner", "key")
    entries = (
        directory.locate(distinct_texts)
        .withColumn("owner", partition_id)
        .repartitionById(n_partitions, "owner")
        .withColumn("link", F.row_number().over(key_window.orderBy("folded")) - 1)
        .withColumn("chained", F.count("*").over(key_window) > 1)
        .withColumn("folded", F.when(F.col("chained"), F.col("folded")))
        .select("bucket", "key", "link", "chained", "keep_id", "group_size", "folded")
    )
    entries.write.parquet(f"{index_path}/entries")
    directory.write(f"{index_path}/directory")
    return spark.read.schema(entries.schema).parquet(f"{index_path}/entries")


def _load_entries_for_keys(
    keys: DataFrame,
    entries: DataFrame,
    indexed_docs: DataFrame,
    directory: HashDirectory,
) -> DataFrame:
    """Load the entries for `keys`, fetching the text of unchained entries from `indexed_docs`."""
    lookup_keys = directory.locate(keys.distinct())
    hits = materialize(entries.join(lookup_keys, ["bucket", "key"], "left_semi"))
    doc_refs = hits.filter("NOT chained").select(
        F.col("keep_id").alias("doc_id"), "key", "keep_id", "group_size"
    )
    referenced_docs = join_with_auto_broadcast(
        indexed_docs.select(doc_id(), text()), doc_refs, ["doc_id"], "inner"
    )
    # A duplicate id can join to unrelated texts, or to the correct text more than once.
    fetched = _folded(referenced_docs).filter(_key(directory.key_bits) == F.col("key"))
    return (
        fetched.select(*_INDEX_COLUMNS)
        .distinct()
        .union(hits.filter("chained").select(*_INDEX_COLUMNS))
    )


def _group_aggregates() -> tuple[Column, Column]:
    return F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")


def _key(key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64("folded"), 64 - key_bits).alias("key")


def _folded(texts: DataFrame) -> DataFrame:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length("text") == F.length("text")
    ascii_lowercased = F.translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return texts.withColumn(
        "folded", F.when(is_ascii, F.lower("text")).otherwise(ascii_lowercased)
    )


def _build_dedup_report(rows: DataFrame) -> DataFrame:
    keep_id = F.coalesce("keep_id", "doc_id")
    return rows.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
