"""Split a corpus into contiguous shards of nearly equal byte size."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.prefix_sums import PrefixSums, constant_array
from pitchledger.llm.rows import doc_id, text, unpack_rows, pack_row
from pitchledger.scaling.scratch import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, task_bytes: int = 256 * 2**20
) -> DataFrame:
    """Return every row with its `size`, `shard` and `slot` (zero-based index within the shard).

    A document's size is its UTF-8 text length plus one separator byte. The corpus is ordered by
    `doc_id` and split into equal byte ranges, and each document is assigned to the shard containing
    its midpoint. Shard sizes therefore differ from the mean by at most the largest document size.
    A document larger than a shard may leave some shards empty. Duplicate rows each get a slot.

    The texts are shuffled once, into partitions of about `task_bytes` regardless of `num_shards`.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.octet_length(text()).cast("bigint") + 1
    packed_df = docs.select(
        doc_id(), size.alias("size"), F.xxhash64(text()).alias("tie"), pack_row()
    )
    sizes_df = materialize(packed_df.drop("row"))
    prefix_sums = PrefixSums.of(sizes_df, "size", task_bytes)

    shard = _shard_by_midpoint(num_shards, max(prefix_sums.total, 1))
    row_counts = dict(
        prefix_sums.attach(sizes_df, "tie").groupBy(shard).count().collect()
    )
    shard_offsets = constant_array(
        [0, *accumulate(row_counts.get(n, 0) for n in range(num_shards))]
    )
    slot = F.col("position") - shard_offsets[shard]
    return unpack_rows(
        prefix_sums.attach(packed_df, "tie"), size=F.col("size"), shard=shard, slot=slot
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> DataFrame:
    """Write the shards as `shard=N` Parquet partitions in a new directory and read them back.

    Each shard has one file per task that holds part of it, sorted by slot.
    """
    sharded_df = assign_shards(docs, num_shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(output_dir)


def _shard_by_midpoint(num_shards: int, total_bytes: int) -> Column:
    # Cast to decimal because the byte offset times the shard count can overflow a bigint.
    twice_midpoint = (2 * F.col("start") + F.col("size")).cast("decimal(20, 0)")
    return F.call_function(
        "div", twice_midpoint * num_shards, F.lit(2 * total_bytes)
    ).cast("int")
