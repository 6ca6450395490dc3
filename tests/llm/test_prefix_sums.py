"""Tests for distributed prefix sums against a sequential cumulative sum."""

from collections import Counter
from itertools import accumulate

import pytest

from pitchledger.llm.prefix_sums import PrefixSums


@pytest.mark.parametrize("hot_id", ["NULL", "1500"])
def test_prefix_sums_spread_hot_key_across_partitions(spark, hot_id):
    df = spark.range(3000).selectExpr(
        f"IF(id % 3 = 0, {hot_id}, id) AS doc_id",
        "1 + pmod(hash(id), 500) AS size",
        "id AS tie",
    )
    sums = PrefixSums.of(df, "size", partition_size=25_000)
    rows = sums.attach(df, "tie").orderBy("doc_id", "size", "tie").collect()

    assert [row.position for row in rows] == list(range(3000))
    assert [*(row.start for row in rows), sums.total] == [
        0,
        *accumulate(r.size for r in rows),
    ]
    partition_sizes = Counter()
    for row in rows:
        partition_sizes[row.part] += row.size
    assert max(partition_sizes.values()) < 2 * 25_000
