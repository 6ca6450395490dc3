"""Tests for shard assignment against a sequential cumulative-sum reference."""

from collections import Counter

import pytest

from pitchledger.llm.sharding import assign_shards, write_shards
from tests.llm import corpus
from tests.support import (
    assert_same_rows,
    select_columns,
    get_physical_plan,
    collect_rows,
)


def reference_assign_shards(rows: list[dict], num_shards: int) -> list[dict]:
    rows = corpus.sort_by_id(rows)
    sizes = [len((row["text"] or "").encode()) + 1 for row in rows]
    offset = 0
    rows_per_shard = Counter()
    assignments = []
    for row, size in zip(rows, sizes):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        assignments.append(
            {**row, "size": size, "shard": shard, "slot": rows_per_shard[shard]}
        )
        offset += size
        rows_per_shard[shard] += 1
    return assignments


@pytest.mark.parametrize("shards, task_bytes", [(1, 2**20), (16, 2**20), (7, 3000)])
def test_shards_are_contiguous_and_balanced_within_one_document(
    spark, shards, task_bytes
):
    rows = corpus.make_documents_by_language(en=200, ru=100)
    actual = collect_rows(assign_shards(corpus.table(spark, rows), shards, task_bytes))
    assert_same_rows(actual, reference_assign_shards(rows, shards))
    shard_sizes = [
        sum(row["size"] for row in actual if row["shard"] == n) for n in range(shards)
    ]
    max_doc_size = max(row["size"] for row in actual)
    assert all(
        abs(size - sum(shard_sizes) / shards) <= max_doc_size for size in shard_sizes
    )


def test_write_shards_preserves_edge_case_rows_with_more_shards_than_rows(
    spark, tmp_path
):
    rows = corpus.make_edge_case_documents()
    actual = collect_rows(
        write_shards(
            corpus.with_extra_columns(corpus.table(spark, rows)), f"{tmp_path}/out", 20
        )
    )
    expected = reference_assign_shards(rows, 20)
    assert_same_rows(select_columns(actual, *expected[0]), expected)
    assert corpus.preserves_extra_columns(actual, "size", "shard", "slot")
    partition_dirs = {path.name for path in (tmp_path / "out").glob("shard=*")}
    assert partition_dirs == {f"shard={row['shard']}" for row in expected}


def test_plan_has_one_shuffle_and_no_single_partition_exchange(spark):
    plan = get_physical_plan(
        assign_shards(corpus.table(spark, corpus.make_documents_by_language(en=50)), 2)
    )
    assert plan.count(") Exchange") == 1 and "SinglePartition" not in plan
