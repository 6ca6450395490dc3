"""Tests for exact deduplication against a dict-based reference, and for the hash index structure."""

import hashlib
from collections import Counter, defaultdict

import pytest

from pitchledger.llm.exact_dedup import (
    drop_exact_duplicates,
    extend_index,
    find_exact_duplicates,
    look_up_in_index,
)
from tests.llm import corpus
from tests.support import TINY_LIMITS, assert_same_rows, configured, collect_rows

ROWS = [
    *corpus.documents(["Hot Text", "hot text", "HOT TEXT"] * 40),
    *corpus.documents(
        ["École", "école", "ÉCOLE", "hot text ", "hot  text"], first_id=200
    ),
    *corpus.documents((corpus.prose(n % 170, 5) for n in range(200)), first_id=300),
    *corpus.documents(["another text under a used id"], first_id=300),
    *corpus.make_edge_case_documents(),
]


def reference_deduplicate(rows: list[dict]) -> list[dict]:
    ids_by_text = defaultdict(list)
    for row in rows:
        ids_by_text[(row["text"] or "").encode().lower()].append(row["doc_id"])
    return [
        {
            "doc_id": doc_id,
            "keep_id": keep_id,
            "group_size": len(ids),
            "kept": doc_id == keep_id,
            "text_sha256": hashlib.sha256(text).hexdigest(),
        }
        for text, ids in ids_by_text.items()
        for keep_id in [max(set(ids) - {None}, default=None)]
        for doc_id in ids
    ]


@pytest.mark.parametrize("key_bits, limits", [(62, {}), (4, {}), (7, TINY_LIMITS)])
def test_duplicate_groups_match_reference_despite_hash_collisions(
    spark, tmp_path, key_bits, limits
):
    docs = corpus.with_extra_columns(corpus.table(spark, ROWS))
    with configured(spark, limits):
        actual = collect_rows(
            find_exact_duplicates(docs, str(tmp_path), key_bits=key_bits)
        )
    assert_same_rows(actual, reference_deduplicate(ROWS))
    entries = collect_rows(spark.read.parquet(f"{tmp_path}/entries"))
    assert len(entries) == len({row["text_sha256"] for row in actual})
    assert any(entry["link"] > 0 for entry in entries) == (key_bits < 62)


def test_index_splits_only_overflowing_buckets_and_routes_keys_correctly(
    spark, tmp_path
):
    find_exact_duplicates(corpus.table(spark, ROWS), str(tmp_path), bucket_keys=12)
    slots = {
        row["slot"]: row
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/directory"))
    }
    entries = collect_rows(spark.read.parquet(f"{tmp_path}/entries"))
    local_depths = {row["bucket"]: row["local_depth"] for row in slots.values()}
    global_depth = max(local_depths.values())

    assert (
        sorted(slots) == list(range(2**global_depth))
        and len(set(local_depths.values())) > 1
    )
    assert all(
        slots[entry["key"] >> 62 - global_depth]["bucket"] == entry["bucket"]
        for entry in entries
    )
    assert max(Counter(entry["bucket"] for entry in entries).values()) <= 12
    slots_per_bucket = Counter(row["bucket"] for row in slots.values())
    for bucket, local_depth in local_depths.items():
        assert slots_per_bucket[bucket] == 2 ** (global_depth - local_depth)
        assert (
            sum(
                entry["key"] >> 63 - local_depth == bucket >> 63 - local_depth
                for entry in entries
            )
            > 12
        )


def test_drop_exact_duplicates_keeps_highest_id_per_text(spark):
    rows = ROWS[:125] + corpus.make_edge_case_documents()
    deduplicated = collect_rows(
        drop_exact_duplicates(corpus.with_extra_columns(corpus.table(spark, rows)))
    )
    expected_ids = {row["keep_id"] for row in reference_deduplicate(rows)}
    assert (
        len(deduplicated) == len(expected_ids)
        and set(corpus.index_by_id(deduplicated)) == expected_ids
    )
    assert corpus.preserves_extra_columns(deduplicated)


def test_index_lookup_matches_incoming_texts_by_content(spark, tmp_path):
    indexed_df = corpus.table(spark, ROWS)
    find_exact_duplicates(indexed_df, str(tmp_path), bucket_keys=3, key_bits=5)
    incoming_rows = corpus.documents(
        ["hOT tEXT", None, "never seen", "École", "écolE "]
    )
    matches_df = look_up_in_index(
        corpus.with_extra_columns(corpus.table(spark, incoming_rows)),
        indexed_df,
        str(tmp_path),
    )
    assert dict(matches_df.collect()) == {0: 119, 1: 9001, 2: None, 3: 202, 4: None}


@pytest.mark.parametrize(
    "earlier, later, key_bits, limits",
    [
        (ROWS[::3] + ROWS[-14:], ROWS[1::3] + ROWS[2::3], 62, {}),
        (ROWS[::3] + ROWS[-14:], ROWS[1::3] + ROWS[2::3], 7, TINY_LIMITS),
        ([], ROWS[:130], 62, {}),
        (ROWS[:130], [], 62, {}),
    ],
    ids=["plain", "chained", "from nothing", "by nothing"],
)
def test_incremental_index_matches_full_rebuild(
    spark, tmp_path, earlier, later, key_bits, limits
):
    indexed_df, incoming_df = (
        corpus.with_extra_columns(corpus.table(spark, rows))
        for rows in (earlier, later)
    )
    find_exact_duplicates(
        indexed_df.union(incoming_df),
        f"{tmp_path}/whole",
        bucket_keys=40,
        key_bits=key_bits,
    )
    find_exact_duplicates(
        indexed_df, f"{tmp_path}/old", bucket_keys=40, key_bits=key_bits
    )
    with configured(spark, limits):
        extend_index(
            incoming_df,
            indexed_df,
            f"{tmp_path}/old",
            f"{tmp_path}/new",
            bucket_keys=40,
        )
    for table in ("entries", "directory"):
        extended_df, rebuilt_df = (
            spark.read.parquet(f"{tmp_path}/{name}/{table}")
            for name in ("new", "whole")
        )
        assert_same_rows(collect_rows(extended_df), collect_rows(rebuilt_df))
