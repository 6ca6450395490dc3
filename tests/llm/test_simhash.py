"""Tests for SimHash grouping against reference fingerprints and an all-pairs comparison."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pitchledger.llm import anchors
from pitchledger.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import corpus
from tests.support import TINY_LIMITS, assert_same_rows, configured, collect_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LONG_TEXT_WORDS = corpus.prose("long", 1500).split()
ROWS = [
    *corpus.documents(
        " ".join([*LONG_TEXT_WORDS[:n], "edit", *LONG_TEXT_WORDS[n + 1 :]])
        for n in range(0, 1500, 25)
    ),
    *corpus.documents(
        ["Copied  THREE\twords", "copied three words"] * 30, first_id=100
    ),
    *corpus.documents(map(corpus.prose, range(30)), first_id=200),
    *corpus.make_edge_case_documents(),
]


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, 1 if words else 0))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(
    nodes: set[int], edges: list[tuple[int, int]]
) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return set(components.values())


def all_close_pairs(fingerprints: set[int], max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


@pytest.fixture(scope="module")
def expected():
    fingerprint_by_id = {
        row["doc_id"]: reference_fingerprint(row["text"]) for row in ROWS
    }
    fingerprints = set(fingerprint_by_id.values())
    components = reference_components(fingerprints, all_close_pairs(fingerprints, 2))
    assert max(map(len, components)) > 5
    component_ids = {
        fingerprint: min(
            (
                n
                for n in fingerprint_by_id
                if n is not None and fingerprint_by_id[n] in component
            ),
            default=None,
        )
        for component in components
        for fingerprint in component
    }
    return [
        {
            "doc_id": n,
            "fingerprint": fingerprint_by_id[n],
            "component_id": component_ids[fingerprint_by_id[n]],
        }
        for n in (row["doc_id"] for row in ROWS)
    ]


@pytest.mark.parametrize("limits", [{}, TINY_LIMITS], ids=["broadcast", "salted"])
def test_fingerprints_and_groups_match_brute_force(spark, expected, limits):
    with configured(spark, limits):
        actual = collect_rows(
            find_near_duplicate_groups(
                corpus.with_extra_columns(corpus.table(spark, ROWS))
            )
        )
    unsigned = [{**row, "fingerprint": row["fingerprint"] % 2**64} for row in actual]
    assert_same_rows(unsigned, expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark, expected):
    deduplicated = collect_rows(
        drop_near_duplicates(corpus.with_extra_columns(corpus.table(spark, ROWS)))
    )
    component_ids = {row["component_id"] for row in expected}
    assert (
        len(deduplicated) == len(component_ids)
        and set(corpus.index_by_id(deduplicated)) == component_ids
    )
    assert corpus.preserves_extra_columns(deduplicated)


@pytest.mark.parametrize(
    "distance, cell_homes", [(1, 10**6), (2, 10**6), (2, 20), (2, 1), (3, 500)]
)
def test_anchor_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, cell_homes
):
    monkeypatch.setattr(anchors, "task_count", lambda *_, **__: 7)
    rng = random.Random(distance)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(500))]
    fingerprints = {
        *centres,
        *(flip_random_bits(centre, 1 + n % 4) for n, centre in enumerate(centres)),
    }
    fingerprints |= {
        flip_random_bits(centres[2], rng.randint(1, 3)) for _ in range(300)
    }
    fingerprint_table = pa.table(
        {"fingerprint": np.array(list(fingerprints), np.uint64).view(np.int64)}
    )
    edges_df = anchors.find_near_duplicate_edges(
        spark.createDataFrame(fingerprint_table).coalesce(2), distance, cell_homes
    )
    edges = [(src % 2**64, dst % 2**64) for src, dst in edges_df.collect()]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_close_pairs(fingerprints, distance)
    )


def test_fingerprint_probes_all_anchors_within_covering_radius_plus_threshold():
    fingerprints = np.random.default_rng(0).integers(2**64, size=200, dtype=np.uint64)
    nearest = anchors.nearest_anchors(fingerprints)
    assert not anchors.compute_syndromes(nearest).any()
    assert np.bitwise_count(fingerprints ^ nearest).max() == anchors.COVERING_RADIUS

    code = anchors.CoveringCode(distance=2, cell_bits=12)
    indices, cells = code.cells_visited(fingerprints[:1])
    _, probed_anchors = code.anchors_visited(fingerprints[indices], cells)
    bit_masks = np.array([0, *(1 << bit for bit in range(64))], np.uint64)
    hamming_ball = np.unique(
        fingerprints[0] ^ bit_masks[:, None, None] ^ bit_masks[:, None] ^ bit_masks
    )
    assert sorted(probed_anchors) == list(
        hamming_ball[anchors.compute_syndromes(hamming_ball) == 0]
    )
