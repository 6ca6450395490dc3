"""Hamming distance self-join of 64-bit fingerprints using the anchor points algorithm.

The method is from Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins using
MapReduce" (2012). Anchors are the codewords of the length-63 Hamming code plus one free bit,
i.e. the words whose set bit positions XOR to zero. The covering radius is 1, so each fingerprint
has a nearest anchor at most one bit away, which is its join key on the *build* side. Each
fingerprint also *probes* every anchor within the covering radius plus the distance threshold.
An anchor has at most 64 build rows, so there are no hot keys, and no matching pair is missed.

At a threshold of 2, a fingerprint probes 684 anchors. To reduce shuffle volume, anchors with the
same bit prefix are grouped into a *cell*: a fingerprint is replicated once per cell (about 40 in
total) and expanded to that cell's anchors after the shuffle. It skips cells with a lower id than
its build cell, since those pairs are found when the other fingerprint probes.
"""

import math
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.arrays import Batches, find_matching_indices
from pitchledger.scaling.components import shrink_links
from pitchledger.scaling.limits import MAX_EDGES_PER_TASK, task_count

BITS, COVERING_RADIUS = 64, 1
# A fingerprint probes 10,600 anchors at this threshold and would probe 130,000 at a distance of 4.
MAX_HAMMING_DISTANCE = 3
_MIN_CELL_BITS = 12
_PROBES_PER_BATCH = 2**20
# Parity checks of the Hamming code: mask k selects the bits whose position has bit k set.
_PARITY_CHECK_MASKS = [
    sum(1 << bit for bit in range(BITS) if bit >> k & 1) for k in range(6)
]


def find_near_duplicate_edges(
    fingerprints: DataFrame, distance: int, max_cell_size: int = 250_000
) -> DataFrame:
    """Return edges connecting `fingerprint` values within Hamming distance `distance`.

    The input must be materialized and deduplicated. Each task compacts its edges, preserving the
    connected components without listing every matching pair. Cells are sized to hold at most about
    `max_cell_size` build rows.
    """
    if not 0 <= distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(
            f"the distance must be between 0 and {MAX_HAMMING_DISTANCE} bits"
        )
    spark = fingerprints.sparkSession
    count = fingerprints.count()
    code = CoveringCode(distance, _choose_cell_bits(fingerprints, count, max_cell_size))
    num_partitions = task_count(
        spark, count, fewest_rows=2_000, most_rows=max_cell_size
    )
    return (
        fingerprints.select("fingerprint")
        # One file split holds millions of fingerprints, too many for a single task to replicate.
        .repartition(num_partitions, "fingerprint")
        .mapInArrow(
            partial(_replicate_to_cells, code=code),
            "cell bigint, visitor boolean, fingerprint bigint",
        )
        .repartition(num_partitions, "cell")
        .sortWithinPartitions("visitor")
        .mapInArrow(
            partial(
                _find_partition_edges, code=code, limit=MAX_EDGES_PER_TASK.of(spark)
            ),
            "node bigint, component bigint",
        )
    )


class CoveringCode:
    """Lookup tables for the anchors within a fingerprint's probe radius, indexed by cell.

    The code is linear, so XORing a word with a bit mask gives an anchor if and only if the mask
    and the word have the same syndrome.
    """

    def __init__(self, distance: int, cell_bits: int) -> None:
        self.distance = distance
        self._shift = np.uint64(BITS - cell_bits)
        single_bits = [1 << bit for bit in range(BITS)]
        flip_counts = range(COVERING_RADIUS + distance + 1)
        masks = np.array(
            [sum(c) for n in flip_counts for c in combinations(single_bits, n)],
            np.uint64,
        )
        self.rows_at_once = _PROBES_PER_BATCH * BITS // len(masks)

        # A routing key encodes a mask's syndrome and its XOR delta to the cell id (`_moves`).
        self._moves, delta_idx = np.unique(masks >> self._shift, return_inverse=True)
        routing_keys = compute_syndromes(masks) * len(self._moves) + delta_idx
        order = np.argsort(routing_keys, kind="stable")
        self._routes = routing_keys[order]
        self._flips = masks[order]
        self._route_syndromes, self._route_moves = np.divmod(
            np.unique(routing_keys), len(self._moves)
        )

    def cells_of(self, words: np.ndarray) -> np.ndarray:
        """Return the cell id (bit prefix) of each word."""
        return words >> self._shift

    def cells_visited(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (word index, cell) pairs for all cells with an anchor within the probe radius."""
        word_idx, route_idx = find_matching_indices(
            self._route_syndromes, compute_syndromes(words)
        )
        return (
            word_idx,
            self.cells_of(words)[word_idx] ^ self._moves[self._route_moves[route_idx]],
        )

    def anchors_visited(
        self, words: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (word index, anchor) pairs for the anchors each word probes in its given cell."""
        delta_idx = np.searchsorted(self._moves, self.cells_of(words) ^ cells)
        word_idx, mask_idx = find_matching_indices(
            self._routes, compute_syndromes(words) * len(self._moves) + delta_idx
        )
        return word_idx, words[word_idx] ^ self._flips[mask_idx]


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's syndrome: the XOR of its set bit positions, which is 0 for an anchor."""
    parities = (
        np.bitwise_count(words & np.uint64(mask)) & 1 for mask in _PARITY_CHECK_MASKS
    )
    return sum(parity.astype(np.int64) << k for k, parity in enumerate(parities))


def nearest_anchors(words: np.ndarray) -> np.ndarray:
    """Return each word's nearest anchor by flipping the bit indexed by its syndrome, if nonzero."""
    error_bit = compute_syndromes(words).astype(np.uint64)
    return words ^ ((error_bit > 0).astype(np.uint64) << error_bit)


def _choose_cell_bits(fingerprints: DataFrame, count: int, max_cell_size: int) -> int:
    """Increase the prefix length until at most `max_cell_size` fingerprints share any prefix."""
    bits = max(_MIN_CELL_BITS, (count // max_cell_size).bit_length())
    while count > max_cell_size and bits < BITS:
        cell_counts = fingerprints.groupBy(
            F.shiftrightunsigned("fingerprint", BITS - bits)
        ).count()
        count = cell_counts.agg(F.max("count")).first()[0]
        if count > max_cell_size:
            bits += max(4, math.ceil(math.log2(count / max_cell_size)))
    return min(bits, BITS)


def _replicate_to_cells(batches: Batches, code: CoveringCode) -> Batches:
    def make_batch(
        cells: np.ndarray, is_probe: bool, words: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            cells.view(np.int64),
            np.full(len(words), is_probe),
            words.view(np.int64),
        ]
        return pa.record_batch(columns, ["cell", "visitor", "fingerprint"])

    for batch in _slice_by_rows(batches, code.rows_at_once):
        words = _as_uint64(batch["fingerprint"])
        build_cells = code.cells_of(nearest_anchors(words))
        word_idx, probe_cells = code.cells_visited(words)
        should_probe = probe_cells >= build_cells[word_idx]
        yield make_batch(build_cells, False, words)
        yield make_batch(probe_cells[should_probe], True, words[word_idx[should_probe]])


def _find_partition_edges(batches: Batches, code: CoveringCode, limit: int) -> Batches:
    return shrink_links(_compare_per_anchor(batches, code), limit)


def _compare_per_anchor(batches: Batches, code: CoveringCode) -> Batches:
    """Buffer the build rows, which sort first, then stream probe (`visitor`) rows against them."""
    build_chunks, build_anchors = [], None
    for batch in _slice_by_rows(batches, code.rows_at_once):
        words = _as_uint64(batch["fingerprint"])
        is_probe = batch["visitor"].to_numpy(zero_copy_only=False)
        if build_anchors is None:
            build_chunks.append(words[~is_probe])
            if not is_probe.any():
                continue
            build_words = np.concatenate(build_chunks)
            build_words = build_words[np.argsort(nearest_anchors(build_words))]
            build_anchors = nearest_anchors(build_words)
        probe_words = words[is_probe]
        word_idx, probe_anchors = code.anchors_visited(
            probe_words, _as_uint64(batch["cell"])[is_probe]
        )
        probe_idx, build_idx = find_matching_indices(build_anchors, probe_anchors)
        pairs = np.stack([probe_words[word_idx[probe_idx]], build_words[build_idx]])
        distances = np.bitwise_count(pairs[0] ^ pairs[1])
        edges = pairs[:, (distances > 0) & (distances <= code.distance)].astype(
            np.int64
        )
        if edges.size:
            yield pa.record_batch(list(edges), ["node", "component"])


def _slice_by_rows(batches: Batches, max_rows: int) -> Batches:
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )


def _as_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)
