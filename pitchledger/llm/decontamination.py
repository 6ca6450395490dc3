"""Detect benchmark contamination in documents using word-level fuzzy matching.

An item that allows k edits is split into k + 1 segments. Each edit affects at most one segment, so
every match contains at least one segment unchanged. A rolling hash finds all segments in a text,
and only the surrounding words are verified, using Myers' bit-parallel edit distance (1999). There
are no false negatives, and document text is never shuffled.

Thousands of items may share a segment, such as a common question prefix. Each item word missing
from the text costs one edit, so counting missing words prunes most candidates before verification.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.arrays import (
    SPACE,
    Batches,
    find_matching_indices,
    sizes_to_offsets,
    expand_ranges,
)
from pitchledger.llm.folding import TextNormalizer
from pitchledger.llm.prefix_sums import PrefixSums
from pitchledger.llm.rows import doc_id, text_bytes, exclude_ids
from pitchledger.scaling.scratch import materialize

_MATCH_COLUMNS = ("doc_id", "item_id", "edits", "end_word")
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


def find_benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = 0.2,
    block_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `edits` and `end_word` for each item matched in each row.

    `items` has an integer `item_id` and a `text`. `TextNormalizer` defines words as runs of letters
    and digits, ignoring case and Unicode form. An item matches if its word-level edit distance
    (insertions, deletions and substitutions) to some passage is at most `error_rate` times its
    length. `edits` is the minimum distance, and the first passage at that distance ends after
    `end_word` words. Null items and items without words never match; very short items match almost
    everywhere. Duplicate items count once.

    Items are sent to the tasks in blocks of about `block_bytes`, with one scan per block.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    texts = docs.select(doc_id(), text_bytes())
    schema = ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
    matchers = (
        _Matcher(block, error_rate) for block in _iter_item_blocks(items, block_bytes)
    )
    block_matches = [
        materialize(texts.mapInArrow(partial(_search_batches, matcher=m), schema))
        for m in matchers
    ]
    return reduce(DataFrame.unionByName, block_matches)


def contamination_report(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, sorted `item_ids` and `min_edits`.

    Clean documents have empty `item_ids` and null `min_edits`. Rows with the same id get the same
    result.
    """
    matches_by_doc = (
        find_benchmark_matches(docs, items, error_rate)
        .groupBy(F.col("doc_id").alias("found_in"))
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("ids"),
            F.min("edits").alias("edits"),
        )
    )
    joined = docs.select(doc_id()).join(
        matches_by_doc, F.expr("doc_id <=> found_in"), "left"
    )
    return joined.select(
        "doc_id",
        F.col("edits").isNotNull().alias("contaminated"),
        F.coalesce("ids", F.array()).alias("item_ids"),
        F.col("edits").alias("min_edits"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, error_rate: float = 0.2
) -> DataFrame:
    """Drop all rows whose id has a benchmark match."""
    return exclude_ids(docs, find_benchmark_matches(docs, items, error_rate))


def closest_passage(
    item: Sequence[Hashable], words: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the edit distance and end offset of the first passage that best matches the item.

    Bit i of `vert_pos` or `vert_neg` marks a vertical delta of +1 or -1 at row i of the current
    distance matrix column. Python integers have arbitrary precision, so item length is unlimited.
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(item):
        word_masks[word] |= 1 << position
    all_rows_mask = (1 << len(item)) - 1
    last_row_mask = 1 << (len(item) - 1)
    vert_pos = all_rows_mask
    vert_neg = 0
    distance = len(item)
    best = (distance, 0)
    for end, word in enumerate(words, 1):
        match_mask = word_masks.get(word, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & all_rows_mask
        vert_neg = horiz_pos << 1 & diag_zero & all_rows_mask
        best = min(best, (distance, end))
    return best


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    """Yield one or more blocks of distinct items, each at most `block_bytes` plus its last item."""
    item_id = F.col("item_id").cast("bigint")
    distinct_items = items.select(item_id.alias("doc_id"), text_bytes()).distinct()
    with_sizes = materialize(
        distinct_items.withColumn("size", F.octet_length("text") + 8)
    )
    if (with_sizes.agg(F.sum("size")).first()[0] or 0) <= block_bytes:
        blocks = [with_sizes]
    else:
        prefix_sums = PrefixSums.of(with_sizes, "size", block_bytes)
        with_offsets = materialize(prefix_sums.attach(with_sizes, "text"))
        starts = range(0, prefix_sums.total, block_bytes)
        blocks = [
            with_offsets.filter(F.col("start").between(start, start + block_bytes - 1))
            for start in starts
        ]
    for block in blocks:
        yield [(row.doc_id, bytes(row.text)) for row in block.collect()]


class _HashedText(NamedTuple):
    """Normalized text with polynomial hash prefix sums at each word boundary."""

    points: np.ndarray
    sums: np.ndarray
    inverse_powers: np.ndarray

    def spelled(self) -> str:
        """Decode the code points to a string of words delimited by single spaces."""
        return self.points.tobytes().decode("utf-32-le")

    def hashes(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return position-independent hashes of the word ranges [`starts`, `ends`)."""
        return (
            (self.sums[ends] - self.sums[starts]) * self.inverse_powers[starts]
        ).view(np.int64)

    def word_codes(self) -> np.ndarray:
        """Return a 16-bit hash of each word."""
        return (self.hashes(slice(-1), slice(1, None)) >> 48).astype(np.uint16)


class _TextHasher:
    """Normalizes and hashes texts, caching powers of the base for the longest text seen so far."""

    def __init__(self) -> None:
        self._fold = TextNormalizer(keep_digits=True)
        self._powers = self._inverse_powers = np.empty(0, np.uint64)

    def __call__(self, text: bytes) -> _HashedText:
        code_points = self._fold(text)
        if len(code_points) > len(self._powers):
            self._powers = np.full(len(code_points), _BASE, np.uint64).cumprod()
            self._inverse_powers = np.full(
                len(code_points), _INVERSE_BASE, np.uint64
            ).cumprod()
        boundaries = np.flatnonzero(code_points == SPACE)
        prefix_sums = np.cumsum(code_points * self._powers[: len(code_points)])
        return _HashedText(
            code_points,
            prefix_sums.take(boundaries),
            self._inverse_powers.take(boundaries),
        )


class _Matcher:
    """Matches texts against a block of items using a sorted array of segment hashes."""

    def __init__(self, items: Iterable[tuple[int, bytes]], error_rate: float) -> None:
        hasher, self._items = _TextHasher(), []
        segments = [np.empty((4, 0), np.int64)]
        word_codes = []
        edit_limits = []
        for item_id, raw_text in items:
            text = hasher(raw_text)
            if n_words := len(text.sums) - 1:
                max_edits = min(math.floor(error_rate * n_words + 1e-9), n_words - 1)
                boundaries = n_words * np.arange(max_edits + 2) // (max_edits + 1)
                hashes = text.hashes(boundaries[:-1], boundaries[1:])
                item_indices = np.full(max_edits + 1, len(self._items))
                segments.append(
                    np.stack(
                        [hashes, item_indices, boundaries[:-1], np.diff(boundaries)]
                    )
                )
                word_codes.append(text.word_codes())
                edit_limits.append(max_edits)
                self._items.append((item_id, text.spelled()))
        self._codes = np.concatenate([np.empty(0, np.uint16), *word_codes])
        self._code_offsets = sizes_to_offsets(list(map(len, word_codes)))
        self._budgets = np.array(edit_limits)
        table = np.concatenate(segments, axis=1)
        self._hashes, self._numbers, self._firsts, lengths = table.take(
            table[0].argsort(), axis=1
        )
        self._lengths = np.unique(lengths).tolist()
        # Prefilter on hash prefixes so that most n-grams skip the binary search.
        prefix_bits = min(len(lengths).bit_length() + 10, 25)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(2**prefix_bits, bool)
        self._occupied[self._hashes >> self._shift] = True

    def matches(self, text: _HashedText) -> Iterator[tuple[int, int, int]]:
        """Yield each matching item's id with the edit distance and end offset of its best match."""
        candidates = self._candidates(text)
        words = text.spelled().split() if candidates else []
        for item_index, starts in candidates.items():
            item_id, item_text = self._items[item_index]
            item = item_text.split()
            max_edits = int(self._budgets[item_index])
            window_results = []
            for start, stop in _candidate_windows(sorted(starts), len(item), max_edits):
                distance, end = closest_passage(item, words[start:stop])
                window_results.append((distance, start + end))
            if min(window_results)[0] <= max_edits:
                yield item_id, *min(window_results)

    def _candidates(self, text: _HashedText) -> dict[int, set[int]]:
        """Map each candidate item's index to the start offsets implied by its matching segments."""
        ngram_hashes = np.zeros((len(self._lengths), len(text.sums)), np.int64)
        for row, length in zip(ngram_hashes, self._lengths):
            row[:-length] = text.hashes(slice(-length), slice(length, None))
        filter_hits = np.flatnonzero(self._occupied.take(ngram_hashes >> self._shift))
        starts_by_item = defaultdict(set)
        if len(filter_hits):
            segments = self._possible_pieces(
                text, np.unique(ngram_hashes.take(filter_hits))
            )
            hit_indices, segment_indices = find_matching_indices(
                self._hashes[segments], ngram_hashes.take(filter_hits)
            )
            starts = (
                filter_hits[hit_indices] % len(text.sums)
                - self._firsts[segments[segment_indices]]
            )
            for item_index, start in zip(
                self._numbers[segments[segment_indices]].tolist(), starts.tolist()
            ):
                starts_by_item[item_index].add(start)
        return starts_by_item

    def _possible_pieces(
        self, text: _HashedText, sorted_hashes: np.ndarray
    ) -> np.ndarray:
        """Look up segments by hash, pruning items with too many words missing from the text."""
        _, segments = find_matching_indices(self._hashes, sorted_hashes)
        if not len(segments):
            return segments
        is_missing = np.ones(2**16, bool)
        is_missing[text.word_codes()] = False
        item_indices, segment_to_item = np.unique(
            self._numbers[segments], return_inverse=True
        )
        word_to_item, word_indices = expand_ranges(
            self._code_offsets[item_indices], self._code_offsets[item_indices + 1]
        )
        is_candidate = (
            np.bincount(word_to_item, is_missing.take(self._codes[word_indices]))
            <= self._budgets[item_indices]
        )
        return segments[is_candidate[segment_to_item]]


def _candidate_windows(
    starts: Sequence[int], item_length: int, max_edits: int
) -> list[list[int]]:
    """Return the word ranges to verify, merging overlaps so no word is scanned twice per item."""
    windows = []
    for start in starts:
        if windows and start - max_edits <= windows[-1][1]:
            windows[-1][1] = start + item_length + max_edits
        else:
            windows.append([max(start - max_edits, 0), start + item_length + max_edits])
    return windows


def _search_batches(batches: Batches, matcher: _Matcher) -> Batches:
    hasher = _TextHasher()
    for batch in batches:
        matches = [
            (document_id, *match)
            for document_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
            for match in matcher.matches(hasher(text.as_py()))
        ]
        if matches:
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in zip(*matches)], list(_MATCH_COLUMNS)
            )
