"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.llm.anchors import BITS, find_near_duplicate_edges
from pitchledger.llm.arrays import Batches
from pitchledger.llm.rows import (
    doc_id,
    join_skewed,
    text_bytes,
    exclude_ids,
    deduplicate_if_needed,
)
from pitchledger.scaling.components import connected_components
from pitchledger.scaling.scratch import materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's `doc_id` and its 64-bit SimHash `fingerprint` as a bigint.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, including duplicates. A text shorter than a shingle is
    treated as a single shingle, and a text with no words has fingerprint 0.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    texts = docs.select(doc_id(), text_bytes())
    return texts.mapInArrow(fingerprint_fn, "doc_id bigint, fingerprint bigint")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its group).

    Groups are the connected components of a graph linking fingerprints that differ in at most
    `distance` bits. Texts with no words get no special handling, and duplicate rows are all
    returned. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        materialize(find_near_duplicate_edges(distinct_fingerprints, distance))
    )
    # Only fingerprints that are shared by several documents or have edges can map to another id.
    grouped = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("n > 1 OR component IS NOT NULL")
        .select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )
    component_ids = materialize(
        grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    )
    component_lookup = join_skewed(grouped, component_ids, "group", "fingerprint").drop(
        "group", "first_id"
    )
    return join_skewed(
        fingerprints, materialize(component_lookup), "fingerprint", "doc_id"
    ).select(
        "doc_id",
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Deduplicate by `doc_id`, then keep the row with the smallest id in each near-duplicate group."""
    docs = deduplicate_if_needed(docs)
    groups = find_near_duplicate_groups(docs, shingle_words, distance)
    return exclude_ids(docs, groups.filter("NOT doc_id <=> component_id"))


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprint_bytes = b"".join(
            _fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        )
        column = pa.array(np.frombuffer(fingerprint_bytes, np.int64))
        yield batch.drop_columns("text").append_column("fingerprint", column)


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hash_iter = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.fromiter(hash_iter, np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
