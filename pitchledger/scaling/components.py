"""Connected components of a graph with string or numeric node IDs.

Each task first contracts its edges to one edge per node, without a shuffle. While the edge count
exceeds the per-task limit, every node merges into the neighbour with the lowest random priority,
which shrinks the graph by a constant factor regardless of its diameter (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020). One task contracts the remaining edges.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.scaling.joins import lookup_join
from pitchledger.scaling.limits import MAX_EDGES_PER_TASK
from pitchledger.scaling.scratch import materialize

_BATCH_ROWS = 50_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`.

    A component is labelled with an arbitrary one of its nodes. The result is materialized.
    """
    limit = MAX_EDGES_PER_TASK.of(links.sparkSession)
    links = materialize(_contract_within_partitions(links, limit))
    merges = []
    while links.count() > limit:
        merges.append(materialize(_choose_representatives(links, seed=len(merges))))
        links = _relabel_endpoints(links, links.columns, merges[-1])
        links = links.filter(F.col("node") != F.col("component")).distinct()
        links = materialize(_contract_within_partitions(links, limit))

    # At most `limit` edges remain, so they fit in a single partition.
    components = materialize(_contract_within_partitions(links.coalesce(1), limit))
    for representatives in reversed(merges):
        components = materialize(
            _relabel_endpoints(representatives, ["component"], components)
        )
    return components


def _choose_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-priority node among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("priority"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in links.columns
    ]
    candidates = links.select(
        F.explode(F.array(*links.columns)).alias("node"),
        F.least(*endpoints).alias("offer"),
    )
    # Unlike `min` over the structs, `min_by` needs no sort when the node IDs are numeric.
    return candidates.groupBy("node").agg(
        F.min_by("offer.name", "offer.priority").alias("component")
    )


def _relabel_endpoints(
    links: DataFrame, endpoints: Sequence[str], components: DataFrame
) -> DataFrame:
    """Replace the nodes in the `endpoints` columns with their components, where they have one."""
    # Keep the original IDs until all joins are done, so a high-degree node's edges get distinct salts.
    joined = links
    for endpoint in endpoints:
        joined = lookup_join(
            joined, components.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    replacements = {
        endpoint: F.coalesce(f"new_{endpoint}", endpoint) for endpoint in endpoints
    }
    return joined.withColumns(replacements).select(*links.columns)


def _contract_within_partitions(links: DataFrame, limit: int) -> DataFrame:
    dtype = links.dtypes[0][1]
    return links.mapInArrow(
        partial(shrink_links, limit=limit), f"node {dtype}, component {dtype}"
    )


def shrink_links(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Contract every `limit` edges in a partition to one edge per node, preserving components."""
    buffer, edge_count = [], 0
    for batch in batches:
        if buffer and edge_count + batch.num_rows > limit:
            yield from _build_star_edges(buffer)
            buffer, edge_count = [], 0
        buffer.append(batch)
        edge_count += batch.num_rows
    if buffer:
        yield from _build_star_edges(buffer)


def _build_star_edges(links: Sequence[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Connect every node directly to its component's root, using hooking and pointer jumping."""
    # Dictionary-encode before combining chunks, so that only the integer codes are copied.
    all_endpoints = pa.chunked_array(
        [batch.column(i) for i in (0, 1) for batch in links]
    )
    nodes = all_endpoints.dictionary_encode().combine_chunks()
    # Workers are reused and would otherwise retain the hash table's memory.
    pa.default_memory_pool().release_unused()
    edges = nodes.indices.to_numpy().reshape(2, -1)
    parent = np.arange(len(nodes.dictionary), dtype=edges.dtype)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    for offset in range(0, len(parent), _BATCH_ROWS):
        batch_slice = slice(offset, offset + _BATCH_ROWS)
        star_edges = [
            nodes.dictionary[batch_slice],
            nodes.dictionary.take(parent[batch_slice]),
        ]
        yield pa.record_batch(star_edges, ["node", "component"])
