"""Cluster near-duplicates by finding the connected components of a large graph of 64-bit nodes.

The algorithm alternates the large-star and small-star operations of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Small-star is extended to a union-find over all edges in
a partition, which eliminates most iterations. Edges are never grouped by the root of their star, so
a very large component stays distributed across all tasks.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motevault.scratch import materialize, materialize_with_metrics, release_tables

_PENDING_LINKS = 1 << 20


def assign_component_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the minimum ``first_id`` in each connected component.

    ``nodes`` has one row per ``node``, and ``links`` is an edge list of ``node`` and ``other``.
    """
    stars = find_connected_components(links)
    node_roots = stars.withColumnRenamed("other", "root")
    nodes_with_roots = materialize(
        nodes.join(node_roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
    )
    release_tables(stars)
    # Materialize because Spark does not split a skewed join that reads directly from an aggregate.
    component_ids = materialize(
        nodes_with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return nodes_with_roots.join(component_ids, "root").select(
        *nodes.columns, "component_id"
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return materialized edges from each ``node`` to its component's smallest node, ``other``.

    The smallest nodes themselves have no row. Each iteration drops edges or redirects them to
    smaller nodes, so the algorithm has converged once the edge count and the sum of ``other`` are
    both unchanged.
    """
    stars, metrics = _materialize_contracted_edges(links)
    previous_metrics = None
    while metrics["links"] and metrics != previous_metrics:
        min_neighbors = stars.groupBy(F.col("node").alias("other")).agg(
            F.min("other").alias("lowest")
        )
        parents = materialize(min_neighbors)
        compressed_edges = stars.join(parents, "other", "left").select(
            "node", F.coalesce("lowest", "other").alias("other")
        )
        previous_stars, previous_metrics = stars, metrics
        stars, metrics = _materialize_contracted_edges(
            compressed_edges.repartition("node")
        )
        release_tables(previous_stars, parents)
    return stars


def find_local_components(links: np.ndarray) -> np.ndarray:
    """Compute `find_connected_components` in memory, taking and returning 2 x N edge arrays."""
    nodes, node_indices = np.unique(links, return_inverse=True)
    endpoints = node_indices.reshape(links.shape)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    stars = np.stack([nodes, nodes[roots]])
    return stars[:, stars[0] != stars[1]]


def _materialize_contracted_edges(links: DataFrame) -> tuple[DataFrame, dict]:
    stars = links.select("node", "other").mapInArrow(
        _contract_edges, "node long, other long"
    )
    root_id_sum = F.sum(F.col("other").cast("decimal(28)"))
    return materialize_with_metrics(stars, links=F.count("*"), height=root_id_sum)


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars incrementally, so memory scales with the partition's node count."""
    chunks = [np.empty((2, 0), np.int64)]
    for batch in batches:
        chunks.append(np.stack([column.to_numpy() for column in batch.columns]))
        if sum(chunk.shape[1] for chunk in chunks[1:]) > max(
            _PENDING_LINKS, chunks[0].shape[1]
        ):
            chunks = [find_local_components(np.hstack(chunks))]
    yield pa.record_batch(
        list(find_local_components(np.hstack(chunks))), names=["node", "other"]
    )
