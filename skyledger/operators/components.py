"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.session import checkpoint

# A task merges at most this many Arrow batches of edges at a time, which bounds its memory use.
_MAX_BUFFERED_BATCHES = 100
_EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another by ``edges`` (two long columns).

    In each iteration every partition contracts its edges to stars, and every node is mapped to its
    lowest-hash centre across all partitions. That shrinks the graph by a constant factor in
    expectation, so even a long chain takes a logarithmic number of iterations. Adjacency lists are
    never collected: the centre is chosen by partial aggregation.
    """
    edges = checkpoint(_normalize_edges(edges.toDF("a", "b")))
    num_edges, mappings = edges.count(), []
    while num_edges or not mappings:
        # Larger partitions allow more local contraction, so use fewer partitions as the graph shrinks.
        num_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            num_edges // _EDGES_PER_TASK,
        )
        stars = checkpoint(
            _contract_to_stars(edges.coalesce(num_partitions), seed=len(mappings))
        )
        # Checkpointing makes each join reshuffle the mapping, which lets adaptive execution split skewed hub nodes.
        mapping = checkpoint(
            stars.groupBy("node")
            .agg(F.min_by("centre", "priority").alias("target"))
            .coalesce(num_partitions)
        )
        mappings.append(mapping)
        # A node with several candidate centres connects their targets in the contracted graph.
        relabeled = _relabel_nodes(
            _relabel_nodes(stars, "node", mapping), "centre", mapping
        ).select("node", "centre")
        edges = checkpoint(_normalize_edges(relabeled).coalesce(num_partitions))
        num_edges = edges.count()

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "target", labels)
    return labels.select("node", F.col("target").alias("component"))


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the lowest node in their component, given edges ``src`` to ``dst``."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    src, dst = map(F.col, edges.columns)
    return (
        edges.filter(src != dst)
        .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .distinct()
    )


def _contract_to_stars(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable from it within the same partition."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            src, dst, src_hashes, dst_hashes = (
                column.to_numpy() for column in pa.Table.from_batches(buffered).columns
            )
            # xxhash64 is one-to-one on longs, so the hash serves as both node id and priority.
            priorities, first_indices, endpoints = np.unique(
                np.r_[src_hashes, dst_hashes], return_index=True, return_inverse=True
            )
            nodes = np.r_[src, dst][first_indices]
            centres = label_local_components(
                len(nodes), endpoints[: len(src)], endpoints[len(src) :]
            )
            yield pa.record_batch(
                [nodes, nodes[centres], priorities[centres]],
                ["node", "centre", "priority"],
            )

    hashed = edges.select(
        "a",
        "b",
        *[
            F.xxhash64(F.lit(seed), endpoint).alias(f"of_{endpoint}")
            for endpoint in "ab"
        ],
    )
    return hashed.mapInArrow(
        contract_partition, "node long, centre long, priority long"
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its target in ``mapping``, if it has one."""
    lookup = mapping.select(F.col("node").alias(column), F.col("target").alias("moved"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("moved", column))
        .drop("moved")
    )
