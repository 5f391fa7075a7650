"""Distributed connected components, without loading the whole graph into a single task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from meterlake.llm.tasks import Columns, map_batches, rebatch_by_keys
from meterlake.sources.scratch import ScratchTables

EDGES_PER_BATCH = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest reachable node id as its ``component``.

    ``edges`` has the columns ``node`` and ``other``. In each iteration, every task contracts its
    edges to stars, and each edge is then redirected to the smallest neighbour of its target. This
    repeats until only stars remain. Edges are partitioned by their larger endpoint, so a huge
    component is never concentrated in one task.
    """
    parents = map_batches(
        edges.select("node", "other"), _contract_to_stars, "node long, other long"
    )
    with ScratchTables() as scratch:
        stale_tables: tuple[DataFrame, ...] = ()
        while True:
            partitioned = parents.repartition("node").sortWithinPartitions("node")
            parents = scratch.store(
                map_batches(partitioned, _contract_to_stars, "node long, other long")
            )
            scratch.drop(*stale_tables)
            # Each target gets a self-loop, so only a star's leaves and centre have a single target.
            endpoints = parents.select(
                explode(array("node", "other")).alias("node"), "other"
            )
            labels = scratch.store(
                endpoints.groupBy("node").agg(
                    F.min("other").alias("component"),
                    (F.min("other") < F.max("other")).alias("is_open"),
                )
            )
            if not labels.where("is_open").count():
                return scratch.keep(labels).select("node", "component")
            parent_labels = labels.select(col("node").alias("other"), "component")
            stale_tables = (parents, labels)
            relabelled = parents.join(parent_labels, "other")
            parents = relabelled.select("node", col("component").alias("other"))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to ``num_nodes - 1`` of an in-memory graph."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in rebatch_by_keys(batches, ["node"], EDGES_PER_BATCH):
        nodes, endpoints = np.unique(
            np.stack([batch["node"], batch["other"]]), return_inverse=True
        )
        roots = nodes[local_connected_components(len(nodes), *endpoints.reshape(2, -1))]
        yield nodes[roots < nodes], roots[roots < nodes]
