"""Connected components of a graph with integer node IDs.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). It converges in few iterations even on long chains,
never increases the edge count, and never needs a whole component in one task.
"""

from collections.abc import Iterator
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    shiftright,
    when,
)

from blotter.operators.joins import join_in_loop
from blotter.shipping import ship_package
from blotter.sources.storage import materialize, release_materialized

# Arrow batches that a task processes at a time: two million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 200

# Nodes whose IDs differ only in this many low bits are grouped together for path compression.
_BLOCK_BITS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of a two-column edge table with its lowest connected ID as `component`.

    Nodes that only have self-loops are omitted.
    """
    node_cols = [col(column).cast("bigint") for column in edges.columns]
    links = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("parent")
    )
    links = materialize(_compress_local_paths(links))
    steps = cycle((_link_to_grandparents, _link_parents_together))
    while not _has_converged(links):
        previous = links
        links = materialize(_compress_local_paths(next(steps)(links)))
        release_materialized(previous)
    roots = (
        links.select("parent").distinct().select(col("parent").alias("node"), "parent")
    )
    return links.union(roots).withColumnRenamed("parent", "component")


def merge_roots(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Apply a 2 x N edge array to a local union-find; return each node's lowest connected index."""
    while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _link_to_grandparents(links: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(links).withColumnRenamed("node", "parent")
    return join_in_loop(links, grandparents, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _link_parents_together(links: DataFrame) -> DataFrame:
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return (
        join_in_loop(links, _get_min_parents(links), ["node"])
        .select(child.alias("node"), col("lowest").alias("parent"))
        .distinct()
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node is either a root or has a single edge that points to a root."""
    endpoints = links.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    is_pending = (F.max("is_child") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_pending.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _compress_local_paths(links: DataFrame) -> DataFrame:
    """Point every node at the lowest node reachable through the edges in its partition.

    Connected nodes tend to have nearby IDs, so most of the graph converges in the first iteration.
    """
    blocked = links.withColumn("block", shiftright("node", _BLOCK_BITS))
    return prune_redundant_links(blocked.hint("rebalance", "block").drop("block"))


def prune_redundant_links(links: DataFrame) -> DataFrame:
    """Reduce the edges within each partition, preserving connectivity and avoiding a shuffle."""
    ship_package(links.sparkSession)

    def compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _BATCHES_PER_CHUNK):
            edges = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            nodes, edges = np.unique(edges, return_inverse=True)
            roots = merge_roots(np.arange(len(nodes)), edges.reshape(2, -1))
            is_child = nodes != nodes[roots]
            yield pa.record_batch(
                {"node": nodes[is_child], "parent": nodes[roots[is_child]]}
            )

    links = links.select(*(col(column).cast("bigint") for column in links.columns))
    return links.mapInArrow(compress_paths, "node bigint, parent bigint")
