"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterwatch.llm.columns import aggregate_by_key
from meterwatch.runtime import limit
from meterwatch.sources.workspace import Workspace


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component; roots have no row.

    ``edges_df`` has two columns of non-null longs. In each iteration, every task contracts a
    bounded partition of the edges into stars, and the large-star and small-star steps of Kiveris
    et al. then merge stars across partitions. The number of iterations is logarithmic in the
    length of the longest path.
    """
    max_edges_per_task = limit(edges_df.sparkSession, "maxTaskRows")
    while True:
        edges_df = workspace.table(edges_df)
        num_partitions = max(1, math.ceil(edges_df.count() / max_edges_per_task))
        contracted_df = edges_df.repartition(num_partitions).mapInArrow(
            _contract_partition, "node long, root long"
        )
        stars_df = workspace.table(contracted_df)
        if num_partitions == 1 or _are_disjoint_stars(stars_df):
            return stars_df
        edges_df = _small_star(_large_star(stars_df))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, (src, dst) = np.unique(np.hstack(endpoints), return_inverse=True)
    roots = np.arange(len(nodes))
    while (src != dst).any():
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    is_leaf = roots != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[roots[is_leaf]]})


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Check that no node has two roots and no root has a root of its own."""
    nodes_df = stars_df.select("node").union(stars_df.select("root").distinct())
    return nodes_df.groupBy("node").count().filter("count > 1").isEmpty()


def _min_root_per_node(stars_df: DataFrame) -> DataFrame:
    return aggregate_by_key(stars_df, "node", F.min("root").alias("least"))


def _large_star(stars_df: DataFrame) -> DataFrame:
    """Reconnect each node to its root's smallest root, if there is one."""
    min_roots_df = _min_root_per_node(stars_df).toDF("root", "least")
    return stars_df.join(min_roots_df, "root", "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(stars_df: DataFrame) -> DataFrame:
    """Connect each node and its other roots to its smallest root."""
    return (
        stars_df.join(_min_root_per_node(stars_df), "node")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )
