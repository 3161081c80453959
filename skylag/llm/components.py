"""Distributed connected components."""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.joins import skew_aware_lookup
from skylag.runtime import materialize, ship_package

STARS_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000


class UnionFind:
    """Vectorized union-find over a fixed set of nodes, with edges added in bulk."""

    def __init__(self, ids: np.ndarray) -> None:
        """`ids` may contain duplicates. Edge endpoints are given as indices into `ids`."""
        self._nodes, self._node_at = np.unique(ids, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components of each pair of indices in `left` and `right`."""
        roots = self._roots
        left = self._node_at[left]
        right = self._node_at[right]
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
        self._roots = roots

    def roots(self) -> np.ndarray:
        """Return the smallest id in the component of each element of `ids`."""
        return self._nodes[self._roots[self._node_at]]

    def stars(self) -> pa.Table:
        """Return each non-isolated `node` with its `root`, the smallest id in its component."""
        linked = np.bincount(self._roots)[self._roots] > 1
        return pa.table(
            {"node": self._nodes[linked], "root": self._nodes[self._roots[linked]]}
        )


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return each non-isolated `node` with its `component`, the smallest id reachable from it.

    `edges` has two columns of long ids. Each task contracts its edges into star graphs. Stars that
    share a node are then connected by their roots, and the process repeats on that smaller graph
    until no edges remain. A node emits only one row per batch of edges regardless of its degree,
    so high-degree nodes do not overload any task.
    """
    ship_package(edges.sparkSession)
    levels = []
    for level in count():
        stars = _compute_local_stars(edges.toDF("left", "right"), 2 * links_per_task)
        min_root = F.min("root").over(Window.partitionBy("node"))
        stars = materialize(stars.withColumn("component", min_root).distinct())
        is_min_root = F.col("root") == F.col("component")
        levels.append(stars.filter(is_min_root).select("node", "component"))
        overlaps = stars.filter(~is_min_root).select("root", "component")
        remaining = overlaps.count()
        if not remaining:
            return reduce(_relabel, reversed(levels))
        # Co-locating edges by a randomly prioritized endpoint shortens every path by a constant
        # factor. Unlike hash partitioning, range partitioning splits a high-degree node's edges.
        hashes = [F.xxhash64(F.lit(level), endpoint) for endpoint in overlaps.columns]
        num_tasks = -(-remaining // links_per_task)
        keys = (F.least(*hashes), F.greatest(*hashes))
        edges = (
            overlaps.distinct()
            .repartitionByRange(num_tasks, *keys)
            .sortWithinPartitions(*keys)
        )


def _compute_local_stars(edges: DataFrame, edges_per_batch: int) -> DataFrame:
    def contract(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        union_find = UnionFind(
            np.concatenate([column.to_numpy() for column in table.columns])
        )
        union_find.link(np.arange(len(table)), len(table) + np.arange(len(table)))
        return union_find.stars().to_batches()

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in batches:
            buffer.append(batch)
            size += len(batch)
            if size >= edges_per_batch:
                yield from contract(buffer)
                buffer, size = [], 0
        if buffer:
            yield from contract(buffer)

    return edges.mapInArrow(contract_partition, STARS_SCHEMA)


def _relabel(next_level: DataFrame, below: DataFrame) -> DataFrame:
    """Relabel the nodes in `below` with the components assigned to their roots in `next_level`."""
    merged = skew_aware_lookup(
        below, next_level.toDF("component", "merged"), ["component"]
    )
    return materialize(
        merged.select("node", F.coalesce("merged", "component").alias("component"))
    )
