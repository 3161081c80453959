"""Nearest-neighbour search by cosine similarity, using one vantage-point tree per shard.

This follows Yianilos (1993), "Data structures and algorithms for nearest neighbor search in
general metric spaces". Euclidean distance between unit vectors is a metric that gives the same
ranking as cosine similarity. Each query block searches every shard, and Spark merges the results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.vectors import COSINE_TOLERANCE, Directions, as_matrix, is_valid_vector
from skylag.runtime import ship_package

RELAXATION = 1.5
LEAF_ROWS = 128
# Vector elements per shard or query block: 32 MB in double precision.
GROUP_NUMBERS = 1 << 22

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Prevents ties from being pruned because of rounding error.
_DISTANCE_TOLERANCE = 1e-6
_QUERIES_PER_BATCH = 4096


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = RELAXATION,
    min_shards: int = 16,
    leaf_rows: int = LEAF_ROWS,
    group_numbers: int = GROUP_NUMBERS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's `k` nearest neighbours, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    A subtree is pruned if the triangle inequality shows that it contains nothing `relaxation` times
    closer than the current k-th neighbour. At 1 the search is exact; higher values trade recall for
    speed. Scores are exact double-precision cosine similarities, and ties go to the smaller id.

    A query never matches its own id, and returns fewer than `k` rows if there are too few
    candidates. Rows with a null id are excluded, as are null vectors, zero vectors and vectors with
    null or non-finite elements. Only vectors of the same dimension are compared. Rows are
    deduplicated by id, keeping the smallest vector. If either input is empty, no rows are returned.
    Other columns are ignored.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and relaxation must be at least 1")
    ship_package(vectors.sparkSession)

    def compute_group_count(df: DataFrame) -> int:
        return (
            df.agg(F.sum(F.array_size(vector_col))).first()[0] or 0
        ) // group_numbers + 1

    def hash_to_group(n_groups: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int")

    def explode_groups(n_groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _NEIGHBOURS_SCHEMA.empty_table()
        tree = VantageTree(*_drop_excess_duplicates(shard, k + 1), leaf_rows)
        return pa.concat_tables(
            tree.search(
                batch["id"].to_numpy(), as_matrix(batch["vector"]), k, relaxation
            )
            for batch in block.combine_chunks().to_batches(_QUERIES_PER_BATCH)
        )

    n_shards = max(compute_group_count(vectors), min_shards)
    n_blocks = compute_group_count(queries)
    index_df, query_df = (
        _select_valid_vectors(df, id_col, vector_col) for df in (vectors, queries)
    )
    index_df = index_df.withColumn("shard", hash_to_group(n_shards)).withColumn(
        "block", explode_groups(n_blocks)
    )
    query_df = query_df.withColumn("shard", explode_groups(n_shards)).withColumn(
        "block", hash_to_group(n_blocks)
    )
    group_keys = ("width", "shard", "block")
    candidates = (
        index_df.groupBy(*group_keys)
        .cogroup(query_df.groupBy(*group_keys))
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    valid = vectors.filter(F.col("id").isNotNull() & is_valid_vector(F.col("vector")))
    deduped = valid.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduped.withColumn("width", F.size("vector"))


def _drop_excess_duplicates(
    shard: pa.Table, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors sorted by id, keeping the first `max_copies` of each distinct vector.

    Later duplicates could never appear in the search results.
    """
    shard = shard.sort_by("id")
    matrix = as_matrix(shard["vector"])
    row_bytes = matrix.view(f"V{matrix[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    excess_idx = order[max_copies:][
        row_bytes[order[max_copies:]] == row_bytes[order[:-max_copies]]
    ]
    return np.delete(shard["id"].to_numpy(), excess_idx), np.delete(
        matrix, excess_idx, axis=0
    )


@dataclass
class _Split:
    """An internal tree node that partitions vectors at distance `radius` from the `vantage` point."""

    vantage: np.ndarray
    radius: float
    inside: "_Split | np.ndarray"
    outside: "_Split | np.ndarray"


def _cosines_to_distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


class _TopK:
    """The running top `k` candidates for each query in a batch, sorted by descending score."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.scores = np.full((n_queries, k), -np.inf)
        self.ids = np.zeros((n_queries, k), np.int64)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        updated_idx = np.unique(query_idx)
        k = self.ids.shape[1]
        query_idx = np.concatenate([np.repeat(updated_idx, k), query_idx])
        ids = np.concatenate([self.ids[updated_idx].ravel(), ids])
        scores = np.concatenate([self.scores[updated_idx].ravel(), scores])
        order = np.lexsort((ids, -scores, query_idx))
        top_idx = order[
            np.searchsorted(query_idx[order], updated_idx)[:, None] + np.arange(k)
        ]
        self.ids[updated_idx], self.scores[updated_idx] = ids[top_idx], scores[top_idx]


class VantageTree:
    """A vantage-point tree with batched query traversal. Leaves are arrays of row indices."""

    def __init__(
        self, ids: np.ndarray, matrix: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> None:
        self.comparisons = 0
        self._ids = ids
        self._directions = Directions(matrix)
        self._units = self._directions.units()
        self._root = self._grow(np.arange(len(ids)), leaf_rows)

    def _grow(self, indices: np.ndarray, leaf_rows: int) -> _Split | np.ndarray:
        if len(indices) <= leaf_rows:
            return indices
        # Indices are sorted by distance from the parent's vantage point, so the last is the farthest.
        vantage = self._units[indices[-1]]
        distances = _cosines_to_distances(self._units[indices] @ vantage)
        order = np.argsort(distances, kind="stable")
        mid = len(indices) // 2
        children = (
            self._grow(indices[part], leaf_rows) for part in (order[:mid], order[mid:])
        )
        return _Split(vantage, distances[order[mid]], *children)

    def search(
        self, ids: np.ndarray, matrix: np.ndarray, k: int, relaxation: float
    ) -> pa.Table:
        """Return up to `k` rows of `query_id`, `vec_id` and `score` for each query."""
        directions = Directions(matrix)
        top_k = _TopK(len(ids), k)
        unit_vectors = directions.units()

        def scan_leaf(leaf: np.ndarray, query_idx: np.ndarray) -> None:
            self.comparisons += len(leaf) * len(query_idx)
            is_not_self = ids[query_idx, None] != self._ids[leaf]
            approx_scores = np.where(
                is_not_self, unit_vectors[query_idx] @ self._units[leaf].T, -np.inf
            )
            kth_score = np.partition(
                np.hstack([approx_scores, top_k.scores[query_idx]]), -k
            )[:, -k, None]
            rows, columns = np.nonzero(
                is_not_self & (approx_scores >= kth_score - COSINE_TOLERANCE)
            )
            scores = directions.cosines(
                query_idx[rows], self._directions, leaf[columns]
            )
            top_k.offer(query_idx[rows], self._ids[leaf[columns]], scores)

        def visit(
            node: _Split | np.ndarray,
            query_idx: np.ndarray,
            bounds: np.ndarray,
            first_pass: bool,
        ) -> None:
            """Search a subtree. `bounds` are distance lower bounds, negative on a query's own path."""
            search_radius = (
                _cosines_to_distances(top_k.scores[query_idx, -1]) + _DISTANCE_TOLERANCE
            )
            is_active = (
                bounds < 0 if first_pass else bounds * relaxation <= search_radius
            )
            query_idx = query_idx[is_active]
            bounds = bounds[is_active]
            if not len(query_idx):
                return
            if isinstance(node, np.ndarray):
                scan_leaf(node, query_idx if first_pass else query_idx[bounds >= 0])
                return
            inside_bound = (
                _cosines_to_distances(
                    (unit_vectors[query_idx] * node.vantage).sum(axis=1)
                )
                - node.radius
            )
            visit(node.inside, query_idx, np.maximum(bounds, inside_bound), first_pass)
            outside_bound = np.where(inside_bound < 0, -inside_bound, -1)
            visit(
                node.outside, query_idx, np.maximum(bounds, outside_bound), first_pass
            )

        # Scan each query's own leaf first to get a tight search radius for the rest of the tree.
        for first_pass in (True, False):
            visit(self._root, np.arange(len(ids)), np.full(len(ids), -1.0), first_pass)
        matches = np.nonzero(top_k.scores > -np.inf)
        return pa.table(
            [ids[matches[0]], top_k.ids[matches], top_k.scores[matches]],
            schema=_NEIGHBOURS_SCHEMA,
        )
