"""Near-duplicate embedding detection with multiprobe cross-polytope LSH and exact verification.

Identical vectors are deduplicated first, followed by two passes over the buckets. The first pass
shuffles only compact sketches to find candidate vectors. The second shuffles the full candidate
vectors and verifies the pairs that collide. Pairs are never shuffled: each task emits only a link
count per vector and enough edges to preserve connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from skylag.llm.buckets import compare_in_buckets, iter_candidate_pairs, filter_pairs
from skylag.llm.components import UnionFind, connected_components
from skylag.llm.cross_polytope import SKETCH_BITS, Hashing, max_sketch_distance
from skylag.llm.vectors import COSINE_TOLERANCE, Directions, as_matrix, is_valid_vector
from skylag.operators.joins import (
    broadcast_by_row_count,
    skew_aware_lookup,
    force_shuffle_join,
)
from skylag.runtime import materialize, ensure_parallelism

COSINE_THRESHOLD = 0.95

_LINKED_SCHEMA = "key long, links long, first_id long, root long"
_BYTES_PER_BATCH = 16 << 20
# Approximate speedup of computing cosines by matrix multiplication instead of pair by pair.
_PRODUCT_SPEEDUP = 20


def group_similar_embeddings(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    miss_rate: float = 1e-4,
    probes: int = 3,
    seed: int = 0,
    tile_entries: int = 4096,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the component) and `kept` for
    each input row.

    Vectors are linked only if their double-precision cosine similarity is at least `threshold`. A
    pair exactly at the threshold is missed with probability of about `miss_rate`, regardless of
    table size. More similar pairs are missed far less often, and identical vectors are never
    missed. Each vector probes `probes` buckets per hash table.

    Null vectors, zero vectors and vectors with null or non-finite elements are never linked, nor
    are vectors of different dimensions. A row with a null id has no links or component and is not
    kept. Rows that share an id count as separate vectors, and their components are merged. Empty
    input returns no rows. Other columns are dropped.
    """
    if not (0 < threshold < 1 and 0 < miss_rate < 1):
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    rows = vectors.select(
        F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("v")
    )
    is_float32 = isinstance(rows.schema["v"].dataType.elementType, FloatType)
    vector = F.col("v").cast("array<float>" if is_float32 else "array<double>")
    digest = F.struct(
        *(F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low"))
    )
    is_valid = F.col("vec_id").isNotNull() & is_valid_vector(vector)
    rows = rows.select(
        "vec_id", vector.alias("vector"), F.when(is_valid, digest).alias("digest")
    )
    distinct_vectors = materialize(
        rows.filter(F.col("digest").isNotNull())
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("key", F.monotonically_increasing_id())
    )

    links = [vectors.sparkSession.createDataFrame([], _LINKED_SCHEMA).limit(0)]
    for width, count in distinct_vectors.groupBy(F.size("vector")).count().collect():
        hashing = Hashing.tuned(width, count, threshold, miss_rate, probes, seed)
        search = _BucketSearch(
            hashing, threshold, miss_rate, "<f4" if is_float32 else "<f8", tile_entries
        )
        links.append(
            search.links(distinct_vectors.filter(F.size("vector") == width), count)
        )
    links = materialize(reduce(DataFrame.union, links))

    degrees = links.groupBy("key").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("first_id", "root"))
    digest_lookup = (
        distinct_vectors.drop("vector")
        .join(force_shuffle_join(degrees), "key", "left")
        .join(
            force_shuffle_join(components.toDF("first_id", "component")),
            "first_id",
            "left",
        )
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "first_id").alias("component"),
        )
    )
    row_digests = materialize(rows.select("vec_id", "digest"))
    component = F.coalesce("component", "vec_id")
    return skew_aware_lookup(
        row_digests, materialize(digest_lookup), ["digest"]
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


@dataclass(frozen=True)
class _BucketSearch:
    """Two-pass LSH bucket search over distinct vectors of the same dimension."""

    hashing: Hashing
    threshold: float
    miss_rate: float
    precision: str
    tile_entries: int

    def links(self, vectors: DataFrame, count: int) -> DataFrame:
        """Return the link count (`links`) and union-find `root` of each linked vector per tile."""
        sketch_fields = [("sketch", "<u8", (SKETCH_BITS // 64,))]
        keys = self._visit(vectors, count, sketch_fields, self._shortlist, "key long")
        keys = materialize(keys.distinct())
        count = keys.count()
        candidates = materialize(
            vectors.join(broadcast_by_row_count(keys, count), "key", "left_semi")
        )
        vector_fields = [
            ("first_id", "<i8"),
            ("copies", "<i8"),
            ("buckets", "<i8", (self.hashing.tables, self.hashing.probes)),
            ("vector", self.precision, (self.hashing.width,)),
        ]
        return self._visit(
            candidates, count, vector_fields, self._verify, _LINKED_SCHEMA
        )

    def _visit(
        self, df: DataFrame, count: int, payload: list, compare, schema: str
    ) -> DataFrame:
        hashing = self.hashing
        dtype = np.dtype([("bucket", "<i8"), ("key", "<i8"), *payload, ("home", "?")])
        replicas = hashing.tables * hashing.probes
        chunk_size = max(
            _BYTES_PER_BATCH // (replicas * dtype.itemsize + 8 * hashing.axes), 1
        )

        def replicate(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for chunk in (
                batch[i : i + chunk_size] for i in range(0, len(batch), chunk_size)
            ):
                fields = {
                    name: chunk[name].to_numpy()
                    for name in ("key", "first_id", "copies")
                }
                fields["vector"] = as_matrix(chunk["vector"])
                unit_vectors = Directions(fields["vector"]).units()
                fields |= {
                    "buckets": hashing.buckets(unit_vectors),
                    "sketch": hashing.sketches(unit_vectors),
                }
                entries = np.empty((len(chunk), replicas), dtype)
                entries["bucket"] = fields["buckets"].reshape(len(chunk), replicas)
                entries["home"] = np.arange(replicas) % hashing.probes == 0
                for name in fields.keys() & dtype.names:
                    entries[name] = fields[name][:, None]
                yield entries.ravel()

        return compare_in_buckets(
            ensure_parallelism(df),
            replicate,
            dtype,
            count * replicas,
            compare,
            schema,
            self.tile_entries,
        )

    def _shortlist(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        """Return the keys of colliding vectors whose sketches are close in Hamming distance."""
        max_distance = max_sketch_distance(self.threshold, self.miss_rate / 100)
        left_matched = np.zeros(len(left), bool)
        right_matched = np.zeros(len(right), bool)
        for i, j in iter_candidate_pairs(left, right):
            distances = sum(
                np.bitwise_count(left_bits[i] ^ right_bits[j])
                for left_bits, right_bits in zip(
                    left["sketch"].T, right["sketch"].T, strict=True
                )
            )
            is_similar = (distances <= max_distance) & (
                left["key"][i] != right["key"][j]
            )
            i, j = filter_pairs(
                is_similar & ~(left_matched[i] & right_matched[j]), i, j
            )
            left_matched[i] = right_matched[j] = True
        return pa.table(
            {"key": np.union1d(left["key"][left_matched], right["key"][right_matched])}
        )

    def _verify(self, left: np.ndarray, right: np.ndarray) -> pa.Table:
        entries = np.concatenate([left, right])
        directions = Directions(entries["vector"])
        union_find = UnionFind(entries["first_id"])
        keys = entries["key"].copy()
        copies = entries["copies"].copy()
        tables = entries["bucket"] % self.hashing.tables
        # Re-encode bucket ids in the smallest integer dtype, which compares several times faster.
        bucket_ids, buckets = np.unique(
            entries["buckets"].transpose(1, 2, 0), return_inverse=True
        )
        buckets = buckets.astype(np.min_scalar_type(len(bucket_ids)))
        link_counts = np.zeros(len(entries), np.int64)
        for left_idx, right_idx in iter_candidate_pairs(left, right):
            right_idx = right_idx + len(left)
            is_first = _is_first_collision(left_idx, right_idx, keys, tables, buckets)
            left_idx, right_idx = self._close_pairs(
                directions, left_idx, right_idx, is_first
            )
            union_find.link(left_idx, right_idx)
            np.add.at(link_counts, left_idx, copies[right_idx])
            np.add.at(link_counts, right_idx, copies[left_idx])
        columns = {"key": keys, "links": link_counts, "first_id": entries["first_id"]}
        return pa.table(
            {
                name: values[link_counts > 0]
                for name, values in (columns | {"root": union_find.roots()}).items()
            }
        )

    def _close_pairs(
        self,
        directions: Directions,
        left_idx: np.ndarray,
        right_idx: np.ndarray,
        mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs selected by `mask` whose cosine similarity meets the threshold.

        Large buckets are scored by matrix multiplication, and only pairs within rounding error of
        the threshold are recomputed exactly.
        """
        is_similar = np.zeros_like(mask)
        needs_exact = mask
        if mask.ndim == 2 and np.count_nonzero(mask) * _PRODUCT_SPEEDUP > mask.size:
            approx_cosines = (
                directions.units(left_idx.ravel())
                @ directions.units(right_idx.ravel()).T
            )
            is_similar = mask & (approx_cosines >= self.threshold - COSINE_TOLERANCE)
            needs_exact = is_similar & (
                approx_cosines <= self.threshold + COSINE_TOLERANCE
            )
        exact_left, exact_right = filter_pairs(needs_exact, left_idx, right_idx)
        is_similar[needs_exact] = (
            directions.cosines(exact_left, directions, exact_right) >= self.threshold
        )
        return filter_pairs(is_similar, left_idx, right_idx)


def _is_first_collision(
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    keys: np.ndarray,
    tables: np.ndarray,
    buckets: np.ndarray,
) -> np.ndarray:
    """Flag the first collision of each vector pair, so that each link is counted once.

    Collisions are ordered by hash table. Within a table, the collision with the smaller key on the
    left (home bucket) side comes first. `buckets` is indexed by table, probe and entry.
    """
    is_first = keys[left_idx] != keys[right_idx]
    current_table = tables[left_idx]
    right_is_smaller = keys[right_idx] < keys[left_idx]
    for table, probes in enumerate(buckets[: current_table.max(initial=0) + 1]):
        forward = (probes.take(right_idx, axis=1) == probes[0, left_idx]).any(axis=0)
        reverse = (probes.take(left_idx, axis=1) == probes[0, right_idx]).any(axis=0)
        seen = (table < current_table) & (forward | reverse) | (
            table == current_table
        ) & reverse & right_is_smaller
        is_first &= ~seen
        if not is_first.any():
            break
    return is_first
