"""Skew-tolerant pairwise comparison within buckets, where one may hold a third of all records.

An *entry* is a numpy record with an integer `bucket`, a `home` flag and an arbitrary payload.
Entries are self-joined on `bucket`: the left side (`as_hosts`) has the entries flagged `home`, the
right side (`as_guests`) has all entries, and each matching pair is compared exactly once. Because
entries are small and numerous, they are shuffled as packed blocks, with buckets hashed into cells.
A skewed cell is split on both sides into tiles of bounded size, which run as separate groups.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    iter_chunk_ranges,
)
from skylag.operators.joins import broadcast_if_small
from skylag.runtime import materialize, ship_package, shuffle_partitions

TILE_ENTRIES = 16_384
# A bucket with at least this many pairs in a tile is cheaper to compare separately, as a matrix.
LARGE_BUCKET_PAIRS = 4096
_BLOCKS_PER_TILE = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compare_in_buckets(
    df: DataFrame,
    replicate: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    entry_dtype: np.dtype,
    expected_entries: int,
    compare: Callable[[np.ndarray, np.ndarray], pa.Table],
    schema: str,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Apply `compare(left, right)` to every tile and return the combined rows.

    `replicate` converts a batch of `df` into arrays of `entry_dtype`. A tile has at most about
    `tile_entries` entries per side and spans several buckets; `iter_candidate_pairs` pairs them up.
    """
    spark = df.sparkSession
    ship_package(spark)
    num_cells = max(2 * expected_entries // tile_entries, 4 * shuffle_partitions(spark))
    block_entries = max(tile_entries // _BLOCKS_PER_TILE, 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entries in replicate(batch):
                yield _build_blocks(entries, num_cells, block_entries)

    def unpack_and_compare(tile: pa.Table) -> pa.Table:
        left, right = (
            flatten_bytes(tile["block"].filter(tile[side]).combine_chunks())[0].view(
                entry_dtype
            )
            for side in ("as_hosts", "as_guests")
        )
        return compare(left, right)

    # Block contents depend on row order, so materialize them before assigning them to tiles.
    blocks = materialize(
        df.mapInArrow(pack, "cell long, home boolean, size long, block binary")
    )
    tiles = _replicate_to_tiles(blocks, tile_entries).groupBy("cell", "tile")
    return tiles.applyInArrow(unpack_and_compare, schema)


def iter_candidate_pairs(
    left: np.ndarray, right: np.ndarray, batch_size: int = 1 << 18
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right indices of same-bucket pairs, about `batch_size` pairs at a time.

    The two index arrays broadcast against each other. Small buckets are yielded as flat arrays. A
    large bucket is yielded as a column of left indices and a row of right indices, so its pairs
    are never materialized.
    """
    order = np.argsort(right["bucket"])
    buckets = right["bucket"][order]
    starts = np.searchsorted(buckets, left["bucket"], "left")
    sizes = np.searchsorted(buckets, left["bucket"], "right") - starts
    for start in np.flatnonzero(np.bincount(starts, sizes) >= LARGE_BUCKET_PAIRS):
        left_idx = np.flatnonzero((starts == start) & (sizes > 0))
        right_idx = order[None, start : start + sizes[left_idx[0]]]
        step = max(batch_size // right_idx.size, 1)
        for i in range(0, len(left_idx), step):
            yield left_idx[i : i + step, None], right_idx
        sizes[left_idx] = 0
    offsets = sizes_to_offsets(sizes)
    for start, end in iter_chunk_ranges(offsets, batch_size):
        repeats = sizes[start:end]
        shifts = np.repeat(starts[start:end] - offsets[start:end], repeats)
        pairs = np.arange(offsets[start], offsets[end])
        yield np.repeat(np.arange(start, end), repeats), order[pairs + shifts]


def filter_pairs(
    mask: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Filter one batch from `iter_candidate_pairs` by `mask` and return flat index arrays."""
    left_idx, right_idx = np.broadcast_arrays(left_idx, right_idx)
    return left_idx[mask], right_idx[mask]


def _build_blocks(
    entries: np.ndarray, num_cells: int, block_entries: int
) -> pa.RecordBatch:
    """Pack entries into blocks of bounded size, grouped by cell and `home` flag."""
    hashes = entries["bucket"].astype(np.uint64) * _HASH_MULTIPLIER >> np.uint64(24)
    groups = 2 * (hashes.astype(np.int64) % num_cells) + entries["home"]
    order = np.argsort(groups)
    groups = groups[order]
    is_block_start = np.diff(groups, prepend=-1) != 0
    is_block_start[::block_entries] = True
    starts = np.flatnonzero(is_block_start)
    bounds = np.append(starts, len(entries))
    return pa.record_batch(
        {
            "cell": groups[starts] // 2,
            "home": groups[starts] % 2 == 1,
            "size": np.diff(bounds),
            "block": to_binary_array(entries.take(order), bounds).cast(pa.binary()),
        }
    )


def _replicate_to_tiles(blocks: DataFrame, tile_entries: int) -> DataFrame:
    """Replicate each block to one column of its cell's grid, and `home` blocks also to one row."""
    grids = blocks.groupBy("cell").agg(
        F.ceil(F.sum(F.when(F.col("home"), F.col("size"))) / tile_entries).alias(
            "height"
        ),
        F.ceil(F.sum("size") / tile_entries).alias("width"),
    )
    skewed_cells = broadcast_if_small(grids.filter(F.col("width") > 1))
    height, width, row, column, tile = map(
        F.col, ("height", "width", "row", "column", "tile")
    )
    assigned_blocks = (
        blocks.join(skewed_cells, "cell", "left")
        .fillna(1, ["height", "width"])
        .withColumn("row", F.pmod(F.xxhash64("block"), height))
        .withColumn("column", F.pmod(F.xxhash64("cell", "block"), width))
    )
    column_tiles = F.sequence(column, column + (height - 1) * width, width)
    row_tiles = F.sequence(row * width, (row + 1) * width - 1)
    tile_ids = F.when(F.col("home"), F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return assigned_blocks.withColumn("tile", F.explode(tile_ids)).select(
        "cell",
        "tile",
        "block",
        (F.col("home") & (F.floor(tile / width) == row)).alias("as_hosts"),
        (tile % width == column).alias("as_guests"),
    )
