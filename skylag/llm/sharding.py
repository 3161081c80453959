"""A uniform random shuffle into shards of exact sizes, using only DataFrame functions.

This follows Gustedt (2003), "Randomized permutations in a coarse grained parallel environment".
In a uniform permutation, the row counts sent from each source partition to each target partition
form a hypergeometric matrix. Sampling that small matrix first leaves only local permutations and
one exchange, so there is no global sort and no task has to process a whole shard.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.llm.rows import ROW_COLUMN, nest, unnest
from skylag.operators.joins import MAX_UNSKEWED_KEY_ROWS
from skylag.runtime import materialize

# Cap the matrix size because it is broadcast, at 8 bytes per cell.
MAX_MATRIX_CELLS = 1 << 22


def shuffle_into_shards(
    rows: DataFrame,
    num_shards: int,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 0,
    partitions: int = 512,
) -> DataFrame:
    """Add `shard` and `slot`, the row's position in its shard, numbered consecutively from 0.

    Shard row counts differ by at most one. The work is split into about `partitions` source
    partitions and as many targets, each covering a slot range of one shard. The result depends on
    the values of `keys`, `seed` and `partitions`, not on row order or file layout, so task retries
    are deterministic. Rows with null or duplicate keys each get their own slot. If a hot key skews
    a source partition, its rows are redistributed by position, and the result then does depend on
    the layout. Empty input returns no rows.
    """
    if (
        min(num_shards, partitions) < 1
        or max(num_shards, partitions) * partitions > MAX_MATRIX_CELLS
    ):
        raise ValueError(
            f"shards and partitions must give 1 to {MAX_MATRIX_CELLS} matrix cells"
        )
    targets_per_shard = max(partitions // num_shards, 1)

    def seeded_hash(salt: str, *columns: str | Column) -> Column:
        return F.xxhash64(F.lit(f"{salt} {seed}"), *columns)

    def assign_source(*columns: str | Column) -> Column:
        return F.pmod(seeded_hash("source", *columns), F.lit(partitions)).cast("int")

    source_df = nest(
        rows, source=assign_source(*keys), ticket=seeded_hash("send", *keys)
    )
    source_sizes = _count_partition_rows(source_df, partitions)
    if skewed := np.flatnonzero(
        source_sizes > 2 * source_sizes.mean() + MAX_UNSKEWED_KEY_ROWS
    ).tolist():
        # Duplicates differ only by row position. Checkpoint to keep positions stable across retries.
        new_source = F.when(
            F.col("source").isin(skewed), assign_source(F.monotonically_increasing_id())
        )
        source_df = materialize(
            source_df.withColumn("source", new_source.otherwise(F.col("source")))
        )
        source_sizes = _count_partition_rows(source_df, partitions)
    target_sizes = _split_evenly(
        _split_evenly(source_sizes.sum(), num_shards), targets_per_shard
    )
    matrix = communication_matrix(
        source_sizes, target_sizes.ravel(), np.random.default_rng(seed)
    )

    bounds_df = rows.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(_table_literal(matrix.cumsum(axis=1))).alias("source", "ends")
    )
    source_rank = (
        F.row_number().over(Window.partitionBy("source").orderBy("ticket")) - 1
    )
    ranked_df = source_df.withColumn("rank", source_rank).join(
        F.broadcast(bounds_df), "source"
    )
    target_df = _with_target(ranked_df, target_sizes.size).select(
        ROW_COLUMN, "target", seeded_hash("receive", "source", "rank").alias("ticket")
    )
    target_rank = (
        F.row_number().over(Window.partitionBy("target").orderBy("ticket")) - 1
    )
    shard = F.floor(F.col("target") / targets_per_shard).cast("int")
    slot_offsets = _table_literal(target_sizes.cumsum(axis=1) - target_sizes)
    slot = slot_offsets[shard][F.col("target") % targets_per_shard] + target_rank
    return unnest(target_df, shard=shard, slot=slot)


def communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each source sends to each target under a uniform random permutation."""
    remaining_capacity = target_sizes.copy()
    matrix = np.zeros((len(source_sizes), len(remaining_capacity)), np.int64)
    for sent_counts, size in zip(matrix, source_sizes, strict=True):
        sent_counts += _multivariate_hypergeometric(remaining_capacity, size, rng)
        remaining_capacity -= sent_counts
    return matrix


def _multivariate_hypergeometric(
    population: np.ndarray, size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample `size` items without replacement and return the count for each category.

    Binomial draws add or remove items until exactly `size` are selected, which scales to billions
    of items. Items are treated symmetrically, so every subset of that size is equally likely.
    """
    selected = np.zeros_like(population)
    while delta := size - selected.sum():
        pool = population - selected if delta > 0 else selected
        selected = selected + np.sign(delta) * rng.binomial(
            pool, abs(delta) / pool.sum()
        )
    return selected


def _count_partition_rows(source_df: DataFrame, partitions: int) -> np.ndarray:
    row_counts = dict(source_df.groupBy("source").count().collect())
    return np.array([row_counts.get(source, 0) for source in range(partitions)])


def _split_evenly(totals: np.ndarray, num_parts: int) -> np.ndarray:
    """Split each total into `num_parts` counts differing by at most one, along a new last axis."""
    return (np.expand_dims(totals, -1) + np.arange(num_parts - 1, -1, -1)) // num_parts


def _table_literal(matrix: np.ndarray) -> Column:
    matrix_json = json.dumps(matrix.tolist(), separators=(",", ":"))
    return F.from_json(F.lit(matrix_json), "array<array<long>>")


def _with_target(ranked_df: DataFrame, num_targets: int) -> DataFrame:
    """Add `target`: the number of `ends` that are at most `rank`, found by binary search."""
    df = ranked_df.withColumn("target", F.lit(0))
    for power in reversed(range((num_targets - 1).bit_length())):
        candidate = F.col("target") + (1 << power)
        can_advance = F.get("ends", candidate - 1) <= F.col("rank")
        df = df.withColumn(
            "target", F.when(can_advance, candidate).otherwise(F.col("target"))
        )
    return df
