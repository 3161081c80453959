"""Join and deduplication helpers that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.runtime import materialize, shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
# A key with at most this many rows is never treated as skewed, however small the table is.
MAX_UNSKEWED_KEY_ROWS = 200


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame whose size grows with the input.

    Spark would otherwise estimate its size from compressed input bytes. Flight data compresses so
    well, and flight boards explode into so many rows, that it could broadcast millions of rows.
    """
    return df.hint("merge")


def broadcast_by_row_count(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast join if `row_count` is at most `max_rows`, otherwise a sort-merge join."""
    return F.broadcast(df) if row_count <= max_rows else force_shuffle_join(df)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize and count `df`, then apply `broadcast_by_row_count`.

    Knowing the size before the join is planned avoids shuffling the large side.
    """
    df = materialize(df)
    return broadcast_by_row_count(df, df.count(), max_rows)


def broadcast_groups(groups_df: DataFrame, max_groups: int | None) -> DataFrame:
    """Like `broadcast_if_small`, but skip the count if the upper bound `max_groups` is known."""
    return (
        broadcast_by_row_count(groups_df, max_groups)
        if max_groups
        else broadcast_if_small(groups_df)
    )


def heavy_keys(df: DataFrame, key_hash: Column, min_partitions: int = 1) -> list[int]:
    """Return the skewed `key_hash` values, whose rows exceed half an average shuffle partition.

    Skew is measured in rows because duplicates compress so well that adaptive query execution,
    which measures bytes, misses them. Fewer than two keys per partition can be this large.
    """
    max_skewed_keys = 2 * max(shuffle_partitions(df.sparkSession), min_partitions)
    counts_df = df.groupBy(key_hash.alias("key")).count()
    total_df = counts_df.agg(F.lit(None).alias("key"), F.sum("count").alias("count"))
    sorted_df = total_df.union(counts_df).orderBy(
        F.desc("count"), F.asc_nulls_first("key")
    )
    (_, total_rows), *top_keys = sorted_df.limit(
        1 + min(max_skewed_keys, MAX_BROADCAST_ROWS)
    ).collect()
    return [
        key
        for key, count in top_keys
        if count > max(MAX_UNSKEWED_KEY_ROWS, total_rows / max_skewed_keys)
    ]


def skew_aware_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a large `lookup_df` that has at most one row per key. Null keys never match.

    Lookup rows for the few skewed keys (see `heavy_keys`) are broadcast, so the matching rows of
    `df` are not shuffled. All other keys use a sort-merge join. `df` is read more than once, so
    materialize it first if it is expensive to compute.
    """
    dtypes = dict(df.dtypes)
    key_hash = F.xxhash64(*(F.col(key).cast(dtypes[key]) for key in keys))
    skewed_hashes = heavy_keys(df, key_hash)
    if not skewed_hashes:
        return df.join(force_shuffle_join(lookup_df), list(keys), how)
    lookup_df = materialize(lookup_df)
    is_skewed = key_hash.isin(skewed_hashes)
    skewed_joined_df = df.filter(is_skewed).join(
        F.broadcast(lookup_df.filter(is_skewed)), list(keys), how
    )
    return (
        df.filter(~is_skewed)
        .join(force_shuffle_join(lookup_df), list(keys), how)
        .union(skewed_joined_df)
    )


def join_groups(
    df: DataFrame, groups_df: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to per-group aggregates with a null-safe match on the `by` columns."""
    group_key = F.struct(*by)
    aggregates_df = groups_df.withColumn("group_key", group_key).drop(*by)
    return (
        df.withColumn("group_key", group_key)
        .join(aggregates_df, "group_key", how)
        .drop("group_key")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order_by`. Each task deduplicates before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, sorting nulls last."""
    return first_per_key(df, keys, [F.desc_nulls_last(name) for name in order_by])


def dense_rank_values(column: str, keys: Sequence[str]) -> Column:
    """Dense-rank the values of `column` within each key, starting at 1. Nulls get rank 0.

    The maximum rank is the distinct count. Unlike multiple `count_distinct` aggregates, this
    neither expands rows nor reshuffles data that is already partitioned by key.
    """
    window = Window.partitionBy(*keys).orderBy(F.asc_nulls_last(column))
    return (
        F.when(F.col(column).isNull(), 0)
        .otherwise(F.dense_rank().over(window))
        .cast("long")
    )
