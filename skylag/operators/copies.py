"""Helpers for exact duplicate rows, which can make up a third of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.rows import serialize_for_hash

_COPIES_PER_BATCH = 10_000


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, adding a 0-based `copy` index.

    Copies are generated in bounded batches that are spread across tasks to avoid skew.
    """
    total, start = F.col(count_col), F.col("copy")
    batches = df.filter(total > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), total - 1, F.lit(_COPIES_PER_BATCH)))
    )
    idx = F.sequence(start, F.least(start + _COPIES_PER_BATCH, total) - 1)
    return (
        batches.repartition(*batches.columns)
        .withColumn("copy", F.explode(idx))
        .drop(count_col)
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a deterministic `row_id` hashed from the row's content and its index among duplicates."""
    indexed = repeat_rows(
        df.groupBy(df.columns).agg(F.count("*").alias("copies")), "copies"
    )
    return indexed.select(
        *df.columns, F.xxhash64(serialize_for_hash(*indexed.columns)).alias("row_id")
    )
