"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.joins import broadcast_if_small, join_groups
from skylag.runtime import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add `<col>_so_far`, which includes the current row, and `<col>_total` per group.

    `df` must be unique on `group_cols` and `order_col`, as the output of an aggregation is.

    A window over `group_cols` would process a whole group in one task. Instead, the rows are evenly
    range-partitioned and summed within each partition. The sum of the preceding partitions is then
    added from an offset table with one row per group and partition. Range boundaries come from
    sampling, so the partitioned data is checkpointed before both uses. A single partition needs no
    offset table.
    """
    sort_key = F.desc(order_col) if descending else F.asc(order_col)
    partitioned = materialize(
        df.repartitionByRange(*group_cols, sort_key).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    is_multi_partition = partitioned.rdd.getNumPartitions() > 1
    # Windowing by the group columns alone lets a downstream aggregation reuse the partitioning.
    partition_window = (
        Window.partitionBy(*group_cols, "range_no")
        if is_multi_partition or not group_cols
        else Window.partitionBy(*group_cols)
    )
    if is_multi_partition:
        offsets = broadcast_if_small(_range_offsets(partitioned, group_cols, sum_cols))
        partitioned = join_groups(partitioned, offsets, [*group_cols, "range_no"])
    else:
        partitioned = partitioned.withColumns(
            {f"{name}_total": F.sum(name).over(partition_window) for name in sum_cols}
            | {f"{name}_so_far": F.lit(0) for name in sum_cols}
        )
    running_window = partition_window.orderBy(sort_key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.withColumns(
        {
            f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(running_window)
            for name in sum_cols
        }
    ).drop("range_no")


def _range_offsets(
    partitioned: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Return the group totals and starting offsets for each group and range partition."""
    subtotals = partitioned.groupBy(*group_cols, "range_no").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.withColumns(
        {f"{name}_total": F.sum(name).over(group_window) for name in sum_cols}
        | {
            f"{name}_so_far": F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in sum_cols
        }
    ).drop(*sum_cols)
