"""Calibrate scores into delay probabilities with isotonic regression.

The pool adjacent violators algorithm (PAVA) merges adjacent scores whose delay rates do not
increase, and its result is independent of merge order. It therefore runs on each range partition
of the sorted scores first, and only the few remaining levels are shuffled for a final pass.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.operators.metrics import score_counts
from skylag.runtime import ship_package


def fit_isotonic_calibration(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Fit a non-decreasing mapping from score to `delay_prob` for each group.

    Returns one row per level, numbered from 1, with its score range, mean score and class counts.
    """
    case_count = F.col("positives") + F.col("negatives")
    score = F.col("threshold")
    bins = score_counts(predictions, group_cols).select(
        F.struct(*group_cols).alias("group"),
        score.alias("low_score"),
        score.alias("high_score"),
        (score * case_count).alias("score_sum"),
        case_count.alias("cases"),
        "positives",
    )

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, schema = [], None
        for batch in batches:
            schema = batch.schema
            _pool_adjacent_violators(levels, batch.to_pylist())
        if levels:
            yield pa.RecordBatch.from_pylist(levels, schema)

    def run_pava(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions("group", "low_score").mapInArrow(
            pool_partition, df.schema
        )

    ship_package(predictions.sparkSession)
    levels = run_pava(
        run_pava(bins.repartitionByRange("group", "low_score")).repartition("group")
    )
    mean = F.least(
        F.greatest(F.col("score_sum") / F.col("cases"), "low_score"), "high_score"
    )
    return levels.select(
        "group.*",
        F.row_number()
        .over(Window.partitionBy("group").orderBy("low_score"))
        .alias("level"),
        "low_score",
        "high_score",
        mean.alias("mean_score"),
        "cases",
        "positives",
        (F.col("positives") / F.col("cases")).alias("delay_prob"),
    )


def _pool_adjacent_violators(levels: list[dict], new_levels: Iterable[dict]) -> None:
    """Append sorted levels in place, merging backwards until a group's rates strictly increase."""
    for level in new_levels:
        while (
            levels
            and levels[-1]["group"] == level["group"]
            and levels[-1]["positives"] * level["cases"]
            >= level["positives"] * levels[-1]["cases"]
        ):
            previous = levels.pop()
            level["low_score"] = previous["low_score"]
            for field in ("score_sum", "cases", "positives"):
                level[field] += previous[field]
        levels.append(level)
