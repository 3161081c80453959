"""Delay distributions per direction, before and after trimming outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.times import weekday_from_sunday
from skylag.operators.quantiles import (
    quantile,
    cumulative_value_counts,
    trim_tails,
    value_counts,
)
from skylag.runtime import materialize

# Trim 5% from each tail, since flights that are days early or late would skew every summary.
TRIM_QUANTILES = (0.05, 0.95)

DIRECTION_STAGE_KEY = ("arrival", "stage")
# `arrival` is true, false or null, and there are two stages.
MAX_DIRECTIONS, MAX_DIRECTION_STAGES = 3, 6


def trim_delay_outliers(
    flights: DataFrame, quantiles: tuple[float, float] = TRIM_QUANTILES
) -> DataFrame:
    """Drop delay outliers per direction and select the input columns for the additive models."""
    delay = F.col("delayed_minutes")
    scheduled = F.col("scheduled_date")
    trimmed = trim_tails(
        flights, "delayed_minutes", quantiles, ["arrival"], max_groups=MAX_DIRECTIONS
    )
    return trimmed.select(
        scheduled,
        F.col("arrival").cast("int"),
        F.col("cargo").cast("int"),
        delay,
        (delay > 0).cast("int").alias("is_delayed"),
        weekday_from_sunday(scheduled).alias("scheduled_weekday"),
        F.hour(scheduled).alias("scheduled_hour"),
    )


def count_delays_by_stage(
    flights: DataFrame, quantiles: tuple[float, float] = TRIM_QUANTILES
) -> DataFrame:
    """Return delay value counts per direction for the `raw` and `trimmed` stages.

    The flights are scanned once. Summaries and densities can be computed from these counts alone.
    """
    raw = materialize(value_counts(flights, "delayed_minutes", ["arrival"]))
    trimmed = trim_tails(raw, "value", quantiles, ["arrival"], raw, MAX_DIRECTIONS)
    return materialize(
        raw.withColumn("stage", F.lit("raw")).unionByName(
            trimmed.withColumn("stage", F.lit("trimmed"))
        )
    )


def summarize_delays(counts_by_stage: DataFrame) -> DataFrame:
    """Return the range, quartiles and mean of the delays per direction and stage."""
    return (
        cumulative_value_counts(counts_by_stage, DIRECTION_STAGE_KEY)
        .groupBy(*DIRECTION_STAGE_KEY)
        .agg(
            F.sum("n").alias("flights"),
            F.min("value").alias("min_delay"),
            quantile(0.25).alias("q25"),
            quantile(0.5).alias("median"),
            (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean_delay"),
            quantile(0.75).alias("q75"),
            F.max("value").alias("max_delay"),
        )
    )
