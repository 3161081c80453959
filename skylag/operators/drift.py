"""Feature drift between new departures and the training data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions.times import week_start
from skylag.operators.joins import force_shuffle_join
from skylag.operators.profiling import unpivot_columns
from skylag.operators.quantiles import cumulative_value_counts
from skylag.runtime import materialize


def _count_values_with_nulls(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute value counts per group and feature, including nulls."""
    unpivoted_df = unpivot_columns(df, features, "feature", "double", keep=by)
    return materialize(
        unpivoted_df.groupBy(*by, "feature", "value").agg(F.count("*").alias("n"))
    )


def _compute_ecdf(counts_df: DataFrame, by: Sequence[str], prefix: str) -> DataFrame:
    """Compute each group's empirical CDF just below and at each value, ignoring nulls."""
    return cumulative_value_counts(
        counts_df.filter(F.col("value").isNotNull()), by
    ).select(
        *by,
        "value",
        F.try_divide(F.col("n_so_far") - F.col("n"), "n_total").alias(
            f"{prefix}_below"
        ),
        F.try_divide("n_so_far", "n_total").alias(f"{prefix}_up_to"),
    )


def _null_count() -> Column:
    return F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0))


def compute_weekly_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    features: Sequence[str] = schemas.NUMERIC_FEATURES,
) -> DataFrame:
    """Compute both null rates and the Kolmogorov-Smirnov `distance` per week and feature.

    A week's ECDF is constant between its observed values, so the largest difference from the
    baseline occurs at or just below one of them. The baseline ECDF is therefore looked up only at
    those values instead of being replicated for every week.
    """
    by = ["week_start", "feature"]
    dated_df = current_df.withColumn(
        "week_start", week_start(F.col("scheduled_departure"))
    )
    weekly_counts_df = _count_values_with_nulls(
        dated_df.filter(F.col("week_start").isNotNull()), features, ["week_start"]
    )
    baseline_counts_df = _count_values_with_nulls(baseline_df, features, [])
    padded_baseline_df = (
        baseline_counts_df.unionByName(
            weekly_counts_df.select("feature", "value", F.lit(0).alias("n"))
        )
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("n"))
    )
    baseline_ecdf_df = force_shuffle_join(
        _compute_ecdf(padded_baseline_df, ["feature"], "base")
    )
    ecdf_diffs = (
        F.abs(F.col(f"week_{suffix}") - F.col(f"base_{suffix}"))
        for suffix in ("below", "up_to")
    )
    distances_df = (
        _compute_ecdf(weekly_counts_df, by, "week")
        .join(baseline_ecdf_df, ["feature", "value"])
        .groupBy(*by)
        .agg(F.max(F.greatest(*ecdf_diffs)).alias("distance"))
    )
    null_rate = _null_count() / F.sum("n")
    baseline_nulls_df = baseline_counts_df.groupBy("feature").agg(
        null_rate.alias("baseline_null_share")
    )
    return (
        weekly_counts_df.groupBy(*by)
        .agg((F.sum("n") - _null_count()).alias("n"), null_rate.alias("null_share"))
        .join(baseline_nulls_df, "feature", "left")
        .join(distances_df, by, "left")
    )
