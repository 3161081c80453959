"""Exact quantiles and outlier trimming, computed from value counts rather than sorted rows."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.joins import broadcast_groups, join_groups
from skylag.operators.running import running_totals

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the row count `n` for each non-null `value` of a column."""
    non_null = df.filter(F.col(column).isNotNull())
    return non_null.groupBy(*group_cols, F.col(column).alias("value")).agg(
        F.count("*").alias("n")
    )


def cumulative_value_counts(
    counts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `n_so_far`, the number of rows at or below each value, and the group's `n_total`."""
    return running_totals(counts, group_cols, "value", ["n"])


def quantile(p: float) -> Column:
    """Aggregate cumulative value counts by interpolating at zero-based position (n - 1) * p.

    This is definition 7 of Hyndman and Fan (1996). The position is kept as an integer ratio, so a
    quantile that falls on a value equals it exactly, which matters when trimming.
    """
    if not 0 <= p <= 1:
        raise ValueError(f"not a share from 0 to 1: {p}")
    fraction = Fraction(p).limit_denominator(10**6)
    scaled_position = (F.col("n_total") - 1) * fraction.numerator
    scale = fraction.denominator
    lower = F.min(F.when(F.col("n_so_far") * scale > scaled_position, F.col("value")))
    upper = F.min(
        F.when((F.col("n_so_far") - 1) * scale >= scaled_position, F.col("value"))
    )
    return lower + (upper - lower) * F.max(scaled_position % scale) / scale


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return each group's non-null count `n` and one named quantile column per probability."""
    return (
        cumulative_value_counts(value_counts(df, column, group_cols), group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n"),
            *(quantile(p).alias(name) for name, p in probabilities.items()),
        )
    )


def quantile_bounds(
    df: DataFrame, column: str, probabilities: tuple[float, float]
) -> tuple[float | None, float | None]:
    """Return two quantiles of a whole column, or (None, None) if it has no non-null values."""
    bounds = exact_quantiles(
        df, column, {"low": probabilities[0], "high": probabilities[1]}
    ).first()
    return bounds["low"], bounds["high"]


def trim_tails(
    df: DataFrame,
    column: str,
    probabilities: tuple[float, float],
    group_cols: Sequence[str],
    counts: DataFrame | None = None,
    max_groups: int | None = None,
) -> DataFrame:
    """Keep the rows whose `column` lies strictly between two quantiles of their group.

    Pass `counts` to reuse precomputed value counts, and `max_groups` if key cardinality is bounded.
    """
    cumulative = cumulative_value_counts(
        value_counts(df, column, group_cols) if counts is None else counts, group_cols
    )
    bounds = cumulative.groupBy(*group_cols).agg(
        quantile(probabilities[0]).alias("low"),
        quantile(probabilities[1]).alias("high"),
    )
    within_bounds = (F.col(column) > F.col("low")) & (F.col(column) < F.col("high"))
    joined = join_groups(df, broadcast_groups(bounds, max_groups), group_cols)
    return joined.filter(within_bounds).drop("low", "high")
