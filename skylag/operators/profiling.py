"""Column profiling. Each profile covers all requested columns in a single table scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators.joins import broadcast_if_small
from skylag.operators.quantiles import QUARTILES, quantile, value_counts
from skylag.operators.running import running_totals
from skylag.runtime import create_local_df, materialize


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    dtype: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns`, with each column's name in `name_col` and its `value` cast to `dtype`."""
    cast_df = df.select(*keep, *(F.col(column).cast(dtype) for column in columns))
    return cast_df.unpivot(list(keep), list(columns), name_col, "value")


def column_value_counts(
    df: DataFrame, columns: Sequence[str], name_col: str, dtype: str = "double"
) -> DataFrame:
    """Compute value counts for multiple columns, with each column's name in `name_col`."""
    return value_counts(
        unpivot_columns(df, columns, name_col, dtype), "value", [name_col]
    )


def fill_missing_names(
    stats: DataFrame, column: str, names: Sequence[str]
) -> DataFrame:
    """Left join `names` to `stats` on `column`, so that each missing name gets a row of nulls."""
    schema = schemas.build_schema(**{column: schemas.STRING})
    names_df = create_local_df(stats.sparkSession, [(name,) for name in names], schema)
    return names_df.join(stats, column, "left")


def describe_counts(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute per-group count, mean, sample stddev, range and exact quartiles from value counts."""
    value, n = F.col("value"), F.col("n")
    cumulative = running_totals(
        counts.withColumn("mass", value * n), group_cols, "value", ["n", "mass"]
    )
    mean = F.col("mass_total") / F.col("n_total")
    return cumulative.groupBy(*group_cols).agg(
        F.sum(n).alias("n"),
        F.max(mean).alias("mean"),
        F.sqrt(F.try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)).alias("std"),
        F.min(value).alias("min_value"),
        *(quantile(p).alias(name) for name, p in QUARTILES.items()),
        F.max(value).alias("max_value"),
    )


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of summary statistics per numeric column, ignoring that column's nulls."""
    stats = describe_counts(
        column_value_counts(df, columns, "column_name"), ["column_name"]
    )
    return fill_missing_names(stats, "column_name", columns).fillna({"n": 0})


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null (`missing`) and non-null (`present`) values in each column."""
    counts = df.agg(
        F.count("*").alias("all_rows"), *(F.count(c).alias(c) for c in columns)
    )
    return counts.unpivot("all_rows", list(columns), "column_name", "present").select(
        "column_name",
        (F.col("all_rows") - F.col("present")).alias("missing"),
        "present",
    )


def frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each non-null `category` in each column."""
    counts = column_value_counts(df, columns, "column_name", "string")
    return counts.withColumnRenamed("value", "category")


def _bin_index(value: Column, start: Column, end: Column, num_bins: Column) -> Column:
    """Return a value's bin index, using decimals if possible to avoid rounding errors at edges."""
    value_dec, start_dec, end_dec = (
        col.try_cast("decimal(26, 12)") for col in (value, start, end)
    )
    exact_index = F.call_function(
        "div",
        (value_dec - start_dec) * num_bins,
        F.nullif(end_dec - start_dec, F.lit(0)),
    )
    return F.least(
        F.coalesce(exact_index, F.width_bucket(value, start, end, num_bins) - 1),
        num_bins - 1,
    )


def histograms(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Compute equal-width histograms of the columns in `bins`, including empty bins.

    Each bin covers [`lo`, `hi`), except the last, which also includes the maximum. A constant
    column gets a range of width 1 centered on its value.
    """
    counts = materialize(column_value_counts(df, list(bins), "series"))
    padding = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bins_by_column = F.map_from_arrays(F.lit(list(bins)), F.lit(list(bins.values())))
    ranges = broadcast_if_small(
        counts.groupBy("series").agg(
            (F.min("value") - padding).alias("start"),
            (F.max("value") + padding).alias("end"),
            bins_by_column[F.col("series")].alias("bins"),
        )
    )
    start = F.col("start")
    end = F.col("end")
    num_bins = F.col("bins")
    binned_counts = counts.join(ranges, "series").select(
        *ranges.columns,
        _bin_index(F.col("value"), start, end, num_bins).cast("int").alias("bin"),
        "n",
    )
    all_bins = ranges.select(
        "*", F.explode(F.sequence(F.lit(0), num_bins - 1)).alias("bin")
    )

    def bin_edge(index: Column) -> Column:
        return F.when(index == num_bins, end).otherwise(
            start + (end - start) * index / num_bins
        )

    return (
        binned_counts.unionByName(all_bins.withColumn("n", F.lit(0)))
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("n").alias("n"))
        .withColumns({"lo": bin_edge(F.col("bin")), "hi": bin_edge(F.col("bin") + 1)})
        .select("series", "bin", "lo", "hi", "n")
    )
