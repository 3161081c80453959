"""Approximations based on bounded-size sketches, for when the exact operators are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions.flights import all_not_null
from skylag.operators import metrics
from skylag.operators.copies import repeat_rows
from skylag.operators.joins import skew_aware_lookup
from skylag.operators.quantiles import QUARTILES
from skylag.runtime import materialize

# The quantile sketch's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000

# Relative error is about 0.8% for HLL with 2**14 registers and 1.1% for Theta with 2**13 entries.
_REGISTER_BITS = 14
_THETA_LG_NOM_ENTRIES = 13

# With 2**11 - 1 cut points, about 0.05% of the positives fall between two adjacent ones.
_CUT_BITS = 11

ROUTE_SUMMARIES = schemas.build_schema(
    destination=schemas.STRING,
    departure_date=schemas.DATE,
    flights=schemas.LONG,
    flight_sketch=schemas.BINARY,
    airline_sketch=schemas.BINARY,
)


def _hash_for_sketch(column: str) -> Column:
    """Hash non-null values, since distinct-count sketches would otherwise skip empty strings."""
    return F.when(F.col(column).isNotNull(), F.xxhash64(column))


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    group_cols: Sequence[str],
) -> DataFrame:
    """Estimate the quantile `value` per group and probability `p`, with the exact count `n`."""
    estimates = F.percentile_approx(column, list(probabilities), RANK_ACCURACY)
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"), estimates.alias("value"))
        .withColumn("p", F.lit(list(probabilities)))
        .select(*group_cols, "n", F.inline(F.arrays_zip("p", "value")))
    )


def approx_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's non-null values and estimate its cardinality and quartiles (if numeric)."""
    dtypes = dict(df.dtypes)

    def profile_column(name: str) -> Column:
        distinct_count = F.hll_sketch_estimate(
            F.hll_sketch_agg(_hash_for_sketch(name), _REGISTER_BITS)
        )
        quartiles = F.percentile_approx(name, list(QUARTILES.values()), RANK_ACCURACY)
        if dtypes[name] == "string":
            quartiles = F.lit(None)
        return F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("n"),
            distinct_count.alias("distinct_values"),
            quartiles.cast("array<double>").alias("q"),
        )

    quartiles = (F.col("q")[index].alias(name) for index, name in enumerate(QUARTILES))
    return (
        df.agg(F.array(*map(profile_column, columns)).alias("profiles"))
        .select(F.inline("profiles"))
        .select("feature", "n", "distinct_values", *quartiles)
    )


def daily_route_summaries(departures: DataFrame) -> DataFrame:
    """Count flights and build flight number and airline sketches per destination and day.

    Theta sketches retain the smallest hashes, so their union depends only on the set of values,
    not on duplicates or merge order.
    """
    departure_date = F.col("scheduled_departure").cast("date").alias("departure_date")
    return (
        departures.filter(all_not_null("destination", "scheduled_departure"))
        .groupBy("destination", departure_date)
        .agg(
            F.count("*").alias("flights"),
            F.theta_sketch_agg(
                _hash_for_sketch("flight_num"), _THETA_LG_NOM_ENTRIES
            ).alias("flight_sketch"),
            F.theta_sketch_agg(
                _hash_for_sketch("airline"), _THETA_LG_NOM_ENTRIES
            ).alias("airline_sketch"),
        )
    )


def monthly_route_options(summaries: DataFrame) -> DataFrame:
    """Merge daily sketches into distinct flight number and airline counts per destination and month."""

    def estimate_distinct(sketch_col: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_union_agg(sketch_col, _THETA_LG_NOM_ENTRIES)
        )

    month = F.trunc("departure_date", "month").alias("month_start")
    return summaries.groupBy("destination", month).agg(
        F.sum("flights").alias("flights"),
        estimate_distinct("flight_sketch").alias("flight_options"),
        estimate_distinct("airline_sketch").alias("airline_options"),
    )


def _with_cut_points(
    counts: DataFrame, cut_points: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Inner join score counts to their group's cut points without shuffling large groups."""
    keyed_counts, lookup = (
        df.withColumn("group", F.struct(*group_cols)) for df in (counts, cut_points)
    )
    return skew_aware_lookup(keyed_counts, lookup.drop(*group_cols), ["group"], "inner")


def _with_score_bin(counts: DataFrame) -> DataFrame:
    """Binary search the sorted `cuts` for each score's bin `band`: odd on a cut, otherwise even."""
    score = F.col("threshold")
    cuts_below = F.col("cuts_below")
    df = counts.withColumn("cuts_below", F.lit(0))
    for bit in reversed(range(_CUT_BITS)):
        is_above_cut = F.get("cuts", cuts_below + (2**bit - 1)) < score
        df = df.withColumn("cuts_below", cuts_below + is_above_cut.cast("int") * 2**bit)
    is_on_cut = F.get("cuts", cuts_below).eqNullSafe(score)
    return df.withColumn("band", 2 * cuts_below + is_on_cut.cast("int"))


def approx_quality(labeled: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate AUC and a near-optimal F1 threshold for each group that has both classes.

    Predictions are binned by quantiles of the positive-class scores, with a separate bin for each
    cut point. Unlike fixed-width bins, this bounds both errors for any score distribution: only the
    few positives within a bin can be misranked or lost by shifting a threshold.
    """
    counts = materialize(metrics.score_counts(labeled, group_cols))
    steps = 2**_CUT_BITS - 2
    probabilities = F.expr(
        f"array({', '.join(f'{step / steps}D' for step in range(steps + 1))})"
    )
    cut_points = (
        repeat_rows(counts.drop("negatives"), "positives")
        .groupBy(*group_cols)
        .agg(
            F.percentile_approx("threshold", probabilities, RANK_ACCURACY).alias("cuts")
        )
    )
    bin_counts = (
        _with_score_bin(_with_cut_points(counts, cut_points, group_cols))
        .groupBy(*group_cols, "band")
        .agg(
            F.min("threshold").alias("threshold"),
            *(F.sum(name).alias(name) for name in ("positives", "negatives")),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    descending_window = group_window.orderBy(F.desc("band"))
    sweep = bin_counts.withColumns(
        {
            "tp": F.sum("positives").over(descending_window),
            "fp": F.sum("negatives").over(descending_window),
            "positives_total": F.sum("positives").over(group_window),
        }
    )
    best = metrics.best_threshold_agg()
    return (
        sweep.groupBy(*group_cols)
        .agg(
            F.sum(F.col("positives") + F.col("negatives")).alias("cases"),
            F.sum("positives").alias("positives"),
            metrics.area_under_roc().alias("auc"),
            best["threshold"].alias("threshold"),
            best["f_score"].alias("f1"),
        )
        .filter(F.col("cases") > F.col("positives"))
    )
