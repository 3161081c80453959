"""Point-in-time warehouse metrics as of the end of each night.

A late-arriving response affects its own night and every later one. Metrics are therefore stored as
nightly deltas per flight date rather than as nightly totals. A night's metrics are the cumulative
sum of the deltas up to that night, and new data only rewrites the flight dates it belongs to.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions.flights import hub_airport, is_late
from skylag.functions.times import minutes_between
from skylag.operators.boards import REPLY_ORDER
from skylag.operators.features import ACTUAL
from skylag.operators.metrics import auc_by_group, cumulative_score_counts
from skylag.operators.movements import MOVEMENT_KEY, select_direction
from skylag.operators.outcomes import FLIGHT_KEY, filter_pre_departure
from skylag.operators.revisions import filter_complete_keys

FIRM_FORECASTS = schemas.build_schema(
    schemas.select_fields(schemas.PREDICTIONS, *FLIGHT_KEY, "prediction_prob"),
    night=schemas.DATE,
)
CHANGES = schemas.build_schema(
    flight_date=schemas.DATE,
    hub=schemas.STRING,
    night=schemas.DATE,
    threshold=schemas.DOUBLE,
    **dict.fromkeys(("flights", "positives", "negatives"), schemas.LONG),
)

_COUNTS = (
    "replies",
    "rejected",
    "flights",
    "scored",
    "predicted_late",
    "judged",
    "late",
)
SUMMARY = schemas.build_schema(
    run_date=schemas.DATE,
    hub=schemas.STRING,
    **dict.fromkeys(_COUNTS, schemas.LONG),
    auc=schemas.DOUBLE,
)


def _date_of(timestamp_col: str, alias: str) -> Column:
    return F.col(timestamp_col).cast("date").alias(alias)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _sums(*columns: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]


def firm_forecasts(predictions: DataFrame) -> DataFrame:
    """Return the scores of pre-departure `ACTUAL` predictions, with the `night` they were made."""
    actual_predictions = filter_pre_departure(predictions).filter(
        F.col("prediction_type") == ACTUAL
    )
    return actual_predictions.select(
        *FLIGHT_KEY, "prediction_prob", _date_of("prediction_date", "night")
    )


def nightly_changes(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute `CHANGES` for a set of flight dates from all their observations and `firm_forecasts`.

    `flights` counts the flights first seen that night. `positives` and `negatives` are deltas in
    the number of labeled departures per score. A negative delta retracts a revised departure.
    """
    first_seen = (
        filter_complete_keys(observations)
        .groupBy(*MOVEMENT_KEY)
        .agg(F.min("fetched_at").cast("date").alias("night"))
        .select(
            _date_of("scheduled_time", "flight_date"),
            hub_airport().alias("hub"),
            "night",
        )
    )
    return (
        _union_by_name(
            first_seen.withColumn("flights", F.lit(1)),
            _evaluation_deltas(observations, forecasts),
        )
        .groupBy("flight_date", "hub", "night", "threshold")
        .agg(*_sums("flights", "positives", "negatives"))
        .filter("flights != 0 OR positives != 0 OR negatives != 0")
    )


def _evaluation_deltas(observations: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Emit +1 for each departure state with a score and an outcome, and -1 once it is superseded."""
    reports = (
        select_direction(filter_complete_keys(observations), arrival=False)
        .withColumn("cargo", F.col("cargo").cast("int"))
        .withColumn("report", F.struct(*REPLY_ORDER, "actual_departure"))
        .select(*FLIGHT_KEY, _date_of("fetched_at", "night"), "report")
    )
    events = _union_by_name(
        reports, forecasts.withColumn("forecast", F.struct("night", "prediction_prob"))
    )
    # After this aggregation a flight has at most one row per night.
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy("night")
    states = events.groupBy(*FLIGHT_KEY, "night").agg(
        F.max(F.max("report")).over(flight_window)["actual_departure"].alias("actual"),
        F.max(F.max("forecast"))
        .over(flight_window)["prediction_prob"]
        .alias("threshold"),
        F.lead("night").over(flight_window).alias("next_night"),
    )
    label = is_late(
        minutes_between(F.col("scheduled_departure"), F.col("actual"))
    ).cast("int")
    sign = F.col("sign")
    return (
        states.dropna(subset=["actual", "threshold"])
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .select(
            _date_of("scheduled_departure", "flight_date"),
            F.col("origin").alias("hub"),
            F.when(sign > 0, F.col("night"))
            .otherwise(F.col("next_night"))
            .alias("night"),
            "threshold",
            (sign * label).alias("positives"),
            (sign * (1 - label)).alias("negatives"),
        )
        .dropna(subset=["night"])
    )


def nightly_summary(
    run_dates: Sequence[date],
    known_hubs: DataFrame,
    responses: DataFrame,
    predictions: DataFrame,
    deltas: DataFrame,
) -> DataFrame:
    """Build the `SUMMARY` for the latest `run_dates`, for each hub that had responded by then.

    `responses` (including their `verdict`) and `predictions` cover only these run dates.
    `deltas` must cover the full history.
    """
    group_cols = ["run_date", "hub"]
    night = F.col("night")
    first_run_date = F.lit(min(run_dates))

    def explode_run_dates(df: DataFrame) -> DataFrame:
        affected_dates = F.filter(
            F.lit(list(run_dates)), lambda run_date: run_date >= night
        )
        return df.withColumn("run_date", F.explode(affected_dates)).drop("night")

    response_counts = (
        responses.select(
            _date_of("fetched_at", "run_date"), "hub", "reply_id", "verdict"
        )
        .distinct()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("replies"), F.count("verdict").alias("rejected"))
    )
    hubs = known_hubs.select(first_run_date.alias("night"), "hub").union(
        response_counts.select(*group_cols)
    )
    grouped_predictions = predictions.groupBy(
        _date_of("prediction_date", "run_date"), F.col("origin").alias("hub")
    )
    sum_exprs = _sums("flights", "positives", "negatives")
    grouped_deltas = deltas.groupBy(
        "hub", "threshold", F.greatest(night, first_run_date).alias("night")
    )
    totals = (
        explode_run_dates(grouped_deltas.agg(*sum_exprs))
        .groupBy(*group_cols, "threshold")
        .agg(*sum_exprs)
    )
    eval_metrics = auc_by_group(
        cumulative_score_counts(totals.dropna(subset=["threshold"]), group_cols),
        group_cols,
    ).select(
        *group_cols,
        (F.col("positives") + F.col("negatives")).alias("judged"),
        F.col("positives").alias("late"),
        "auc",
    )
    all_metrics = _union_by_name(
        explode_run_dates(hubs),
        response_counts,
        totals.select(*group_cols, "flights"),
        grouped_predictions.agg(
            F.count("*").alias("scored"), F.sum("prediction").alias("predicted_late")
        ),
        eval_metrics,
    )
    return all_metrics.groupBy(*group_cols).agg(
        *_sums(*_COUNTS), F.max("auc").alias("auc")
    )
