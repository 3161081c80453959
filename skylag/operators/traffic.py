"""Traffic and punctuality aggregations over the output of `movements.to_analysis_schema`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions import times
from skylag.functions.flights import punctuality_aggregates

EXTRACT_ROWS = 10_000


def _filter_scheduled(flights: DataFrame) -> DataFrame:
    return flights.filter(F.col("scheduled_date").isNotNull())


def _flight_date() -> Column:
    return F.col("scheduled_date").cast("date").alias("flight_date")


def _cargo_class_counts(condition: Column) -> list[Column]:
    return [
        F.count_if(condition & ~F.col("cargo")).alias("pax_flights"),
        F.count_if(condition & F.col("cargo")).alias("cargo_flights"),
    ]


def daily_counts(flights: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count flights per scheduled date and direction."""
    grouped = _filter_scheduled(flights).groupBy(*group_cols, _flight_date(), "arrival")
    return grouped.agg(F.count("*").alias("flights"))


def weekday_counts(flights: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count passenger and cargo flights per direction for all seven weekdays, Monday first."""
    weekday = times.weekday_from_monday(F.col("scheduled_date"))
    counts_by_day = F.array(
        *(F.struct(*_cargo_class_counts(weekday == day)) for day in range(1, 8))
    )
    return (
        _filter_scheduled(flights)
        .groupBy(*group_cols, "arrival")
        .agg(counts_by_day.alias("week"))
        .select(
            *group_cols, "arrival", F.posexplode("week").alias("position", "counts")
        )
        .withColumn("weekday", F.col("position") + 1)
        .withColumn("weekday_name", times.weekday_name(F.col("weekday")))
        .select(*group_cols, "arrival", "weekday", "weekday_name", "counts.*")
    )


def hour_counts(flights: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count passenger and cargo flights per direction and scheduled hour."""
    hour = F.hour("scheduled_date").alias("scheduled_hour")
    return (
        _filter_scheduled(flights)
        .groupBy(*group_cols, "arrival", hour)
        .agg(*_cargo_class_counts(F.lit(True)))
    )


def airline_performance(flights: DataFrame) -> DataFrame:
    """Aggregate traffic and punctuality per hub, date, direction, cargo class and airline."""
    grouped = _filter_scheduled(flights).groupBy(
        "hub", _flight_date(), "arrival", "cargo", "airline"
    )
    return grouped.agg(*punctuality_aggregates(F.col("delayed_minutes")))


def latest_flights(flights: DataFrame, limit: int = EXTRACT_ROWS) -> DataFrame:
    """Return the latest `limit` scheduled flights, breaking ties on all columns for determinism."""
    sort_order = (
        F.desc("scheduled_date"),
        "arrival",
        "cargo",
        F.asc_nulls_last("delayed_minutes"),
    )
    return (
        _filter_scheduled(flights)
        .select(*schemas.EXTRACT.names)
        .orderBy(*sort_order)
        .limit(limit)
    )
