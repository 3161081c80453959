"""Conversions between the arrival and departure tables and a combined movements table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.flights import hub_airport
from skylag.functions.times import minutes_between

# Natural key of a movement, shared by all repeated reports of it.
MOVEMENT_KEY = (
    "arrival",
    "cargo",
    "scheduled_time",
    "flight_num",
    "origin",
    "destination",
)

_ARRIVAL_TIME_COLUMNS = {
    "scheduled_time": "scheduled_arrival",
    "actual_time": "actual_arrival",
}
_DEPARTURE_TIME_COLUMNS = {
    "scheduled_time": "scheduled_departure",
    "actual_time": "actual_departure",
}
_MOVEMENT_TIME_COLUMNS = {
    specific: generic
    for mapping in (_ARRIVAL_TIME_COLUMNS, _DEPARTURE_TIME_COLUMNS)
    for generic, specific in mapping.items()
}


def select_direction(movements: DataFrame, arrival: bool) -> DataFrame:
    """Filter to arrivals or departures and rename the two time columns for that direction."""
    column_mapping = _ARRIVAL_TIME_COLUMNS if arrival else _DEPARTURE_TIME_COLUMNS
    return movements.filter(F.col("arrival") == arrival).withColumnsRenamed(
        column_mapping
    )


def split_directions(movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split movements into arrivals and departures."""
    return select_direction(movements, arrival=True), select_direction(
        movements, arrival=False
    )


def union_movements(*dfs: DataFrame) -> DataFrame:
    """Union batches of either direction using `scheduled_time` and `actual_time`, keeping duplicates."""
    renamed_dfs = (df.withColumnsRenamed(_MOVEMENT_TIME_COLUMNS) for df in dfs)
    return reduce(DataFrame.unionByName, renamed_dfs)


def to_analysis_schema(movements: DataFrame) -> DataFrame:
    """Convert movements to the CSV extract schema, plus `hub` and `airline`.

    The traffic and delay operators expect this schema, so they work on stored flights and extracts.
    """
    return movements.select(
        hub_airport().alias("hub"),
        "airline",
        F.col("scheduled_time").alias("scheduled_date"),
        "arrival",
        "cargo",
        minutes_between(F.col("scheduled_time"), F.col("actual_time")).alias(
            "delayed_minutes"
        ),
    )
