"""Column expressions for a flight's carrier, hub and punctuality."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skylag.functions.times import minutes_between

# Industry-standard threshold for a late flight.
LATE_THRESHOLD_MINUTES = 15


def carrier_code(flight_num: Column) -> Column:
    """Extract the two-character carrier code from the start of a flight number."""
    return F.substring(flight_num, 1, 2)


def hub_airport() -> Column:
    """Return the reporting airport: the destination of an arrival or the origin of a departure."""
    return F.when(F.col("arrival"), F.col("destination")).otherwise(F.col("origin"))


def departure_delay() -> Column:
    """Return the departure delay in minutes, or null if the scheduled or actual time is null."""
    return minutes_between(F.col("scheduled_departure"), F.col("actual_departure"))


def arrival_delay() -> Column:
    """Return the arrival delay in minutes, or null if the scheduled or actual time is null."""
    return minutes_between(F.col("scheduled_arrival"), F.col("actual_arrival"))


def is_late(delay: Column, threshold_minutes: float = LATE_THRESHOLD_MINUTES) -> Column:
    """Return whether the delay is at least `threshold_minutes`, or null if the delay is null."""
    return delay >= threshold_minutes


def all_not_null(*columns: str) -> Column:
    """Return whether all the given columns are non-null."""
    condition = F.lit(True)
    for column in columns:
        condition &= F.col(column).isNotNull()
    return condition


def punctuality_aggregates(delay: Column) -> list[Column]:
    """Build the `flights`, `timed`, `late` and `mean_delay` aggregates for a delay in minutes."""
    return [
        F.count("*").alias("flights"),
        F.count(delay).alias("timed"),
        F.count_if(is_late(delay)).alias("late"),
        F.avg(delay).alias("mean_delay"),
    ]
