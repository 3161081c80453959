"""Delay propagation from inbound flights to their linked departures."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions import flights
from skylag.operators.features import SCENARIO_DELAYS
from skylag.operators.joins import force_shuffle_join
from skylag.operators.linking import (
    LINK_KEY,
    NARROW_LOOKBACK,
    STANDARD_LOOKBACK,
    LookbackWindow,
    join_slots,
    find_slot_inbounds,
)


def carrier_inbound_summary(linked: DataFrame) -> DataFrame:
    """Aggregate linked departures, mean inbound delay and late rate by carrier and cargo class."""
    carrier = flights.carrier_code(F.col("flight_num")).alias("iata")
    return linked.groupBy(carrier, "cargo").agg(
        F.count("*").alias("flights"),
        F.count("scheduled_arrival").alias("linked"),
        F.avg(flights.arrival_delay()).alias("mean_inbound_delay"),
        F.avg(flights.is_late(flights.departure_delay()).cast("int")).alias(
            "late_share"
        ),
    )


def _inbound_state() -> Column:
    """Bucket the inbound as `none`, `pending`, `early` or a scenario delay range like `45-89`."""
    edges = [int(minutes) for minutes in SCENARIO_DELAYS]
    delay = flights.arrival_delay()
    state = (
        F.when(F.col("scheduled_arrival").isNull(), "none")
        .when(delay.isNull(), "pending")
        .when(delay < edges[0], "early")
    )
    for low, high in pairwise(edges):
        state = state.when(delay < high, f"{low}-{high - 1}")
    return state.otherwise(f"{edges[-1]}+")


def punctuality_by_inbound_state(linked: DataFrame) -> DataFrame:
    """Aggregate departure punctuality by cargo class and inbound delay bucket."""
    return (
        linked.groupBy("cargo", _inbound_state().alias("inbound_state"))
        .agg(*flights.punctuality_aggregates(flights.departure_delay()))
        .withColumnRenamed("mean_delay", "mean_departure_delay")
    )


def compare_lookback_windows(
    departures: DataFrame,
    arrivals: DataFrame,
    wide: LookbackWindow = STANDARD_LOOKBACK,
    narrow: LookbackWindow = NARROW_LOOKBACK,
) -> DataFrame:
    """Count, per hub, the departures linked under each lookback and those whose inbound differs."""
    wide_inbounds, narrow_inbounds = (
        find_slot_inbounds(departures, arrivals, lookback).withColumnRenamed(
            "inbound", name
        )
        for name, lookback in (("wide", wide), ("narrow", narrow))
    )
    linked = join_slots(
        departures,
        wide_inbounds.join(force_shuffle_join(narrow_inbounds), ["minute", *LINK_KEY]),
    )
    return linked.groupBy("origin").agg(
        F.count("*").alias("flights"),
        F.count("wide").alias("linked_wide"),
        F.count("narrow").alias("linked_narrow"),
        F.count_if(F.col("wide") != F.col("narrow")).alias("relinked"),
    )
