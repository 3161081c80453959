"""Feature engineering for the twelve departure features, shared by training and scoring."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions import flights, times
from skylag.operators.joins import broadcast_if_small, force_shuffle_join
from skylag.operators.linking import (
    STANDARD_LOOKBACK,
    LookbackWindow,
    flatten_inbound,
    join_slots,
    link_routes,
    find_slot_inbounds,
)
from skylag.operators.movements import split_directions

# Inbound delays, in minutes, to assume when the inbound flight has not landed yet.
SCENARIO_DELAYS = (0.0, 45.0, 90.0, 180.0)

ACTUAL = "Actual"
TENTATIVE = "Tentative"

ROUTE_DAY_KEY = ("origin", "destination", "departure_date")
MODEL_INPUT_COLUMNS = tuple(
    dict.fromkeys([*schemas.SCENARIO_INFO.names, *schemas.FEATURES.names])
)


def _with_departure_date(departures: DataFrame) -> DataFrame:
    return departures.withColumn(
        "departure_date", F.col("scheduled_departure").cast("date")
    )


def count_route_options(departures: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Count the distinct flight numbers and airlines per route and day.

    Passenger and cargo flights are counted together unless `within` includes `cargo`.
    """
    return (
        _with_departure_date(departures)
        .filter(flights.all_not_null("destination", "scheduled_departure"))
        .groupBy(*within, *ROUTE_DAY_KEY)
        .agg(
            F.count_distinct("flight_num").alias("route_flight_options"),
            F.count_distinct("airline").alias("route_airline_options"),
        )
    )


def _with_route_options(departures: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add the `count_route_options` columns to departures already partitioned by route."""
    keys = [*within, *ROUTE_DAY_KEY]
    source_columns = {
        "route_flight_options": "flight_num",
        "route_airline_options": "airline",
    }
    has_keys = flights.all_not_null(*keys)
    route_day_window = Window.partitionBy(*keys)
    count_exprs = {
        name: F.when(
            has_keys, F.size(F.collect_set(column).over(route_day_window)).cast("long")
        )
        for name, column in source_columns.items()
    }
    return (
        _with_departure_date(departures).withColumns(count_exprs).drop("departure_date")
    )


def deduplicate_airlines(airlines: DataFrame) -> DataFrame:
    """Return one row per carrier code, so that joining on it does not duplicate departures."""
    return airlines.groupBy("iata").agg(F.max("aircrafts").alias("aircrafts"))


def with_fleet_size(departures: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add the carrier code `iata`, its `fleet_size` and its number of `listings`.

    Carrier codes are not unique, so a departure fans out to one row per airline with its code.
    """
    fleets_df = airlines.filter(F.col("iata").isNotNull()).select(
        "iata",
        F.col("aircrafts").alias("fleet_size"),
        F.count("*").over(Window.partitionBy("iata")).alias("listings"),
    )
    with_carrier_df = departures.withColumn(
        "iata", flights.carrier_code(F.col("flight_num"))
    )
    return with_carrier_df.join(broadcast_if_small(fleets_df), "iata", "left").fillna(
        {"listings": 0}
    )


def departure_features(
    departures: DataFrame,
    arrivals: DataFrame,
    airlines: DataFrame,
    band: LookbackWindow = STANDARD_LOOKBACK,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inbound flight and all features to departures, independently per `within` group."""

    def link_skewed_routes(
        skewed_departures: DataFrame, skewed_arrivals: DataFrame
    ) -> DataFrame:
        # The number of slots per route and day is bounded, however many departures share them.
        slots = (
            find_slot_inbounds(skewed_departures, skewed_arrivals, band, within)
            .withColumn("departure_date", times.epoch_minute_to_date(F.col("minute")))
            .join(
                force_shuffle_join(count_route_options(skewed_departures, within)),
                [*within, *ROUTE_DAY_KEY],
            )
        )
        return join_slots(skewed_departures, slots.drop("departure_date"), within)

    add_route_options = partial(_with_route_options, within=within)
    linked_df = flatten_inbound(
        link_routes(
            departures, arrivals, band, within, link_skewed_routes, add_route_options
        )
    )
    scheduled_arrival = F.col("scheduled_arrival")
    scheduled_departure = F.col("scheduled_departure")
    return with_fleet_size(linked_df, airlines).withColumns(
        {
            "prev_arr_hour": F.hour(scheduled_arrival),
            "prev_arr_weekday": times.weekday_from_monday(scheduled_arrival),
            "dep_hour": F.hour(scheduled_departure),
            "dep_weekday": times.weekday_from_monday(scheduled_departure),
            "scheduled_turnaround": times.minutes_between(
                scheduled_arrival, scheduled_departure
            ),
            "arrival_delay": flights.arrival_delay(),
            "cargo": F.col("cargo").cast("int"),
        }
    )


def training_table(
    departures: DataFrame,
    arrivals: DataFrame,
    airlines: DataFrame,
    band: LookbackWindow = STANDARD_LOOKBACK,
) -> DataFrame:
    """Return past departures with features and the `delayed` label, null if they never departed."""
    return (
        departure_features(departures, arrivals, airlines, band)
        .withColumn("delayed", flights.is_late(flights.departure_delay()).cast("int"))
        .select(*schemas.TRAINING_TABLE.names)
    )


def prediction_type() -> Column:
    """Return Tentative if the linked inbound has not landed, or Actual if it has or there is none."""
    is_pending = (
        F.col("scheduled_arrival").isNotNull() & F.col("actual_arrival").isNull()
    )
    return F.when(is_pending, TENTATIVE).otherwise(ACTUAL)


def expand_scenarios(
    features_df: DataFrame, delays: Sequence[float] = SCENARIO_DELAYS
) -> DataFrame:
    """Add `prediction_type` and explode each Tentative row into one row per assumed inbound delay."""
    is_tentative = F.col("prediction_type") == TENTATIVE
    scenario_delays = F.when(is_tentative, F.lit(list(delays))).otherwise(
        F.array("arrival_delay")
    )
    scenario_arrival = times.add_minutes(
        F.col("scheduled_arrival"), F.col("arrival_delay")
    )
    return (
        features_df.withColumn("prediction_type", prediction_type())
        .withColumn("arrival_delay", F.explode(scenario_delays))
        .withColumn("actual_arrival", F.coalesce("actual_arrival", scenario_arrival))
    )


def build_scoring_input(
    horizon_df: DataFrame,
    airlines: DataFrame,
    band: LookbackWindow = STANDARD_LOOKBACK,
    delays: Sequence[float] = SCENARIO_DELAYS,
) -> DataFrame:
    """Build the model input for every `run_date` in a scoring horizon."""
    arrivals, departures = split_directions(horizon_df)
    features_df = departure_features(
        departures, arrivals, airlines, band, within=["run_date"]
    )
    return expand_scenarios(features_df, delays).select(
        "run_date", *MODEL_INPUT_COLUMNS
    )
