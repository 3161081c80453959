"""Join stored predictions to actual flight outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions import flights
from skylag.operators.features import ACTUAL, TENTATIVE
from skylag.operators.joins import (
    first_per_key,
    latest_per_key,
    skew_aware_lookup,
    force_shuffle_join,
)

FLIGHT_KEY = ("flight_num", "scheduled_departure", "origin", "destination", "cargo")

# A deployed model is identified by its threshold. Each prediction type is evaluated separately.
MODEL_AND_TYPE = ("model_threshold", "prediction_type")


def departed_flights(departures: DataFrame) -> DataFrame:
    """Return the key (cast to the predictions schema) and actual time of departed flights."""
    departed = departures.filter(flights.all_not_null(*FLIGHT_KEY, "actual_departure"))
    return departed.withColumn("cargo", F.col("cargo").cast("int")).select(
        *FLIGHT_KEY, "actual_departure"
    )


def flight_outcomes(departures: DataFrame) -> DataFrame:
    """Return one row per departed flight with its latest actual time and `delayed` label."""
    return (
        departed_flights(departures)
        .groupBy(*FLIGHT_KEY)
        .agg(F.max("actual_departure").alias("actual_departure"))
        .withColumn("delayed", flights.is_late(flights.departure_delay()).cast("int"))
    )


def filter_pre_departure(predictions: DataFrame) -> DataFrame:
    """Keep predictions that have a complete flight key and precede the scheduled departure."""
    is_pre_departure = F.col("prediction_date").cast("timestamp_ntz") < F.col(
        "scheduled_departure"
    )
    return predictions.filter(flights.all_not_null(*FLIGHT_KEY) & is_pre_departure)


def label_predictions(predictions: DataFrame, departures: DataFrame) -> DataFrame:
    """Join every pre-departure prediction for a departed flight to its outcome."""
    return skew_aware_lookup(
        filter_pre_departure(predictions),
        flight_outcomes(departures),
        FLIGHT_KEY,
        "inner",
    )


def label_final_predictions(predictions: DataFrame, departures: DataFrame) -> DataFrame:
    """Join each flight's latest pre-departure `ACTUAL` prediction to its outcome."""
    order_cols = ("prediction_date", "prediction_prob", "prediction")
    actual_predictions = filter_pre_departure(predictions).filter(
        F.col("prediction_type") == ACTUAL
    )
    latest = latest_per_key(
        actual_predictions.select(*FLIGHT_KEY, *order_cols), FLIGHT_KEY, order_cols
    )
    return latest.join(
        force_shuffle_join(flight_outcomes(departures)), list(FLIGHT_KEY)
    )


def deduplicate_scored_flights(scored: DataFrame) -> DataFrame:
    """Deduplicate scored training rows per flight by max value, as in `label_final_predictions`."""
    grouped = scored.filter(flights.all_not_null(*FLIGHT_KEY, "delayed")).groupBy(
        *FLIGHT_KEY
    )
    return grouped.agg(
        *(F.max(c).alias(c) for c in ("prediction_prob", "prediction", "delayed"))
    )


def nearest_scenarios(predictions: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Select the what-if scenario closest to the inbound's `real_delay` for each run and flight."""
    inbound_key = (
        "arrival_flight_num",
        "scheduled_arrival",
        "origin",
        "destination",
        "cargo",
    )
    inbound_delays = (
        arrivals.select(
            F.col("flight_num").alias("arrival_flight_num"),
            "scheduled_arrival",
            F.col("destination").alias("origin"),
            F.col("origin").alias("destination"),
            F.col("cargo").cast("int"),
            flights.arrival_delay().alias("real_delay"),
        )
        .filter(flights.all_not_null(*inbound_key, "real_delay"))
        .groupBy(*inbound_key)
        .agg(F.max("real_delay").alias("real_delay"))
    )
    scenarios = predictions.filter(
        (F.col("prediction_type") == TENTATIVE)
        & flights.all_not_null("flight_num", "scheduled_departure", "arrival_delay")
    )
    run_flight_key = ("prediction_date", *FLIGHT_KEY)
    matched = skew_aware_lookup(scenarios, inbound_delays, inbound_key, "inner").select(
        *run_flight_key, "real_delay", "arrival_delay", "prediction_prob", "prediction"
    )
    sort_order = [
        F.abs(F.col("arrival_delay") - F.col("real_delay")).asc(),
        F.asc("arrival_delay"),
        F.desc("prediction_prob"),
        F.desc("prediction"),
        F.asc("real_delay"),
    ]
    return first_per_key(matched, run_flight_key, sort_order)
