from datetime import datetime

from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions import times
from skylag.operators import features
from tests.support import after, make_arrival, departure, make_df, collect_sorted_tuples

AIRLINES = [
    {"iata": "AA", "aircrafts": 10},
    {"iata": "TW", "aircrafts": 3},
    {"iata": "TW", "aircrafts": 7},
    {"iata": "NA", "aircrafts": None},
    {"iata": None, "aircrafts": 99},
]


def tables(spark, departures, arrivals=()):
    return (
        make_df(spark, schemas.DEPARTURES, departures),
        make_df(spark, schemas.ARRIVALS, arrivals),
        make_df(spark, schemas.AIRLINES, AIRLINES),
    )


def test_training_row_contains_twelve_features_and_label(spark):
    same_route_departures = [
        departure(60, None, flight_num="ZZ 9", cargo=True),
        departure(24 * 60, airline="B"),
    ]
    inputs = tables(
        spark, [departure(0, 15), *same_route_departures], [make_arrival(-800, -4)]
    )
    training_df = features.training_table(*inputs)
    assert collect_sorted_tuples(training_df.filter("delayed = 1")) == [
        (
            "AA 2",
            after(0),
            "HUB",
            22,
            7,
            12,
            1,
            800.0,
            -4.0,
            "FAR",
            "AA",
            10,
            0,
            2,
            1,
            1,
        )
    ]


def test_delay_label_starts_at_fifteen_minutes_and_requires_both_timestamps(spark):
    departures = [
        departure(0, 14),
        departure(1, 15),
        departure(2, None),
        departure(None),
    ]
    training_df = features.training_table(*tables(spark, departures))
    assert collect_sorted_tuples(
        training_df, "scheduled_departure", "delayed", "route_flight_options"
    ) == [
        (after(0), 0, 1),
        (after(1), 1, 1),
        (after(2), None, 1),
        (None, None, None),
    ]


def test_duplicate_iata_code_fans_out_join_unless_airlines_are_deduplicated(spark):
    flight_nums = ["TW 1", "NA 1", "aa 1", "A", None]
    departures_df, _, airlines_df = tables(
        spark, [departure(flight_num=n) for n in flight_nums]
    )
    enriched_df = features.with_fleet_size(departures_df, airlines_df)
    assert collect_sorted_tuples(enriched_df, "iata", "fleet_size", "listings") == [
        ("A", None, 0),
        ("NA", None, 1),
        ("TW", 3, 2),
        ("TW", 7, 2),
        ("aa", None, 0),
        (None, None, 0),
    ]
    deduplicated_df = features.with_fleet_size(
        departures_df, features.deduplicate_airlines(airlines_df)
    )
    assert collect_sorted_tuples(
        deduplicated_df.filter("iata = 'TW'"), "fleet_size"
    ) == [(7,)]


def test_expands_scenarios_only_for_pending_inbound_flights(spark):
    departures = [
        departure(airline=airline) for airline in ("landed", "none", "pending")
    ]
    arrivals = [
        make_arrival(-60, 7, airline="landed"),
        make_arrival(-60, None, airline="pending"),
    ]
    scenarios_df = features.expand_scenarios(
        features.departure_features(*tables(spark, departures, arrivals))
    )
    assert collect_sorted_tuples(
        scenarios_df, "airline", "prediction_type", "arrival_delay", "actual_arrival"
    ) == [
        ("landed", "Actual", 7.0, after(-53)),
        ("none", "Actual", None, None),
        *(
            ("pending", "Tentative", delay, after(delay - 60))
            for delay in (0, 45, 90, 180)
        ),
    ]


def test_route_options_can_be_counted_per_cargo_class(spark):
    rows = [
        departure(),
        departure(),
        departure(flight_num=None, airline=None, cargo=True),
    ]
    options_df = features.count_route_options(
        make_df(spark, schemas.DEPARTURES, rows), within=["cargo"]
    )
    assert collect_sorted_tuples(
        options_df, "cargo", "route_flight_options", "route_airline_options"
    ) == [
        (False, 1, 1),
        (True, 0, 0),
    ]


def test_time_functions_ignore_session_timezone_dst(spark):
    sunday = times.timestamp_ntz_literal(datetime(2024, 3, 10, 1, 30))
    one_hour_later = times.add_minutes(sunday, F.lit(60.0))
    column_exprs = {
        "later": one_hour_later,
        "minutes": times.minutes_between(
            one_hour_later, times.timestamp_ntz_literal(datetime(2024, 3, 10, 3, 30))
        ),
        "from_monday": times.weekday_from_monday(sunday),
        "from_sunday": times.weekday_from_sunday(sunday),
        "name": times.weekday_name(times.weekday_from_monday(sunday)),
        "week": times.week_start(sunday).cast("string"),
    }
    assert collect_sorted_tuples(
        spark.range(1).withColumns(column_exprs), *column_exprs
    ) == [(datetime(2024, 3, 10, 2, 30), 60.0, 7, 1, "Sunday", "2024-03-04")]
