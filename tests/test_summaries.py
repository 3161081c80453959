"""Tests for traffic, delay, column profile and forecast summaries against hand-computed values."""

from datetime import date

from skylag import schemas
from skylag.operators import (
    coverage,
    delays,
    forecasts,
    profiling,
    propagation,
    traffic,
)
from skylag.operators.linking import link_inbound
from skylag.operators.monitoring import lead_time_quality
from skylag.operators.movements import to_analysis_schema, union_movements
from skylag.operators.outcomes import nearest_scenarios, label_predictions
from tests.support import (
    DAY,
    after,
    make_arrival,
    departure,
    make_df,
    collect_sorted_tuples,
)

RUN = "2024-01-05 23:00:00"
LATER_RUN = "2024-01-07 23:00:00"


def log(spark, *rows):
    """Build predictions for the `departure()` flight, defaulting to type "Actual" and `RUN`."""
    defaults = departure(
        cargo=0, iata="AA", prediction_date=RUN, prediction_type="Actual"
    )
    return make_df(spark, schemas.PREDICTIONS, rows, **defaults)


def tables(spark, departures, arrivals):
    return make_df(spark, schemas.DEPARTURES, departures), make_df(
        spark, schemas.ARRIVALS, arrivals
    )


def make_analysis_flights_df(spark, departures, arrivals=()):
    return to_analysis_schema(union_movements(*tables(spark, departures, arrivals)))


def test_counts_predicted_delays_by_run_and_carrier(spark):
    predicted_late = {"prediction": 1}
    rows = [
        predicted_late,
        predicted_late,
        predicted_late | {"cargo": 1},
        predicted_late | {"iata": "BB"},
        predicted_late | {"iata": "CC"},
    ]
    rows += [{"iata": "DD", "prediction": 0}, predicted_late | {"iata": None}]
    predictions_df = log(spark, *rows, {"prediction": 0, "prediction_date": LATER_RUN})
    assert collect_sorted_tuples(forecasts.run_totals(predictions_df)) == [
        (RUN, 7, 6),
        (LATER_RUN, 1, 0),
    ]
    assert collect_sorted_tuples(forecasts.rank_carriers(predictions_df)) == [
        (RUN, "AA", 2, 1, 3, 2),
        (RUN, "All", 4, 1, 5, 1),
        (RUN, "BB", 1, 0, 1, 3),
        (RUN, "CC", 1, 0, 1, 3),
        (RUN, "DD", 0, 0, 0, 5),
        (LATER_RUN, "AA", 0, 0, 0, 1),
        (LATER_RUN, "All", 0, 0, 0, 1),
    ]


def test_latest_forecast_uses_only_latest_run(spark):
    tentative_prediction = {
        "prediction_date": LATER_RUN,
        "prediction_type": "Tentative",
        "prediction": 0,
    }
    predictions_df = log(
        spark,
        {"prediction_prob": 0.9, "prediction": 1},
        tentative_prediction | {"prediction_prob": 0.2},
        tentative_prediction | {"prediction_prob": 0.4},
        tentative_prediction | {"prediction_prob": 0.1, "destination": None},
    )
    (forecast,) = collect_sorted_tuples(forecasts.get_latest_forecasts(predictions_df))
    assert forecast[5:] == (2, LATER_RUN, 0.2, 0.4, False, True)


def test_nearest_scenario_breaks_ties_by_smaller_delay(spark):
    inbound = {"arrival_flight_num": "AA 1", "scheduled_arrival": after(-300)}
    scenarios = (
        inbound
        | {
            "prediction_type": "Tentative",
            "arrival_delay": delay,
            "prediction_prob": prob,
        }
        for delay, prob in ((0.0, 0.1), (45.0, 0.3), (90.0, 0.6), (180.0, 0.9))
    )
    arrivals = [
        make_arrival(-300, 10),
        make_arrival(-300, 135),
        make_arrival(-300, 170, cargo=True),
    ]
    nearest_df = nearest_scenarios(
        log(spark, *scenarios), make_df(spark, schemas.ARRIVALS, arrivals)
    )
    assert collect_sorted_tuples(
        nearest_df, "real_delay", "arrival_delay", "prediction_prob"
    ) == [(135, 90, 0.6)]


def test_quality_is_grouped_by_calendar_day_lead_time_and_scenario(spark):
    rows = [
        {"prediction_prob": 0.7, "prediction": 1, "arrival_delay": 3.0},
        {"prediction_prob": 0.7, "prediction": 1, "flight_num": "AA 4"},
        {"prediction_prob": 0.2, "prediction": 0, "flight_num": "AA 4"},
        {"prediction_prob": 0.4, "prediction": 0, "arrival_delay": 45.0}
        | {"prediction_type": "Tentative", "prediction_date": LATER_RUN},
    ]
    departures_df = make_df(
        spark, schemas.DEPARTURES, [departure(delay=15), departure(flight_num="AA 4")]
    )
    assert collect_sorted_tuples(
        lead_time_quality(label_predictions(log(spark, *rows), departures_df))
    ) == [
        (1, "Tentative", 45.0, 1, 1, 0, 0, None),
        (3, "Actual", None, 3, 1, 2, 1, 0.75),
    ]


def test_departures_are_summarized_by_carrier_and_inbound_delay(spark):
    delays_by_airline = {
        "A": (-1, 0),
        "B": (0, 10),
        "C": (44, 20),
        "D": (45, None),
        "E": (180, 90),
    }
    departures = [
        departure(0, dep_delay, airline=airline)
        for airline, (_, dep_delay) in delays_by_airline.items()
    ]
    departures += [
        departure(0, 15, airline="pending"),
        departure(flight_num="BB 1", airline="none"),
    ]
    arrivals = [
        make_arrival(-600, arr_delay, airline=airline)
        for airline, (arr_delay, _) in delays_by_airline.items()
    ]
    arrivals.append(make_arrival(-60, None, airline="pending"))
    linked_df = link_inbound(*tables(spark, departures, arrivals))
    assert collect_sorted_tuples(propagation.carrier_inbound_summary(linked_df)) == [
        ("AA", False, 6, 6, 53.6, 0.6),
        ("BB", False, 1, 0, None, 0.0),
    ]
    assert collect_sorted_tuples(
        propagation.punctuality_by_inbound_state(linked_df).drop("cargo")
    ) == [
        ("0-44", 2, 2, 1, 15.0),
        ("180+", 1, 1, 1, 90.0),
        ("45-89", 1, 0, 0, None),
        ("early", 1, 1, 0, 0.0),
        ("none", 1, 1, 0, 0.0),
        ("pending", 1, 1, 1, 15.0),
    ]


def test_narrower_lookback_window_drops_or_changes_some_links(spark):
    offsets_by_airline = {
        "same": [-60],
        "too close": [-20],
        "too old": [-10_500],
        "changed": [-20, -90],
    }
    arrivals = [
        make_arrival(offset, airline=airline)
        for airline, offsets in offsets_by_airline.items()
        for offset in offsets
    ]
    departures = [
        departure(airline=airline) for airline in (*offsets_by_airline, "none", None)
    ]
    assert collect_sorted_tuples(
        propagation.compare_lookback_windows(*tables(spark, departures, arrivals))
    ) == [("HUB", 6, 4, 2, 1)]


def test_traffic_by_weekday_and_hour(spark):
    sunday_night_departure = departure(-721, cargo=True)
    flights_df = make_analysis_flights_df(
        spark, [*map(departure, (0, 59, 60, None)), sunday_night_departure]
    )
    weekday_rows = collect_sorted_tuples(
        traffic.weekday_counts(flights_df).drop("arrival")
    )
    assert (weekday_rows[0], weekday_rows[6]) == (
        (1, "Monday", 3, 0),
        (7, "Sunday", 0, 1),
    )
    assert [row[2:] for row in weekday_rows[1:6]] == [(0, 0)] * 5
    assert collect_sorted_tuples(traffic.hour_counts(flights_df).drop("arrival")) == [
        (12, 2, 0),
        (13, 1, 0),
        (23, 0, 1),
    ]
    assert collect_sorted_tuples(traffic.daily_counts(flights_df)) == [
        (date(2024, 1, 7), False, 1),
        (DAY, False, 3),
    ]


def test_latest_flights_breaks_ties_by_direction_then_delay(spark):
    departures = [
        departure(5, None),
        departure(0, None),
        departure(0, 9),
        departure(0, 3),
    ]
    flights_df = make_analysis_flights_df(
        spark, [*departures, departure(None)], [make_arrival(0, -5)]
    )
    latest_rows = collect_sorted_tuples(
        traffic.latest_flights(flights_df, 3), "scheduled_date", "delayed_minutes"
    )
    assert latest_rows == [(after(0), 3), (after(0), 9), (after(5), None)]


def test_hub_coverage_spans_earliest_actual_to_latest_scheduled_time(spark):
    departures = [
        departure(-60, None),
        departure(0, 200),
        departure(30, 5),
        departure(None),
    ]
    movements_df = union_movements(
        *tables(spark, departures, [make_arrival(-10, None)])
    )
    assert collect_sorted_tuples(coverage.summarize_hub_coverage(movements_df)) == [
        ("HUB", False, 4, after(35), after(30)),
        ("HUB", True, 1, None, after(-10)),
    ]


def test_delay_summary_before_and_after_trimming_outliers(spark):
    flights_df = make_analysis_flights_df(
        spark, [departure(0, delay) for delay in (-100, 0, 10, 20, 570, None)]
    )
    assert collect_sorted_tuples(
        delays.summarize_delays(delays.count_delays_by_stage(flights_df))
    ) == [
        (False, "raw", 5, -100, 0, 10, 100, 20, 570),
        (False, "trimmed", 3, 0, 5, 10, 10, 15, 20),
    ]


def test_nulls_are_counted_per_column_and_excluded_from_frequencies(spark):
    rows = [
        {"iata": "AA", "dep_hour": 7},
        {"iata": "AA"},
        {"iata": "aa"},
        {"iata": ""},
        {},
    ]
    df = make_df(spark, schemas.TRAINING_ROWS, rows)
    columns = ["dep_hour", "iata"]
    assert collect_sorted_tuples(profiling.null_counts(df, columns)) == [
        ("dep_hour", 4, 1),
        ("iata", 1, 4),
    ]
    assert collect_sorted_tuples(profiling.frequencies(df, columns)) == [
        ("dep_hour", "7", 1),
        ("iata", "", 1),
        ("iata", "AA", 2),
        ("iata", "aa", 1),
    ]
