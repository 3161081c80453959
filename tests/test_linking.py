import random
from unittest.mock import patch

import pytest

from skylag import schemas
from skylag.operators import linking
from skylag.operators.linking import STANDARD_LOOKBACK, LookbackWindow, link_inbound
from tests.support import after, make_arrival, departure, make_df, collect_sorted_tuples

INBOUND_COLUMNS = ("scheduled_arrival", "arrival_flight_num", "actual_arrival")


def link(spark, departures, arrivals, lookback=STANDARD_LOOKBACK):
    return link_inbound(
        make_df(spark, schemas.DEPARTURES, departures),
        make_df(spark, schemas.ARRIVALS, arrivals),
        lookback,
    )


def test_lookback_window_applies_to_scheduled_and_actual_times(spark):
    # Each case pairs (scheduled, actual) candidates with the expected match's scheduled time.
    # All times are in minutes before departure.
    cases = [
        ([(15, 15)], 15),
        ([(14, 60)], None),
        ([(60, 14)], None),
        ([(10_800, None)], 10_800),
        ([(10_801, None)], None),
        ([(10_801, 10_700)], None),
        ([(60, 10), (300, 290)], 300),
        ([(60, None), (300, 290)], 60),
        ([(10_790, 10_810)], None),
        ([(10_790, 10_810), (10_795, 10_795)], 10_795),
        ([(20, 10_801), (9_000, 9_000)], 9_000),
        ([(20, 10_800), (9_000, 9_000)], 20),
        ([], None),
    ]
    departures = [departure(airline=f"{n:02d}") for n in range(len(cases))]
    arrivals = [
        make_arrival(
            -scheduled,
            None if actual is None else scheduled - actual,
            airline=f"{n:02d}",
        )
        for n, (candidates, _) in enumerate(cases)
        for scheduled, actual in candidates
    ]
    matches = collect_sorted_tuples(
        link(spark, departures, arrivals), "airline", "scheduled_arrival"
    )
    assert [time for _, time in matches] == [
        expected and after(-expected) for _, expected in cases
    ]


def test_all_join_keys_must_match_and_nulls_never_match(spark):
    unmatched_arrivals = [
        make_arrival(origin="far"),
        make_arrival(destination="HUB "),
        make_arrival(airline="BBB"),
        make_arrival(cargo=True),
        make_arrival(origin="HUB", destination="FAR"),
        make_arrival(airline=None),
        make_arrival(origin=None),
        make_arrival(None),
    ]
    incomplete_departures = [
        departure(airline=None),
        departure(destination=None),
        departure(None),
    ]
    departures = [departure(), *incomplete_departures]
    assert (
        collect_sorted_tuples(
            link(spark, departures, unmatched_arrivals), *INBOUND_COLUMNS
        )
        == [(None, None, None)] * 4
    )


def test_breaks_ties_by_greatest_flight_number_then_latest_actual_time(spark):
    arrivals = [
        make_arrival(-60, 30, flight_num=None),
        make_arrival(-60, 20, flight_num="AA 1"),
        make_arrival(-60, None, flight_num="aa 1"),
        make_arrival(-60, -5, flight_num="aa 1"),
        make_arrival(-60, -9, flight_num="aa 1"),
    ]
    linked_df = link(spark, [departure()] * 2, arrivals * 2)
    assert (
        collect_sorted_tuples(linked_df, *INBOUND_COLUMNS)
        == [(after(-60), "aa 1", after(-65))] * 2
    )


def brute_force_inbound_link(departure_row, arrivals, lookback):
    def is_within_lookback(time):
        minutes = (departure_row["scheduled_departure"] - time).total_seconds() / 60
        return lookback.shortest <= minutes <= lookback.longest

    candidates = [
        (
            arrival_row["scheduled_arrival"],
            arrival_row["flight_num"],
            arrival_row["actual_arrival"],
        )
        for arrival_row in arrivals
        if arrival_row["airline"] == departure_row["airline"]
        and is_within_lookback(arrival_row["scheduled_arrival"])
        and is_within_lookback(
            arrival_row["actual_arrival"] or arrival_row["scheduled_arrival"]
        )
    ]
    return max(
        candidates, key=lambda c: [(v is not None, v) for v in c], default=(None,) * 3
    )


@pytest.mark.parametrize(
    "band",
    [
        LookbackWindow(0, 0),
        LookbackWindow(3, 4),
        LookbackWindow(5, 40),
        LookbackWindow(2, 51),
        STANDARD_LOOKBACK,
    ],
)
def test_matches_brute_force_with_extreme_delays(spark, as_if_large, band):
    rng = random.Random(band.longest)
    span_minutes = band.longest + 2
    airlines = [f"L{n}" for n in range(30)]
    # These minute offsets span the Unix epoch.
    start = -28_411_920 - 2 * span_minutes

    def sample_minute():
        return start + rng.randrange(5 * span_minutes)

    def sample_delay():
        return rng.choice(
            [
                None,
                0,
                rng.randint(-3, 3),
                rng.randint(-span_minutes, span_minutes),
                5 - span_minutes,
            ]
        )

    arrivals = [
        make_arrival(
            sample_minute(),
            sample_delay(),
            airline=airline,
            flight_num=rng.choice(["A", "B", None]),
        )
        for count, airline in enumerate(airlines)
        for _ in range(count)
    ]
    departures = [
        departure(sample_minute(), airline=rng.choice(airlines), flight_num=f"{n:04d}")
        for n in range(4_000)
    ]
    expected = [
        (row["flight_num"], *brute_force_inbound_link(row, arrivals, band))
        for row in departures
    ]
    assert (
        collect_sorted_tuples(
            link(spark, departures, arrivals, band), "flight_num", *INBOUND_COLUMNS
        )
        == expected
    )


@pytest.mark.parametrize("crowded", [False, True])
@pytest.mark.parametrize("band", [LookbackWindow(1, 6), LookbackWindow(2, 8)])
def test_matches_brute_force_at_every_minute_of_long_history(
    spark, monkeypatch, band, crowded
):
    def fake_heavy_keys(routes_df, *_):
        return (
            [key for (key,) in collect_sorted_tuples(routes_df.distinct())]
            if crowded
            else []
        )

    monkeypatch.setattr(linking, "heavy_keys", fake_heavy_keys)
    rng = random.Random(band.longest)
    # These minute offsets span the Unix epoch.
    minutes = range(-28_412_920, -28_410_920)
    arrivals = [
        make_arrival(rng.choice(minutes), rng.randint(-8, 8)) for _ in range(1_000)
    ]
    departures = [departure(minute) for minute in minutes]
    expected = [
        (row["scheduled_departure"], *brute_force_inbound_link(row, arrivals, band))
        for row in departures
    ]
    linked_df = link(spark, departures, arrivals, band)
    assert (
        collect_sorted_tuples(linked_df, "scheduled_departure", *INBOUND_COLUMNS)
        == expected
    )


def test_typical_arrivals_add_one_row_each_to_sort_input(spark):
    arrivals = [
        make_arrival(-700 * n, delay)
        for n in range(1, 11)
        for delay in (-20, 0, 45, None)
    ]
    with patch.object(linking, "_winners", side_effect=linking._winners) as sweep_spy:
        linked_df = link(spark, [departure()], arrivals)
    assert sweep_spy.call_args.args[0].count() == len(arrivals) + 1
    assert collect_sorted_tuples(linked_df, "scheduled_arrival", "actual_arrival") == [
        (after(-700), after(-655))
    ]


def test_lookback_window_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="not a band"):
        LookbackWindow(30, 15)
