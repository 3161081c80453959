"""Tests for streaming jobs with late, duplicate and revised input, and recovery from failures."""

import shutil
from collections import Counter
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from skylag import schemas
from skylag.plans import streams
from skylag.plans.streams_sql import NIGHTLY_COUNTS
from skylag.sources import day_table
from skylag.sources.day_table import DatePartitionedTable
from skylag.sources.inputs import read_input
from skylag.sources.warehouse import PREDICTIONS, Warehouse
from skylag.streaming import boards, flights, quality
from skylag.streaming.landing import LandingZone, replay_table
from tests.support import (
    DAY,
    after,
    make_arrival,
    assert_same_table,
    departure,
    make_board_entry,
    get_executed_plan,
    make_df,
    make_reply,
    read_report_table,
    sql,
    inject_failure_before_commit,
    collect_sorted_tuples,
)


@pytest.fixture
def landing(spark, tmp_path):
    """Provide a function that appends rows to a per-schema landing zone and returns the zone."""

    def append_rows(schema, *rows):
        path = str(tmp_path / schema.names[0])
        make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(path)
        return LandingZone(path)

    return append_rows


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Provide a function that fails a job after it logs its batch, then restarts it."""

    def run(job, *args):
        inject_failure_before_commit(monkeypatch, 1)
        with pytest.raises(StreamingQueryException, match="Stop"):
            job(*args).awaitTermination()
        job(*args).awaitTermination()

    return run


def test_only_newer_valid_reply_overwrites_board(warehouse, landing, run_with_a_stop):
    two_flight_reply = make_reply(2, [make_board_entry("A"), make_board_entry("B")])
    batches = [
        ([two_flight_reply, make_reply(1, [make_board_entry("C")], cargo=True)], "ABC"),
        (
            [
                two_flight_reply,
                make_reply(0, [make_board_entry("old")]),
                make_reply(9, [make_board_entry("cut")], body="["),
            ],
            "ABC",
        ),
        (
            [
                make_reply(3, [make_board_entry("B")]),
                make_reply(4, cargo=True, body="[]"),
            ],
            "B",
        ),
        ([make_reply(5, body="[]")], ""),
    ]
    for rows, expected in batches:
        run_with_a_stop(
            boards.mirror_boards, landing(schemas.BOARD_REPLIES, *rows), warehouse
        )
        stored_rows = collect_sorted_tuples(
            warehouse.table(boards.BOARD_FLIGHTS).read(), "flight_num"
        )
        assert "".join(flight_num for (flight_num,) in stored_rows) == expected
    assert set(
        collect_sorted_tuples(
            read_report_table(warehouse, "mirror_boards", "rejected"), "reply_id"
        )
    ) == {(9,)}


def test_mirror_boards_keeps_latest_reply_without_window_function(warehouse, landing):
    latest_reply = make_reply(2, [make_board_entry("B")])
    landing_zone = landing(
        schemas.BOARD_REPLIES,
        make_reply(1, [make_board_entry("A")]),
        latest_reply,
        latest_reply,
    )
    with patch.object(
        DatePartitionedTable,
        "replace",
        autospec=True,
        side_effect=DatePartitionedTable.replace,
    ) as replace_spy:
        boards.mirror_boards(landing_zone, warehouse).awaitTermination()
    assert "Window" not in get_executed_plan(replace_spy.call_args.args[1])
    assert collect_sorted_tuples(
        warehouse.table(boards.BOARD_FLIGHTS).read(), "flight_num"
    ) == [("B",)]


def test_revisions_count_each_reply_once_in_any_order(
    warehouse, landing, run_with_a_stop
):
    latest_reply = make_reply(3, [make_board_entry(status="Cancelled")])
    duplicate_flight_reply = make_reply(
        1, [make_board_entry(status="Est 12:10"), make_board_entry(status="Est 12:30")]
    )
    for rows in (
        [latest_reply, make_reply(2, [make_board_entry(status="Est 12:30")])],
        [latest_reply, duplicate_flight_reply],
    ):
        run_with_a_stop(
            boards.track_revisions, landing(schemas.BOARD_REPLIES, *rows), warehouse
        )
    (flight,) = collect_sorted_tuples(warehouse.table(boards.FLIGHT_REVISIONS).read())
    assert flight[6:] == (
        3,
        duplicate_flight_reply["fetched_at"],
        latest_reply["fetched_at"],
        2,
        None,
    )


def test_punctuality_deduplicates_reloaded_rows(warehouse, landing, run_with_a_stop):
    row_with_nulls = departure(delay=None, airline=None)
    for rows in (
        [row_with_nulls, departure(delay=20), departure(None)],
        [row_with_nulls, departure(delay=-4)],
    ):
        run_with_a_stop(
            flights.track_punctuality, landing(schemas.DEPARTURES, *rows), warehouse
        )
    assert collect_sorted_tuples(warehouse.table(flights.DAILY_PUNCTUALITY).read()) == [
        ("HUB", DAY, 3, 2, 1, 8.0)
    ]


def test_better_matching_arrival_updates_stored_link(
    warehouse, landing, run_with_a_stop
):
    batches = [
        ([departure()], [], [None]),
        ([], [make_arrival(-10_000)], [after(-10_000)]),
        (
            [departure()],
            [make_arrival(-3_000), make_arrival(-60, 50)],
            [after(-3_000)] * 2,
        ),
    ]
    for departures, arrivals, expected in batches:
        landing_zones = landing(schemas.DEPARTURES, *departures), landing(
            schemas.ARRIVALS, *arrivals
        )
        run_with_a_stop(flights.track_links, *landing_zones, warehouse)
        links = collect_sorted_tuples(
            warehouse.table(flights.INBOUND_LINKS).read(), "scheduled_arrival"
        )
        assert [scheduled_arrival for (scheduled_arrival,) in links] == expected


def test_flights_and_links_are_written_without_materializing(warehouse, landing):
    departures_zone = landing(schemas.DEPARTURES, departure(), departure(None))
    arrivals_zone = landing(schemas.ARRIVALS, make_arrival(-3_000))
    with patch.object(
        day_table, "materialize", side_effect=day_table.materialize
    ) as materialize_spy:
        flights.track_links(
            departures_zone, arrivals_zone, warehouse
        ).awaitTermination()
    assert not materialize_spy.called
    links = collect_sorted_tuples(
        warehouse.table(flights.INBOUND_LINKS).read(), "scheduled_arrival"
    )
    assert Counter(links) == {(after(-3_000),): 1, (None,): 1}
    assert warehouse.movements().count() == 3


def test_later_actual_time_updates_confusion_matrix(
    warehouse, landing, run_with_a_stop
):
    positive_prediction = departure(
        cargo=0,
        prediction=1,
        prediction_type="Actual",
        prediction_date="2024-01-07 23:00:00",
    )
    batches = [
        ([], [departure(delay=5)], []),
        ([positive_prediction, positive_prediction], [], [(DAY, "Actual", 0, 2, 0, 0)]),
        (
            [positive_prediction | {"prediction": 0}],
            [departure(delay=15)],
            [(DAY, "Actual", 0, 0, 1, 2)],
        ),
    ]
    for predictions, departures, expected in batches:
        landing_zones = landing(schemas.PREDICTIONS, *predictions), landing(
            schemas.DEPARTURES, *departures
        )
        run_with_a_stop(quality.track_confusion, *landing_zones, warehouse)
        assert (
            collect_sorted_tuples(warehouse.table(quality.DAILY_CONFUSION).read())
            == expected
        )


def test_nightly_cycle_matches_reference_sql(spark, untidy_dir):
    summary_df = streams.stream_nightly_cycle(spark, untidy_dir)
    assert_same_table(
        summary_df.drop("predicted_late", "auc"), sql(untidy_dir, NIGHTLY_COUNTS)
    )


def test_new_checkpoint_is_rejected_to_prevent_data_loss_or_duplicates(
    spark, tmp_path, warehouse, landing
):
    landing_zone = landing(schemas.DEPARTURES, departure())
    flights.track_punctuality(landing_zone, warehouse).awaitTermination()
    restored_warehouse = Warehouse(spark, str(tmp_path / "restored"))
    shutil.copytree(
        warehouse.root,
        restored_warehouse.root,
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    landing(schemas.DEPARTURES, departure(60))
    with pytest.raises(StreamingQueryException, match="ForeignCheckpoint"):
        flights.track_punctuality(landing_zone, restored_warehouse).awaitTermination()
    assert collect_sorted_tuples(
        restored_warehouse.table(flights.DAILY_PUNCTUALITY).read(), "flights"
    ) == [(1,)]

    for target_warehouse in (warehouse, Warehouse(spark, str(tmp_path / "rebuilt"))):
        flights.track_punctuality(landing_zone, target_warehouse).awaitTermination()
        assert collect_sorted_tuples(
            target_warehouse.table(flights.DAILY_PUNCTUALITY).read(), "flights"
        ) == [(2,)]


def test_replay_produces_multiple_micro_batches(spark, small_dir, warehouse):
    landing_zone = replay_table(
        read_input(spark, small_dir, "departures"), "scheduled_departure"
    )
    flights.track_punctuality(landing_zone, warehouse).awaitTermination()
    assert warehouse.table(flights.DAILY_PUNCTUALITY).log.count() == 3
