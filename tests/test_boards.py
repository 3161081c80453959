"""Tests for parsing board replies. The malformed bodies and statuses are synthetic."""

import json
from datetime import date, datetime

import pytest

from skylag import schemas
from skylag.operators import boards, coverage
from tests.support import (
    DAY,
    make_board_entry,
    make_df,
    replies,
    make_reply,
    collect_sorted_tuples,
)


def movements(spark, *rows):
    return boards.extract_movements(
        boards.filter_valid_replies(replies(spark, *rows)), keep=["reply_id"]
    )


def test_parses_actual_time_from_status(spark):
    cases = {
        "Dep 10:20": datetime(2024, 1, 8, 10, 20),
        "\tEst at 9:05  ": datetime(2024, 1, 8, 9, 5),
        "Dep 00:10": datetime(2024, 1, 8, 0, 10),
        "At gate 00:12 (09/01/2024)": datetime(2024, 1, 9, 0, 12),
        "Landed 23:40 (7/1/2024)": datetime(2024, 1, 7, 23, 40),
        "Dep 02:30 (10/03/2024)": datetime(2024, 3, 10, 2, 30),
        "Dep 10:20 "
        + "long remark " * 5_000
        + "(9/1/2024)": datetime(2024, 1, 9, 10, 20),
        "Cancelled": None,
        "": None,
        None: None,
        "Dep 10:20 (31/02/2024)": None,
        "Dep 10:20 (1/1/0000)": None,
        "Dep 10:20 9/1/2024": None,
        "Dep 25:61": None,
        "Dep 24:00": None,
        "Dep 10:2": None,
        "Dep 10:20:30": None,
        "Est 10:20 gate 5": None,
        "Dep (09/01/2024)": None,
        "Arrivé 10:20": None,
    }
    movements_df = movements(
        spark,
        *(make_reply(n, [make_board_entry(status=s)]) for n, s in enumerate(cases)),
    )
    assert collect_sorted_tuples(movements_df, "reply_id", "actual_time") == list(
        enumerate(cases.values())
    )


@pytest.mark.parametrize(
    "block_date", ["2024-1-8", "2024-02-30", "2024-01-08 ", "2024", None]
)
def test_invalid_block_date_yields_null_actual_time_unless_status_has_date(
    spark, block_date
):
    entries = [
        make_board_entry(status="Dep 12:05"),
        make_board_entry(status="Dep 12:05 (8/1/2024)"),
    ]
    movements_df = movements(
        spark, make_reply(1, body=json.dumps([{"date": block_date, "list": entries}]))
    )
    assert collect_sorted_tuples(movements_df, "scheduled_time", "actual_time") == [
        (None, datetime(2024, 1, 8, 12, 5)),
        (None, None),
    ]


def test_selects_last_leg_for_arrivals_and_first_leg_for_departures(spark):
    codeshares = [
        {"no": "AB 200", "airline": "ICB"},
        {"no": "aa 101 ", "airline": "ICA"},
    ]
    entries = [
        make_board_entry(
            flight=codeshares, origin=["P7", "P1"], destination=["P7", "P1"]
        )
    ]
    movements_df = movements(
        spark, make_reply(1, entries, arrival=True), make_reply(2, entries)
    )
    assert collect_sorted_tuples(
        movements_df, "reply_id", "flight_num", "airline", "origin", "destination"
    ) == [
        (1, "aa 101 ", "ICA", "P1", "HUB"),
        (2, "AB 200", "ICB", "HUB", "P7"),
    ]


def test_missing_legs_yield_nulls(spark):
    entries = [
        make_board_entry(flight=[], destination=[]),
        make_board_entry(flight=[None], destination=None),
        {},
        None,
    ]
    movements_df = movements(spark, make_reply(1, entries))
    assert (
        collect_sorted_tuples(movements_df, "flight_num", "origin", "destination")
        == [(None, "HUB", None)] * 4
    )


def test_accepts_only_well_formed_json_arrays(spark):
    block = json.dumps({"date": "2024-01-08", "list": [make_board_entry()]})
    verdicts = {
        f"[{block}]": "ok",
        f" \n[null, {block}] ": "ok",
        "[]": "empty",
        '[]],"x":[[]': "malformed",
        '[]],"bodies":[[{"date":""}],[]': "malformed",
        f'[{block}]],"closed":true}} junk': "malformed",
        f'[{block}],[{{"date":""}}]]}} junk': "malformed",
        "[null]": "empty",
        '[{"list": []}, {"other": [1, 2]}]': "empty",
        block: "malformed",
        f"[{block}": "malformed",
        f"[{block[:-9]}": "malformed",
        f"[{block}]]": "malformed",
        f"[{block}] trailing": "malformed",
        f"[{block}],[]": "malformed",
        f"[{block},]": "malformed",
        "[{'date': '2024-01-08'}]": "malformed",
        "null": "malformed",
        '"[]"': "malformed",
        "Down for upkeep": "malformed",
        "": "malformed",
        None: "malformed",
    }
    replies_df = replies(
        spark, *(make_reply(n, body=body) for n, body in enumerate(verdicts))
    )
    expected = list(enumerate(verdicts.values()))
    assert (
        collect_sorted_tuples(
            boards.classify_replies(replies_df), "reply_id", "verdict"
        )
        == expected
    )
    rejected = collect_sorted_tuples(
        boards.get_rejected_replies(replies_df), "reply_id", "verdict"
    )
    assert rejected == [pair for pair in expected if pair[1] == "malformed"]


def test_classify_replies_counts_errors_once_per_reply(spark):
    reply_with_errors = make_reply(
        1,
        [
            make_board_entry(time="99:00", flight=[]),
            make_board_entry(status="Gate 5", destination=[None]),
        ],
    )
    replies_df = replies(
        spark,
        reply_with_errors,
        reply_with_errors,
        make_reply(2, [make_board_entry()], status_code=503),
        make_reply(3, status_code=None),
    )
    assert collect_sorted_tuples(boards.classify_replies(replies_df)) == [
        (1, "ok", 2, 1, 1, 1, 1),
        (2, "http_error", 0, 0, 0, 0, 0),
        (3, "no_response", 0, 0, 0, 0, 0),
    ]


def test_flatten_entries_preserves_positions_and_parses_boolean_and_string_flags(spark):
    blocks = [
        {"arrival": True, "cargo": "false", "list": [{"origin": ["A", None]}]},
        None,
        {"arrival": "TRUE", "cargo": 1, "list": [None, {"origin": []}]},
    ]
    replies_df = replies(spark, make_reply(1, body=json.dumps(blocks)))
    entries_df = boards.flatten_entries(boards.filter_valid_replies(replies_df))
    assert collect_sorted_tuples(
        entries_df, "block_no", "entry_no", "arrival", "cargo", "origin"
    ) == [
        (1, 1, True, False, ["A", None]),
        (3, 1, None, None, None),
        (3, 2, None, None, []),
    ]


def test_current_board_uses_latest_valid_reply(spark):
    tied_timestamp = datetime(2024, 1, 9, 5)
    replies_df = replies(
        spark,
        make_reply(9),
        make_reply(2, fetched_at=tied_timestamp),
        make_reply(3, fetched_at=tied_timestamp),
        make_reply(4, fetched_at=datetime(2024, 1, 9, 6), body="["),
    )
    assert collect_sorted_tuples(boards.get_current_boards(replies_df), "reply_id") == [
        (3,)
    ]


def test_scoring_ignores_replies_fetched_after_run_date(spark):
    future_date = date(2024, 1, 10)
    replies_df = replies(
        spark,
        make_reply(
            1,
            [make_board_entry("AA 1")],
            future_date,
            fetched_at=datetime(2024, 1, 8, 23, 59, 59),
        ),
        make_reply(
            2, [make_board_entry("AA 2")], future_date, fetched_at=datetime(2024, 1, 9)
        ),
    )
    run_dates = [DAY, date(2024, 1, 9), future_date]
    horizon_df = coverage.get_horizon_movements(
        boards.filter_valid_replies(replies_df), run_dates
    )
    assert collect_sorted_tuples(horizon_df, "run_date", "flight_num") == [
        (DAY, "AA 1"),
        (date(2024, 1, 9), "AA 2"),
    ]


def test_request_plan_lists_boards_for_each_job(spark):
    feeds_df = make_df(
        spark, schemas.FEEDS, [{"feed_id": 1, "base_url": "https://feed.example/100%s"}]
    )
    plan_df = coverage.build_request_plan(feeds_df, DAY)
    assert collect_sorted_tuples(plan_df.groupBy("job").count()) == [
        ("backfill", 364),
        ("daily", 4),
        ("scoring", 44),
    ]
    assert collect_sorted_tuples(
        plan_df.filter("job = 'daily' AND arrival AND NOT cargo"), "url"
    ) == [
        ("https://feed.example/100%s?date=2024-01-07&arrival=true&lang=en&cargo=false",)
    ]
