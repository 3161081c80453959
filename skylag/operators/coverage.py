"""Determine which boards each job requires and track which ones the feeds have delivered."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.days import Day, expand_dates
from skylag.functions.flights import hub_airport
from skylag.functions.times import timestamp_ntz_literal
from skylag.operators import boards
from skylag.operators.joins import force_shuffle_join

# Feeds serve data from 91 days before today to 14 days after.
FEED_PAST_DAYS = 91
FEED_FUTURE_DAYS = 14

# Placeholders: base URL, date, direction and cargo class.
BOARD_URL_TEMPLATE = "%s?date=%s&arrival=%s&lang=en&cargo=%s"


@dataclass(frozen=True)
class BoardWindow:
    """The inclusive range of board dates per direction, as day offsets from the run date."""

    arrivals: tuple[int, int]
    departures: tuple[int, int]

    def dates(self, run_date: date) -> tuple[Column, Column]:
        """Return the start and end dates for the direction in each row's `arrival` column."""
        start_date, end_date = (
            F.when(F.col("arrival"), run_date + timedelta(arrival_offset)).otherwise(
                run_date + timedelta(departure_offset)
            )
            for arrival_offset, departure_offset in zip(
                self.arrivals, self.departures, strict=True
            )
        )
        return start_date, end_date

    def days(self, run_dates: Iterable[date]) -> set[date]:
        """Return the board dates covered by any of `run_dates`, in either direction."""
        offsets = (*self.arrivals, *self.departures)
        return expand_dates(run_dates, min(offsets), max(offsets))

    def run_dates(self, board_dates: Iterable[Day]) -> set[date]:
        """Return the run dates whose windows may include any of `board_dates`."""
        offsets = (*self.arrivals, *self.departures)
        return expand_dates(board_dates, -max(offsets), -min(offsets))

    def covers(self, run_date: date) -> Column:
        """Return a predicate for boards in the window. It can be pushed down to the file scan."""

        def in_date_range(offsets: tuple[int, int]) -> Column:
            return F.col("request_date").between(
                *(run_date + timedelta(n) for n in offsets)
            )

        arrival = F.col("arrival")
        return (arrival & in_date_range(self.arrivals)) | (
            ~arrival & in_date_range(self.departures)
        )


FULL_FEED_WINDOW = BoardWindow(
    (-FEED_PAST_DAYS, FEED_FUTURE_DAYS), (-FEED_PAST_DAYS, FEED_FUTURE_DAYS)
)
BACKFILL_WINDOW = BoardWindow(
    arrivals=(-FEED_PAST_DAYS, -1), departures=(-FEED_PAST_DAYS, -1)
)
DAILY_LOAD_WINDOW = BoardWindow(arrivals=(-1, -1), departures=(-1, -1))
SCORING_WINDOW = BoardWindow(arrivals=(-7, 7), departures=(1, 7))
JOB_WINDOWS = {
    "backfill": BACKFILL_WINDOW,
    "daily": DAILY_LOAD_WINDOW,
    "scoring": SCORING_WINDOW,
}


def is_fetched_by(run_date: date) -> Column:
    """Check whether a reply was fetched by the end of `run_date`."""
    return F.col("fetched_at") < timestamp_ntz_literal(
        datetime.combine(run_date + timedelta(1), time.min)
    )


def get_expected_boards(
    feeds: DataFrame, run_date: date, window: BoardWindow
) -> DataFrame:
    """Expand each row of `feeds` to one row per board in the window."""
    flag_values = F.lit([True, False])
    return (
        feeds.withColumn("arrival", F.explode(flag_values))
        .withColumn("request_date", F.explode(F.sequence(*window.dates(run_date))))
        .withColumn("cargo", F.explode(flag_values))
    )


def build_board_requests(
    feeds: DataFrame, run_date: date, window: BoardWindow
) -> DataFrame:
    """Return the boards in the window with their `hub` and request `url`."""
    query_params = (
        F.col(name).cast("string") for name in ("request_date", "arrival", "cargo")
    )
    url = F.format_string(BOARD_URL_TEMPLATE, "base_url", *query_params)
    return get_expected_boards(feeds, run_date, window).select(
        *boards.BOARD_KEY, "hub", url.alias("url")
    )


def build_request_plan(
    feeds: DataFrame, run_date: date, windows: Mapping[str, BoardWindow] = JOB_WINDOWS
) -> DataFrame:
    """Union the requests of several jobs, tagging each with its `job`."""
    job_requests = (
        build_board_requests(feeds, run_date, window).withColumn("job", F.lit(job))
        for job, window in windows.items()
    )
    return reduce(DataFrame.unionByName, job_requests).select(
        "feed_id", "job", "request_date", "arrival", "cargo", "url"
    )


def summarize_fetch_attempts(replies: DataFrame) -> DataFrame:
    """Return each board's attempt count, last fetch time and status, and if any was `usable`."""
    attempts = boards.decode_replies(replies).select(
        *boards.BOARD_KEY,
        F.struct(*boards.REPLY_ORDER, "status_code").alias("attempt"),
        F.col("blocks").isNotNull().alias("usable"),
    )
    last_attempt = F.max("attempt")
    return (
        attempts.distinct()
        .groupBy(*boards.BOARD_KEY)
        .agg(
            F.count("*").alias("attempts"),
            last_attempt["fetched_at"].alias("last_fetched_at"),
            last_attempt["status_code"].alias("last_status"),
            F.bool_or("usable").alias("usable"),
        )
    )


def missing_boards(
    feeds: DataFrame,
    replies: DataFrame,
    run_date: date,
    window: BoardWindow = BACKFILL_WINDOW,
) -> DataFrame:
    """Return boards in the window with no valid reply, and the last date each can be fetched."""
    history = summarize_fetch_attempts(replies.filter(window.covers(run_date)))
    return (
        get_expected_boards(feeds, run_date, window)
        .join(force_shuffle_join(history), list(boards.BOARD_KEY), "left")
        .fillna({"attempts": 0, "usable": False})
        .filter(~F.col("usable"))
        .select(
            *boards.BOARD_KEY,
            "attempts",
            "last_fetched_at",
            "last_status",
            F.date_add("request_date", FEED_PAST_DAYS).alias("last_chance"),
        )
    )


def in_horizon(run_date: date) -> Column:
    """Check whether a reply is eligible for the scoring run on `run_date`."""
    return SCORING_WINDOW.covers(run_date) & is_fetched_by(run_date)


def assign_replies_to_runs(replies: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return one row per reply and scoring run it is eligible for, tagged with `run_date`."""
    runs = F.array(*(F.when(in_horizon(run_date), run_date) for run_date in run_dates))
    eligible = replies.filter(reduce(or_, map(in_horizon, run_dates)))
    return eligible.withColumn("run_date", F.explode(runs)).filter(
        F.col("run_date").isNotNull()
    )


def get_horizon_movements(decoded: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return each scoring run's movements from the latest boards as of its run date."""
    latest = boards.get_latest_replies(
        assign_replies_to_runs(decoded, run_dates), within=["run_date"]
    )
    return boards.extract_movements(latest, keep=["run_date", "request_date"])


def summarize_hub_coverage(movements: DataFrame) -> DataFrame:
    """Return the flight count and time range for each hub and direction."""
    return movements.groupBy(hub_airport().alias("hub"), "arrival").agg(
        F.count("*").alias("flights"),
        F.min("actual_time").alias("earliest_actual"),
        F.max("scheduled_time").alias("latest_scheduled"),
    )
