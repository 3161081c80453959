"""Nightly scoring runs, updated incrementally as boards arrive."""

from collections.abc import Collection
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylag import schemas
from skylag.jobs.predict import run_name, score_runs
from skylag.jobs.train import bundle_store
from skylag.operators import boards, coverage
from skylag.sources.airlines import read_airlines
from skylag.sources.day_table import distinct_days
from skylag.sources.warehouse import PREDICTIONS, TableSpec, Warehouse
from skylag.streaming.boards import DECODED_REPLIES
from skylag.streaming.landing import LandingZone, start_foreach_batch

END_OF_DAY = time(23, 59, 59)

SCORING_BOARDS = TableSpec("scoring_boards", DECODED_REPLIES, "request_date")
SCORING_DATES = TableSpec("nights", schemas.build_schema(night=schemas.DATE), "night")


class NightlyScoringRuns:
    """Manage a saved model bundle's nightly runs in the predictions table, each as of `run_at`."""

    def __init__(
        self,
        warehouse: Warehouse,
        airline_file: str,
        bundle_name: str,
        run_at: time = END_OF_DAY,
    ) -> None:
        self._bundle = bundle_store(warehouse).load(bundle_name)
        self._airlines = read_airlines(warehouse.spark, airline_file)
        self._boards = warehouse.table(SCORING_BOARDS)
        self._nights = warehouse.table(SCORING_DATES)
        self._predictions = warehouse.table(PREDICTIONS)
        self._run_at = run_at

    def log(
        self,
        replies_df: DataFrame,
        batch_tag: str,
        only: Collection[date] | None = None,
    ) -> set[date]:
        """Store a batch's boards and return the run dates that need scoring or rescoring.

        Every date on which a reply was fetched is a run date, unless `only` lists them explicitly.
        """
        stored_batch = self._boards.append_once(
            boards.filter_valid_replies(replies_df), batch_tag
        )
        pending_dates, candidate_dates = set(), only
        if only is None:
            fetch_dates_df = replies_df.select(
                F.col("fetched_at").cast("date").alias("night")
            )
            pending_dates = self._nights.append_once(
                fetch_dates_df.distinct().dropna(), batch_tag
            ).days
            candidate_dates = (
                self._nights.days(coverage.SCORING_WINDOW.run_dates(stored_batch.days))
                - pending_dates
            )
        if candidate_dates:
            assigned_df = coverage.assign_replies_to_runs(
                self._boards.read_batches([stored_batch]), list(candidate_dates)
            )
            pending_dates |= distinct_days(assigned_df, "run_date")
        return pending_dates

    def score(self, run_dates: Collection[date]) -> DataFrame:
        """Compute predictions for one or more run dates from the stored boards."""
        boards_df = self._boards.read(coverage.SCORING_WINDOW.days(run_dates))
        return score_runs(
            boards_df, self._airlines, self._bundle, self._run_times(run_dates)
        )

    def stored(self, run_dates: Collection[date]) -> DataFrame:
        """Read the stored predictions of the nightly runs on `run_dates`."""
        return self._predictions.read(run_dates).filter(self._is_round(run_dates))

    def store(self, scored_df: DataFrame, run_dates: Collection[date]) -> None:
        """Overwrite the nightly runs' predictions, preserving other runs on the same dates."""
        other_runs_df = self._predictions.read(run_dates).filter(
            ~self._is_round(run_dates)
        )
        self._predictions.replace(other_runs_df.unionByName(scored_df), run_dates)

    def _run_times(self, run_dates: Collection[date]) -> list[datetime]:
        return [
            datetime.combine(run_date, self._run_at) for run_date in sorted(run_dates)
        ]

    def _is_round(self, run_dates: Collection[date]) -> Column:
        return F.col("prediction_date").isin(*map(run_name, self._run_times(run_dates)))


def score_nightly(
    replies: LandingZone,
    airline_file: str,
    bundle_name: str,
    warehouse: Warehouse,
    every: str | None = None,
    only: Collection[date] | None = None,
) -> StreamingQuery:
    """Maintain one run in the predictions table per fetch date, or per date in `only` if given.

    A run is rescored whenever a late-arriving board belongs in its input.
    """
    scoring_runs = NightlyScoringRuns(warehouse, airline_file, bundle_name)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        if pending_dates := scoring_runs.log(batch_df, batch_tag, only):
            scoring_runs.store(scoring_runs.score(pending_dates), pending_dates)

    stream_df = replies.stream(warehouse.spark, schemas.BOARD_REPLIES)
    return start_foreach_batch(
        stream_df, "score_nightly", warehouse, process_batch, every
    )
