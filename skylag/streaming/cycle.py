"""Automated nightly pipeline: validate, merge, score and evaluate as replies arrive.

Each date on which a reply was fetched has a nightly run. A run reflects all replies fetched by
the end of that date, including late-arriving ones, and none fetched afterwards.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skylag import schemas
from skylag.days import Day
from skylag.operators import boards, nights, revisions
from skylag.runtime import materialize
from skylag.sources.day_table import distinct_days
from skylag.sources.warehouse import TableSpec, Warehouse
from skylag.streaming.boards import FLIGHT_OBSERVATIONS
from skylag.streaming.landing import LandingZone, start_foreach_batch
from skylag.streaming.scoring import NightlyScoringRuns

# In the log, `verdict` and `body` are populated only for rejected replies.
_VALIDATED_REPLIES = schemas.build_schema(schemas.BOARD_REPLIES, verdict=schemas.STRING)
REPLY_LOG = TableSpec("reply_log", _VALIDATED_REPLIES, "fetched_at")
QUARANTINE = TableSpec("quarantined_replies", _VALIDATED_REPLIES, "fetched_at")
FLIGHT_LOG = TableSpec("flight_log", FLIGHT_OBSERVATIONS.schema, "scheduled_time")
MERGED_FLIGHTS = TableSpec("merged_flights", schemas.MOVEMENTS, "scheduled_time")
FIRM_FORECASTS = TableSpec(
    "firm_forecasts", nights.FIRM_FORECASTS, "scheduled_departure"
)
NIGHTLY_CHANGES = TableSpec("nightly_changes", nights.CHANGES, "flight_date")
NIGHTLY_SUMMARY = TableSpec("nightly_summary", nights.SUMMARY, "run_date")


def run_nightly_pipeline(
    replies: LandingZone,
    airline_file: str,
    bundle_name: str,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update `QUARANTINE`, `MERGED_FLIGHTS`, predictions and `NIGHTLY_SUMMARY`.

    This includes the work of `score_nightly`, so do not run both against the same warehouse.
    """
    scoring_runs = NightlyScoringRuns(warehouse, airline_file, bundle_name)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        decoded_df = boards.decode_and_checkpoint(batch_df)
        if fetch_dates := _validate_replies(decoded_df, batch_tag, warehouse) - {None}:
            flight_dates = _merge_movements(decoded_df, batch_tag, warehouse)
            _score_and_compute_changes(
                scoring_runs,
                scoring_runs.log(decoded_df, batch_tag),
                flight_dates,
                warehouse,
            )
            _update_nightly_summaries(scoring_runs, min(fetch_dates), warehouse)

    stream_df = replies.stream(warehouse.spark, schemas.BOARD_REPLIES)
    return start_foreach_batch(stream_df, "run_nights", warehouse, process_batch, every)


def _validate_replies(
    decoded_df: DataFrame, batch_tag: str, warehouse: Warehouse
) -> set[Day]:
    """Log a batch's replies, quarantine distinct rejected ones, and return its fetch dates."""
    log_table = warehouse.table(REPLY_LOG)
    fetch_dates = log_table.append_once(
        decoded_df.withColumn("verdict", boards.rejection_reason()), batch_tag
    ).days
    rejected_df = log_table.read(fetch_dates).filter(F.col("verdict").isNotNull())
    warehouse.table(QUARANTINE).replace(rejected_df.distinct())
    return fetch_dates


def _merge_movements(
    decoded_df: DataFrame, batch_tag: str, warehouse: Warehouse
) -> set[Day]:
    """Upsert a batch's movements into `MERGED_FLIGHTS` and return the affected flight dates."""
    log_table = warehouse.table(FLIGHT_LOG)
    observations_df = boards.extract_movements(
        boards.filter_valid_replies(decoded_df), keep=boards.REPLY_ORDER
    )
    flight_dates = log_table.append_once(
        revisions.filter_complete_keys(observations_df), batch_tag
    ).days
    warehouse.table(MERGED_FLIGHTS).replace(
        revisions.deduplicate_flights(log_table.read(flight_dates))
    )
    return flight_dates


def _score_and_compute_changes(
    scoring_runs: NightlyScoringRuns,
    run_dates: set[date],
    flight_dates: set[Day],
    warehouse: Warehouse,
) -> None:
    """Score `run_dates` and recompute the changes for dates with new scores or observations."""
    forecasts_table = warehouse.table(FIRM_FORECASTS)
    scored_df = materialize(scoring_runs.score(run_dates))
    old_df, new_df = map(
        nights.firm_forecasts, (scoring_runs.stored(run_dates), scored_df)
    )
    forecast_dates = distinct_days(old_df.union(new_df), "scheduled_departure")
    other_runs_df = forecasts_table.read(forecast_dates).filter(
        ~F.col("night").isin(*run_dates)
    )
    forecasts_table.replace(other_runs_df.unionByName(new_df), forecast_dates)

    affected_days = flight_dates | forecast_dates
    changes_df = nights.nightly_changes(
        warehouse.table(FLIGHT_LOG).read(affected_days),
        forecasts_table.read(affected_days),
    )
    warehouse.table(NIGHTLY_CHANGES).replace(changes_df, affected_days)
    # Overwrite the old runs last: after a restart, they identify which forecasts to retract.
    scoring_runs.store(scored_df, run_dates)


def _update_nightly_summaries(
    scoring_runs: NightlyScoringRuns, start_date: date, warehouse: Warehouse
) -> None:
    """Recompute all summaries from `start_date`, the earliest run date with new replies."""
    log_table = warehouse.table(REPLY_LOG)
    summary_table = warehouse.table(NIGHTLY_SUMMARY)
    run_dates = sorted(log_table.days_from(start_date))
    previous_run_dates = sorted(
        run_date for run_date in summary_table.days() if run_date < start_date
    )[-1:]
    inputs = (
        summary_table.read(previous_run_dates),
        log_table.read(run_dates),
        scoring_runs.stored(run_dates),
    )
    summary_table.replace(
        nights.nightly_summary(
            run_dates, *inputs, warehouse.table(NIGHTLY_CHANGES).read()
        )
    )
