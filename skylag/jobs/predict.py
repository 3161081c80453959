"""Run nightly batch scoring and append the results to the predictions table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.jobs.train import bundle_store
from skylag.models.bundles import Bundle
from skylag.operators.boards import filter_valid_replies
from skylag.operators.coverage import get_horizon_movements
from skylag.operators.features import build_scoring_input
from skylag.runtime import materialize
from skylag.sources.airlines import read_airlines
from skylag.sources.commits import Batch
from skylag.sources.warehouse import PREDICTIONS, Warehouse


def run_name(run_time: datetime) -> str:
    """Format a run's timestamp as its `prediction_date` value."""
    return f"{run_time:%Y-%m-%d %H:%M:%S}"


def score_runs(
    valid_replies: DataFrame,
    airlines: DataFrame,
    bundle: Bundle,
    run_times: Sequence[datetime],
) -> DataFrame:
    """Compute predictions from valid replies for one or more runs on distinct dates."""
    names = {run_time.date(): run_name(run_time) for run_time in run_times}
    if len(names) < len(run_times):
        raise ValueError("runs that are scored together need different dates")
    # Linking and route counting read the horizon several times; decode the boards only once.
    horizon = materialize(get_horizon_movements(valid_replies, list(names)))
    name_by_date = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    return (
        bundle.predict(build_scoring_input(horizon, airlines))
        .withColumn("prediction_date", name_by_date[F.col("run_date")])
        .select(*schemas.PREDICTIONS.names)
    )


def append_run(scored: DataFrame, run: str, warehouse: Warehouse) -> Batch:
    """Append one run idempotently and report the outcome. Failures are reported and re-raised.

    A retry with identical rows is reported as `already_stored`. A retry with different rows fails.
    """
    reports = warehouse.reports("append_run")
    table = warehouse.table(PREDICTIONS)
    tag = f"run:{run}"
    try:
        is_retry = bool(table.log.tagged([tag]))
        batch = table.append_once(scored, tag)
    except Exception as error:
        reports.write_figures("append", run=run, succeeded=False, error=str(error))
        raise
    reports.write_figures(
        "append", run=run, succeeded=True, already_stored=is_retry, batch=batch.folder
    )
    return batch


def predict(
    replies: DataFrame,
    airlines_path: str,
    run_time: datetime,
    bundle_name: str,
    warehouse: Warehouse,
) -> DataFrame:
    """Score the coming week's departures with a saved bundle and return the stored predictions."""
    bundle = bundle_store(warehouse).load(bundle_name)
    airlines = read_airlines(warehouse.spark, airlines_path)
    scored = score_runs(filter_valid_replies(replies), airlines, bundle, [run_time])
    batch = append_run(scored, run_name(run_time), warehouse)
    return warehouse.table(PREDICTIONS).read_batches([batch])


def append_runs(predictions: DataFrame, warehouse: Warehouse) -> None:
    """Append predictions from multiple runs in chronological order, one append per run.

    The input is staged in a date-partitioned table, so each append scans only one partition.
    """
    staging_table = Warehouse.scratch(warehouse.spark).table(PREDICTIONS)
    staging_table.append(predictions)
    runs = predictions.select("prediction_date").distinct().orderBy("prediction_date")
    for (run,) in runs.toLocalIterator():
        partition_df = staging_table.read([datetime.fromisoformat(run).date()])
        append_run(partition_df.filter(F.col("prediction_date") == run), run, warehouse)
