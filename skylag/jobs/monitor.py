"""Monitor the deployed model and retrain it when its performance degrades."""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.functions.times import timestamp_ntz_literal
from skylag.jobs.train import retrain
from skylag.models.boosting import Budget
from skylag.models.classifier import ROUTINE_BUDGET
from skylag.operators.calibration import fit_isotonic_calibration
from skylag.operators.coverage import FEED_FUTURE_DAYS
from skylag.operators.drift import compute_weekly_drift
from skylag.operators.monitoring import (
    DEFAULT_RETRAIN_POLICY,
    RetrainPolicy,
    daily_alerts,
    rolling_comparison,
    rolling_quality,
)
from skylag.operators.outcomes import (
    MODEL_AND_TYPE,
    label_final_predictions,
    deduplicate_scored_flights,
    label_predictions,
)
from skylag.runtime import materialize
from skylag.sources.warehouse import DEPARTURES, PREDICTIONS, TableSpec, Warehouse

MODEL_QUALITY = TableSpec(
    "model_quality",
    schemas.build_schema(
        flight_date=schemas.DATE,
        flights=schemas.LONG,
        positives=schemas.LONG,
        precision=schemas.DOUBLE,
        recall=schemas.DOUBLE,
        f1=schemas.DOUBLE,
        auc=schemas.DOUBLE,
        retrain=schemas.BOOLEAN,
    ),
    "flight_date",
)


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)


def read_predictions_and_departures(
    warehouse: Warehouse, min_flight_date: date | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read predictions and departures, optionally only the days needed from `min_flight_date`."""
    predictions = warehouse.table(PREDICTIONS)
    departures = warehouse.table(DEPARTURES)
    if min_flight_date is None:
        return predictions.read(), departures.read()
    run_dates = predictions.days_from(min_flight_date - timedelta(FEED_FUTURE_DAYS))
    return predictions.read(run_dates), departures.read(
        departures.days_from(min_flight_date)
    )


def track_quality(
    predictions: DataFrame,
    departures: DataFrame,
    warehouse: Warehouse,
    policy: RetrainPolicy = DEFAULT_RETRAIN_POLICY,
    since: date | None = None,
) -> DataFrame:
    """Overwrite the quality table's partitions for days with outcomes and return the new rows.

    If `since` is set, earlier partitions are left unchanged and only the required flights are read.
    """
    labeled = label_final_predictions(predictions, departures)
    date_filter = F.lit(True)
    if since:
        window_start = _start_of_day(policy.window_start(since))
        labeled = labeled.filter(
            F.col("scheduled_departure") >= timestamp_ntz_literal(window_start)
        )
        date_filter = F.col("flight_date") >= since
    table = warehouse.table(MODEL_QUALITY)
    return table.read_batches(
        [table.replace(rolling_quality(labeled, policy).filter(date_filter))]
    )


def calibrate(
    predictions: DataFrame, departures: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write and return the table that maps each deployed model's scores to probabilities."""
    levels = fit_isotonic_calibration(
        label_predictions(predictions, departures), MODEL_AND_TYPE
    )
    return warehouse.reports("calibrate").write_table("levels", levels)


@dataclass(frozen=True)
class DeployedModel:
    """A model's labeled predictions (`cases`, one per flight) and its training data.

    `bundle` is the bundle name and `since` is the deployment date, if known.
    """

    cases: DataFrame
    training_rows: DataFrame
    bundle: str | None = None
    since: date | None = None

    def serves(self, time_column: str) -> Column:
        """Return a predicate matching rows on or after the model's deployment date."""
        return (
            F.col(time_column).cast("date") >= self.since if self.since else F.lit(True)
        )


def retrain_while_degrading(
    deployed: DeployedModel,
    history: DataFrame,
    warehouse: Warehouse,
    policy: RetrainPolicy = DEFAULT_RETRAIN_POLICY,
    budget: Budget = ROUTINE_BUDGET,
) -> DataFrame:
    """Replay `history` (the training table), deploying a retrained model the day after each alert.

    Returns `monitoring.daily_alerts` for the `bundle` deployed on each day, covering its quality
    and the drift from its own training data. `rolling_comparison` compares it with the previous
    model on the same flights. Each new model's scored departures are written to the reports.
    """
    reports = warehouse.reports("retrain_while_degrading")
    periods = []
    model = deployed
    previous_cases = deployed.cases.limit(0)
    while True:
        daily = _compute_daily_quality(model, previous_cases, history, policy)
        alert = daily.dropna(subset=["alarm"]).orderBy("flight_date").first()
        periods.append(
            daily.filter(F.col("flight_date") <= alert["flight_date"])
            if alert
            else daily
        )
        if not alert:
            return reports.write_table("days", reduce(DataFrame.unionByName, periods))

        since = alert["flight_date"] + timedelta(1)
        trained = retrain(history, _start_of_day(since), warehouse, budget=budget)
        name = trained.bundle_name
        reports.write_figures(f"reason_for_{name}", alarm=alert["alarm"], since=since)
        cases = deduplicate_scored_flights(
            reports.write_table(f"scored_by_{name}", trained.scored)
        )
        training_rows = history.filter(
            F.col("scheduled_departure") < timestamp_ntz_literal(_start_of_day(since))
        )
        model, previous_cases = (
            DeployedModel(cases, training_rows, name, since),
            model.cases,
        )


def _compute_daily_quality(
    model: DeployedModel,
    previous_cases: DataFrame,
    history: DataFrame,
    policy: RetrainPolicy,
) -> DataFrame:
    """Compute daily metrics and alerts, assuming the model is never replaced."""
    in_service = model.serves("scheduled_departure")
    cases = materialize(model.cases.filter(in_service))
    # A partial week covers too few days of the week to be compared with the training data.
    drift = compute_weekly_drift(model.training_rows, history.filter(in_service))
    full_week_drift = drift.filter(model.serves("week_start"))
    daily = daily_alerts(
        materialize(rolling_quality(cases, policy)), full_week_drift, policy
    )
    compared = daily.join(
        rolling_comparison(cases, previous_cases, policy), "flight_date", "left"
    )
    return materialize(
        compared.withColumn("bundle", F.lit(model.bundle).cast("string"))
    )
