"""Queries on the prediction log: forecast summaries and model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.jobs import monitor, predict
from skylag.operators import forecasts, metrics, outcomes
from skylag.operators.drift import compute_weekly_drift
from skylag.operators.features import training_table
from skylag.operators.monitoring import lead_time_quality
from skylag.operators.outcomes import MODEL_AND_TYPE
from skylag.operators.sketches import approx_quality
from skylag.plans.common import read_departures_and_arrivals
from skylag.sources.inputs import read_input
from skylag.sources.warehouse import PREDICTIONS, Warehouse


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "predictions")


def _load_labeled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.label_predictions(
        _read_predictions(spark, data_dir), read_input(spark, data_dir, "departures")
    )


def _build_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_sweep(
        _load_labeled_predictions(spark, data_dir), MODEL_AND_TYPE
    )


def append_prediction_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the logged runs to a new predictions table one by one, and read it back."""
    warehouse = Warehouse.scratch(spark)
    predict.append_runs(_read_predictions(spark, data_dir), warehouse)
    predictions = warehouse.table(PREDICTIONS).read()
    return predictions.withColumn("run_date", F.col("prediction_date").cast("date"))


def prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows scored and predicted late in each scoring run."""
    return forecasts.run_totals(_read_predictions(spark, data_dir))


def late_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's carriers by predicted late departures, split by passenger and cargo."""
    return forecasts.rank_carriers(_read_predictions(spark, data_dir))


def latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast for each flight in the prediction log."""
    return forecasts.get_latest_forecasts(_read_predictions(spark, data_dir))


def resolve_tentative_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the what-if prediction closest to the actual delay of each inbound that has landed."""
    arrivals = read_input(spark, data_dir, "arrivals")
    return outcomes.nearest_scenarios(_read_predictions(spark, data_dir), arrivals)


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each flight's latest pre-departure `ACTUAL` prediction to its outcome."""
    return outcomes.label_final_predictions(
        _read_predictions(spark, data_dir), read_input(spark, data_dir, "departures")
    )


def monitor_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return seven-day prediction quality metrics, with the retraining signal."""
    departures = read_input(spark, data_dir, "departures")
    return monitor.track_quality(
        _read_predictions(spark, data_dir), departures, Warehouse.scratch(spark)
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each deployed model's published predictions."""
    return metrics.confusion_counts(
        _load_labeled_predictions(spark, data_dir), MODEL_AND_TYPE
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive counts and rates at every threshold per deployed model."""
    return metrics.roc_points(_build_threshold_sweep(spark, data_dir), MODEL_AND_TYPE)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve for each deployed model."""
    return metrics.auc_by_group(_build_threshold_sweep(spark, data_dir), MODEL_AND_TYPE)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at every threshold for each deployed model."""
    return metrics.precision_recall_points(
        _build_threshold_sweep(spark, data_dir), MODEL_AND_TYPE
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that would have maximized F1 for each deployed model."""
    best = metrics.best_thresholds(
        _build_threshold_sweep(spark, data_dir), MODEL_AND_TYPE, beta=1.0
    )
    return best.withColumnsRenamed({"threshold": "best_threshold", "f_score": "f1"})


def calibrate_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deployed model's score bins with the observed delay rate in each."""
    departures = read_input(spark, data_dir, "departures")
    return monitor.calibrate(
        _read_predictions(spark, data_dir), departures, Warehouse.scratch(spark)
    )


def approx_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC and a near-optimal F1 threshold per deployed model, without a full sweep."""
    return approx_quality(_load_labeled_predictions(spark, data_dir), MODEL_AND_TYPE)


def quality_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down prediction quality by lead time in days and by assumed inbound delay."""
    return lead_time_quality(_load_labeled_predictions(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of each numeric feature relative to the training data."""
    airlines = read_input(spark, data_dir, "airlines")
    recent_features = training_table(
        *read_departures_and_arrivals(spark, data_dir), airlines
    )
    return compute_weekly_drift(
        read_input(spark, data_dir, "training_rows"), recent_features
    )
