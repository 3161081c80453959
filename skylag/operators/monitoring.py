"""Model performance monitoring and retraining alerts."""

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.operators.features import TENTATIVE
from skylag.operators.joins import force_shuffle_join
from skylag.operators.metrics import auc_by_group, score_counts, cumulative_score_counts
from skylag.operators.outcomes import FLIGHT_KEY
from skylag.runtime import materialize


@dataclass(frozen=True)
class RetrainPolicy:
    """Thresholds that determine when a model needs retraining.

    Retraining is due when the AUC over `window_days` is more than `allowance` below `baseline`, or
    when a feature's KS distance from the training data exceeds `max_drift` by a statistically
    significant margin.
    """

    window_days: int = 7
    baseline: float = 0.86
    allowance: float = 0.05
    max_drift: float = 0.15

    def __post_init__(self) -> None:
        if self.window_days < 1:
            raise ValueError("a window has at least one day")

    def window_start(self, end_date: date) -> date:
        """Return the first day of the window that ends on `end_date`."""
        return end_date - timedelta(self.window_days - 1)

    def broken(self) -> Column:
        """Return whether a row's `auc` is non-null and below the allowed minimum."""
        # Use Decimal because 0.86 - 0.05 is not 0.81 in binary floating point.
        min_auc = float(Decimal(str(self.baseline)) - Decimal(str(self.allowance)))
        return F.coalesce(F.col("auc") < min_auc, F.lit(False))


DEFAULT_RETRAIN_POLICY = RetrainPolicy()

# The Kolmogorov-Smirnov critical value for n samples at the 1% level is this / sqrt(n).
_KS_CRITICAL_COEFFICIENT = 1.63


def rolling_quality(
    labeled_df: DataFrame, policy: RetrainPolicy = DEFAULT_RETRAIN_POLICY
) -> DataFrame:
    """Compute trailing-window metrics and the `retrain` flag for each date with labeled rows."""
    dated_df = labeled_df.withColumn("day", F.col("scheduled_departure").cast("date"))
    window_end_dates = F.sequence("day", F.date_add("day", policy.window_days - 1))
    counts_df = (
        score_counts(dated_df, ["day"], verdicts=True)
        .withColumn("flight_date", F.explode(window_end_dates))
        .groupBy("flight_date", "threshold")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("positives", "negatives", "flagged", "hits")
            ),
            F.count_if(F.col("day") == F.col("flight_date")).alias("on_last_day"),
        )
    )
    sweep_df = cumulative_score_counts(counts_df, ["flight_date"])
    return (
        auc_by_group(
            sweep_df, ["flight_date"], totals=["flagged", "hits", "on_last_day"]
        )
        .filter(F.col("on_last_day") > 0)
        .select(
            "flight_date",
            (F.col("positives") + F.col("negatives")).alias("flights"),
            "positives",
            F.try_divide("hits", "flagged").alias("precision"),
            F.try_divide("hits", "positives").alias("recall"),
            F.try_divide(
                2 * F.col("hits"), F.col("flagged") + F.col("positives")
            ).alias("f1"),
            "auc",
            policy.broken().alias("retrain"),
        )
    )


def rolling_comparison(
    current_df: DataFrame,
    previous_df: DataFrame,
    policy: RetrainPolicy = DEFAULT_RETRAIN_POLICY,
) -> DataFrame:
    """Compare the rolling AUC of two models over the `shared_flights` that both scored."""
    previous_scores_df = previous_df.select(
        *FLIGHT_KEY, F.col("prediction_prob").alias("old_prob")
    )
    shared_df = materialize(
        current_df.join(force_shuffle_join(previous_scores_df), list(FLIGHT_KEY))
    )
    current_quality_df = rolling_quality(shared_df, policy).select(
        "flight_date",
        F.col("flights").alias("shared_flights"),
        F.col("auc").alias("shared_auc"),
    )
    previous_quality_df = rolling_quality(
        shared_df.withColumn("prediction_prob", F.col("old_prob")), policy
    )
    return current_quality_df.join(
        previous_quality_df.select("flight_date", F.col("auc").alias("replaced_auc")),
        "flight_date",
    )


def daily_alerts(
    quality_df: DataFrame,
    drift_df: DataFrame,
    policy: RetrainPolicy = DEFAULT_RETRAIN_POLICY,
) -> DataFrame:
    """Return the rolling AUC, the most drifted feature and any `alarm` for each monitored day.

    An alarm is `quality` or `drift` and uses only data available at the end of that day: drift comes
    from the last complete week, and the AUC is checked only once a full window has been monitored.
    """
    excess_drift = F.col("distance") - _KS_CRITICAL_COEFFICIENT / F.sqrt("n")
    most_drifted = F.max(F.struct(excess_drift.alias("excess"), "distance", "feature"))
    effective_dates = F.sequence(
        F.date_add("week_start", 6), F.date_add("week_start", 12)
    )
    daily_drift_df = (
        drift_df.filter(F.col("distance").isNotNull())
        .groupBy("week_start")
        .agg(most_drifted.alias("worst"))
        .withColumn("flight_date", F.explode(effective_dates))
    )
    start_date = quality_df.agg(F.min("flight_date")).first()[0]
    window_is_full = (
        F.date_diff("flight_date", F.lit(start_date)) >= policy.window_days - 1
    )
    alarm = F.when(window_is_full & policy.broken(), "quality").when(
        F.col("worst.excess") > policy.max_drift, "drift"
    )
    return quality_df.join(daily_drift_df, "flight_date", "left").select(
        "flight_date",
        "flights",
        "auc",
        F.col("worst.feature").alias("drift_feature"),
        F.col("worst.distance").alias("drift_distance"),
        alarm.alias("alarm"),
    )


def lead_time_quality(labeled_df: DataFrame) -> DataFrame:
    """Compute metrics by lead time in days, prediction type and assumed inbound delay."""
    by = ["lead_days", "prediction_type", "scenario"]
    flight_date, prediction_date = (
        F.col(name).cast("date") for name in ("scheduled_departure", "prediction_date")
    )
    lead_time_df = labeled_df.withColumns(
        {
            "lead_days": F.date_diff(flight_date, prediction_date),
            "scenario": F.when(
                F.col("prediction_type") == TENTATIVE, F.col("arrival_delay")
            ),
        }
    )
    sweep_df = cumulative_score_counts(
        score_counts(lead_time_df, by, verdicts=True), by
    )
    return auc_by_group(sweep_df, by, totals=["flagged", "hits"]).select(
        *by,
        (F.col("positives") + F.col("negatives")).alias("cases"),
        "positives",
        "flagged",
        F.col("hits").alias("tp"),
        "auc",
    )
