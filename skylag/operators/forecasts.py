"""Prediction log summaries that do not require actual outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.flights import all_not_null
from skylag.operators.features import TENTATIVE
from skylag.operators.outcomes import FLIGHT_KEY

ALL_CARRIERS = "All"


def run_totals(predictions: DataFrame) -> DataFrame:
    """Count the rows scored and predicted late in each run. Each scenario counts as one row."""
    return predictions.groupBy("prediction_date").agg(
        F.count("*").alias("scored"),
        F.count_if(F.col("prediction") == 1).alias("predicted_late"),
    )


def rank_carriers(predictions: DataFrame) -> DataFrame:
    """Rank each run's carriers, plus an all-carriers total, by the number of rows predicted late."""
    is_late = F.col("prediction") == 1
    is_cargo = F.col("cargo") == 1
    group_keys = ["prediction_date", "iata"]
    # A run has at most one row per two-character code, so window partitions stay small.
    carrier_rank = F.rank().over(
        Window.partitionBy("prediction_date").orderBy(F.desc("total_late"))
    )
    return (
        predictions.filter(F.col("iata").isNotNull())
        .groupingSets([group_keys, ["prediction_date"]], *group_keys)
        .agg(
            F.count_if(is_late & ~is_cargo).alias("pax_late"),
            F.count_if(is_late & is_cargo).alias("cargo_late"),
            F.count_if(is_late).alias("total_late"),
        )
        .fillna({"iata": ALL_CARRIERS})
        .withColumn("place", carrier_rank)
    )


def get_latest_forecasts(predictions: DataFrame) -> DataFrame:
    """Return one row per flight with its latest forecast and the number of runs that scored it."""
    forecast_aggs = {
        "low_prob": F.min("prediction_prob"),
        "high_prob": F.max("prediction_prob"),
        "any_late": F.bool_or(F.col("prediction") == 1),
        "tentative": F.bool_or(F.col("prediction_type") == TENTATIVE),
    }
    latest_forecast = F.max(F.struct("prediction_date", *forecast_aggs))
    return (
        predictions.filter(all_not_null(*FLIGHT_KEY))
        .groupBy(*FLIGHT_KEY, "prediction_date")
        .agg(*(expr.alias(name) for name, expr in forecast_aggs.items()))
        .groupBy(*FLIGHT_KEY)
        .agg(F.count("*").alias("runs"), latest_forecast.alias("latest"))
        .select(*FLIGHT_KEY, "runs", "latest.*")
    )
