"""Compare sketch-based estimates with exact results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators import sketches
from skylag.plans import evaluation, exploration, preparation
from skylag.plans.evaluation_sql import LABELED_PREDICTIONS
from skylag.plans.exploration_sql import FLIGHTS
from skylag.runtime import create_local_df
from tests.support import assert_same_table, pairwise_auc, sql, collect_sorted_tuples


def assert_is_quantile(estimate, values, p):
    assert estimate in set(values)
    assert (values < estimate).mean() <= p + 0.002
    assert (values <= estimate).mean() >= p - 0.002


def test_approx_delay_quantiles_are_within_rank_error(spark, untidy_dir):
    flights_pdf = sql(untidy_dir, f"WITH {FLIGHTS} SELECT * FROM flights").to_pandas()
    known_delays_pdf = flights_pdf.dropna(subset="delayed_minutes").fillna(
        {"airline": "?"}
    )
    delays = dict(
        list(known_delays_pdf.groupby(["airline", "arrival"])["delayed_minutes"])
    )
    estimates = collect_sorted_tuples(
        exploration.approx_delay_quantiles(spark, untidy_dir).fillna("?")
    )
    assert len(estimates) == 7 * len(delays)
    for airline, arrival, p, count, delay in estimates:
        assert count == len(delays[airline, arrival])
        assert_is_quantile(delay, delays[airline, arrival], p)


def test_approx_feature_profile_is_within_tolerance(spark, medium_dir):
    training_pdf = pd.read_parquet(f"{medium_dir}/training_rows.parquet")
    profile = collect_sorted_tuples(
        preparation.approx_feature_profile(spark, medium_dir)
    )
    assert [row[0] for row in profile] == sorted(schemas.FEATURES.names)
    for feature, count, distinct_count, *quartiles in profile:
        values = training_pdf[feature].dropna()
        assert (count, distinct_count) == (
            len(values),
            pytest.approx(values.nunique(), rel=0.03),
        )
        if feature in schemas.CATEGORICAL_FEATURES:
            assert quartiles == [None] * 3
        else:
            for estimate, p in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
                assert_is_quantile(estimate, values, p)


def test_low_cardinality_route_counts_are_exact(spark, untidy_dir):
    exact_query = """
        SELECT destination, date_trunc('month', scheduled_departure)::DATE AS month_start,
            count(*) AS flights, count(DISTINCT flight_num) AS flight_options,
            count(DISTINCT airline) AS airline_options
        FROM departures WHERE destination IS NOT NULL AND scheduled_departure IS NOT NULL
        GROUP BY ALL"""
    assert_same_table(
        exploration.approx_route_options(spark, untidy_dir),
        sql(untidy_dir, exact_query),
    )


def test_high_cardinality_route_counts_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    day = F.date_add(F.lit("2024-01-01"), (F.col("id") % 31).cast("int"))
    departures_df = spark.range(60_000).select(
        F.lit("FAR").alias("destination"),
        day.cast("timestamp_ntz").alias("scheduled_departure"),
        F.col("id").cast("string").alias("flight_num"),
        F.lit("").alias("airline"),
    )
    baseline_counts, counts_with_duplicates = (
        sketches.monthly_route_options(sketches.daily_route_summaries(df)).first()[3:]
        for df in (
            departures_df,
            departures_df.union(departures_df.limit(999)).repartition(7),
        )
    )
    assert (
        baseline_counts
        == counts_with_duplicates
        == (pytest.approx(60_000, rel=0.04), 1)
    )


def assert_quality_is_close(estimate, scores, labels):
    def f1(threshold):
        predicted_positive = scores >= threshold
        return (
            2
            * labels[predicted_positive].sum()
            / (predicted_positive.sum() + labels.sum())
        )

    assert (estimate["cases"], estimate["positives"]) == (len(labels), labels.sum())
    assert estimate["auc"] == pytest.approx(pairwise_auc(scores, labels), abs=0.001)
    assert estimate["f1"] == pytest.approx(f1(estimate["threshold"]))
    assert estimate["f1"] >= max(map(f1, np.unique(scores[labels == 1]))) - 0.002


def test_approx_quality_is_within_tolerance_across_score_distributions(spark):
    rng = np.random.default_rng(2)
    balanced_labels = rng.integers(0, 2, 10_000)
    imbalanced_labels = (np.arange(30_000) < 25).astype(int)
    samples = {
        "narrow": (0.3 + 1e-9 * rng.normal(balanced_labels), balanced_labels),
        "rare": (rng.beta(1 + 30 * imbalanced_labels, 3), imbalanced_labels),
        "tied": (np.maximum(0.6, rng.beta(2 + balanced_labels, 3)), balanced_labels),
        "only negatives": ([0.4], [0]),
        "only positives": ([0.4], [1]),
    }
    schema = schemas.build_schema(
        name=schemas.STRING, prediction_prob=schemas.DOUBLE, delayed=schemas.INT
    )
    rows = [
        (name, *case)
        for name, sample in samples.items()
        for case in zip(*sample, strict=True)
    ]
    estimates = sketches.approx_quality(
        create_local_df(spark, rows, schema), ["name"]
    ).collect()
    assert {estimate["name"] for estimate in estimates} == {"narrow", "rare", "tied"}
    for estimate in estimates:
        assert_quality_is_close(estimate, *samples[estimate["name"]])


def test_approx_score_metrics_cover_each_model_with_both_classes(spark, untidy_dir):
    predictions_pdf = sql(
        untidy_dir, f"WITH {LABELED_PREDICTIONS} SELECT * FROM cases"
    ).to_pandas()
    metrics_df = evaluation.approx_score_metrics(spark, untidy_dir)
    estimates = {row[:2]: row for row in metrics_df.collect()}
    for model_key, group_pdf in predictions_pdf.groupby(
        ["model_threshold", "prediction_type"]
    ):
        if group_pdf["delayed"].nunique() == 2:
            scores = group_pdf["prediction_prob"].to_numpy()
            labels = group_pdf["delayed"].to_numpy()
            assert_quality_is_close(estimates.pop(model_key), scores, labels)
    assert not estimates
