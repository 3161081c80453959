"""Tests for model training, persistence and scoring via holdout accuracy and exact round trips."""

from datetime import date
from pathlib import Path

import numpy as np
import pytest

from skylag import schemas
from skylag.jobs import training_table
from skylag.models.importance import permute_features
from skylag.plans import streams
from skylag.plans.features_sql import NIGHTLY_SCENARIOS, TRAINING_TABLE
from skylag.plans.preparation_sql import CLEAN_ROWS, SPLIT_SIZES
from skylag.sources.inputs import read_input
from tests.support import (
    assert_same_table,
    pairwise_auc,
    sql,
    collect_sorted_tuples,
)


def compute_auc(scored_pdf):
    return pairwise_auc(scored_pdf["prediction_prob"], scored_pdf["delayed"])


def assert_predictions_use_single_threshold(scored_pdf):
    (threshold,) = set(scored_pdf["model_threshold"])
    assert 0 < threshold < 1
    assert scored_pdf["prediction_prob"].between(0, 1).all()
    assert (
        scored_pdf["prediction"] == (scored_pdf["prediction_prob"] >= threshold)
    ).all()


def best_f1_threshold(scored_pdf):
    scores = scored_pdf["prediction_prob"].to_numpy()
    labels = scored_pdf["delayed"].to_numpy()
    return max(
        np.unique(scores),
        key=lambda t: 2
        * labels[scores >= t].sum()
        / ((scores >= t).sum() + labels.sum()),
    )


def test_features_are_permuted_individually_regardless_of_partitioning(
    spark, untidy_dir
):
    training_df = read_input(spark, untidy_dir, "training_rows")
    permuted_df = permute_features(training_df)
    assert collect_sorted_tuples(permuted_df) == collect_sorted_tuples(
        permute_features(training_df.repartition(5))
    )
    original_pdf = training_df.toPandas().set_index("row_id").sort_index()
    for feature, permuted_pdf in (
        permuted_df.where("feature != ''").toPandas().groupby("feature")
    ):
        permuted_pdf = permuted_pdf.set_index("row_id").sort_index()[
            original_pdf.columns
        ]
        assert [
            column
            for column in original_pdf
            if not permuted_pdf[column].equals(original_pdf[column])
        ] == [feature]
        assert sorted(map(str, permuted_pdf[feature])) == sorted(
            map(str, original_pdf[feature])
        )


_FULL_SEARCHES = {}


@pytest.mark.parametrize(
    ("query", "first_night"),
    [(streams.stream_daily_scoring, 20)],
)
def test_scoring_covers_every_scenario(spark, untidy_dir, query, first_night):
    predictions_df = query(spark, untidy_dir)
    scenario_columns = schemas.SCENARIO_INFO.names
    scenarios_sql = f"""SELECT {", ".join(scenario_columns)}, run_date || ' 23:59:59' AS prediction_date
        FROM ({NIGHTLY_SCENARIOS}) WHERE day(run_date) BETWEEN {first_night} AND 22"""
    assert predictions_df.columns == schemas.PREDICTIONS.names
    assert_same_table(
        predictions_df.select(*scenario_columns, "prediction_date"),
        sql(untidy_dir, scenarios_sql),
    )

    scored_pdf = predictions_df.toPandas()
    assert_predictions_use_single_threshold(scored_pdf)
    tentative_by_delay = scored_pdf[
        scored_pdf["prediction_type"] == "Tentative"
    ].groupby("arrival_delay")
    mean_prob_by_delay = tentative_by_delay["prediction_prob"].mean()
    assert mean_prob_by_delay[180.0] > mean_prob_by_delay[0.0]
