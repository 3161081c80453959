"""Tests for the additive models against reference regressions fitted to individual flights."""

import numpy as np
import pandas as pd
import pytest

from skylag.jobs.explore import explain_delays
from skylag.models import additive
from skylag.plans import common, exploration
from skylag.plans.exploration_sql import TRIMMED_FLIGHTS
from tests.support import read_report_metrics, sql

CELL_COLUMNS = ["arrival", "cargo", "scheduled_weekday", "scheduled_hour"]
MODELS = {
    "odds": (exploration.additive_delay_odds, "is_delayed"),
    "minutes": (exploration.additive_delay_minutes, "delayed_minutes"),
}


@pytest.fixture(scope="module")
def flights(medium_dir):
    return sql(medium_dir, TRIMMED_FLIGHTS).to_pandas()


def compute_loss(model, y, fitted):
    if model == "minutes":
        return ((y - fitted) ** 2).sum()
    return -2 * (y * np.log(fitted) + (1 - y) * np.log(1 - fitted)).sum()


def fit_reference_regression(model, flights, free_levels):
    """Fit an unpenalised regression and return its coefficients, standard errors and loss."""
    features_pdf = pd.get_dummies(
        flights[CELL_COLUMNS], columns=CELL_COLUMNS[2:] * free_levels, drop_first=True
    )
    x = features_pdf.assign(constant=1).to_numpy(float)
    y = flights[MODELS[model][1]].to_numpy(float)
    beta = np.zeros(x.shape[1])
    for _ in range(12):
        fitted = x @ beta if model == "minutes" else 1 / (1 + np.exp(-x @ beta))
        weights = 1 if model == "minutes" else fitted * (1 - fitted)
        covariance = np.linalg.inv((x.T * weights) @ x)
        beta = beta + covariance @ x.T @ (y - fitted)
    dispersion = (
        compute_loss(model, y, fitted) / (len(y) - len(beta))
        if model == "minutes"
        else 1
    )
    return (
        beta,
        np.sqrt(dispersion * np.diag(covariance)),
        compute_loss(model, y, fitted),
    )


@pytest.mark.parametrize("model", MODELS)
def test_loss_is_between_categorical_and_linear_fits(spark, medium_dir, flights, model):
    query, response = MODELS[model]
    cells_pdf = (
        query(spark, medium_dir).toPandas().astype({"arrival": int, "cargo": int})
    )
    joined_pdf = flights.merge(cells_pdf, on=CELL_COLUMNS)
    assert len(joined_pdf) == len(flights) == cells_pdf["flights"].sum()
    np.testing.assert_allclose(
        joined_pdf["observed"],
        joined_pdf.groupby(CELL_COLUMNS)[response].transform("mean"),
    )
    for term in ("arrival", "cargo"):
        means = joined_pdf.groupby(term)[[response, "fitted"]].mean()
        np.testing.assert_allclose(means["fitted"], means[response], atol=1e-5)
    categorical_loss, linear_loss = (
        fit_reference_regression(model, flights, free_levels)[2]
        for free_levels in (True, False)
    )
    assert (
        categorical_loss
        <= compute_loss(model, joined_pdf[response], joined_pdf["fitted"])
        < linear_loss
    )


def test_reported_explained_fraction_matches_flight_level_value(
    spark, medium_dir, flights, warehouse
):
    fits = explain_delays(
        common.read_flights(spark, medium_dir), warehouse.reports("explain")
    )
    for fit, metric in zip(
        fits, ("deviance_explained", "variance_explained"), strict=True
    ):
        model = fit.family.name
        joined_pdf = flights.merge(fit.cells.assign(fitted=fit.fitted), on=CELL_COLUMNS)
        y = joined_pdf[MODELS[model][1]]
        explained_fraction = 1 - compute_loss(
            model, y, joined_pdf["fitted"]
        ) / compute_loss(model, y, y.mean())
        reported_metrics = read_report_metrics(warehouse, "explain", f"{model}_model")
        assert reported_metrics[metric] == pytest.approx(explained_fraction)
        assert explained_fraction > 0


def test_effects_are_centred_and_match_categorical_fit(spark, medium_dir, flights):
    effects_pdf = exploration.additive_effects(spark, medium_dir).toPandas()
    for model, model_effects_pdf in effects_pdf.groupby("model"):
        beta, std_errors, _ = fit_reference_regression(model, flights, free_levels=True)
        by_term = dict(list(model_effects_pdf.set_index("x").groupby("term")))
        for position, term in enumerate(("arrival", "cargo")):
            assert by_term[term]["effect"][1] == pytest.approx(
                beta[position], abs=std_errors[position]
            )
            assert by_term[term]["se"][1] == pytest.approx(
                std_errors[position], rel=0.1
            )
        for term in ("weekday", "hour"):
            flight_effects = flights[f"scheduled_{term}"].map(by_term[term]["effect"])
            assert flight_effects.mean(skipna=False) == pytest.approx(0, abs=1e-9)
        odds_ratios = np.exp(model_effects_pdf["effect"]) if model == "odds" else np.nan
        np.testing.assert_allclose(model_effects_pdf["odds_ratio"], odds_ratios)
        assert (model_effects_pdf["se"] > 0).all()


def test_significance_query_matches_squared_z_scores(spark, medium_dir, flights):
    significance_pdf = exploration.additive_term_significance(
        spark, medium_dir
    ).toPandas()
    statistics = significance_pdf.set_index(["model", "term"])["statistic"]
    assert len(statistics) == 8
    for model in MODELS:
        beta, std_errors, _ = fit_reference_regression(model, flights, free_levels=True)
        assert statistics[model, "cargo"] == pytest.approx(
            (beta[1] / std_errors[1]) ** 2, rel=0.1
        )


def aggregate_cells(flights_pdf):
    grouped = flights_pdf.assign(late=flights_pdf["delay"] > 0).groupby(
        CELL_COLUMNS, as_index=False
    )
    return grouped.agg(
        flights=("delay", "size"),
        delayed_share=("late", "mean"),
        mean_delay=("delay", "mean"),
        delay_variance=("delay", lambda delays: delays.var(ddof=0)),
    )


@pytest.mark.parametrize(
    "family", [additive.ODDS_FAMILY, additive.MINUTES_FAMILY], ids=lambda f: f.name
)
def test_only_injected_effects_are_significant(spark, family):
    rng = np.random.default_rng(5)
    flights_pdf = pd.DataFrame(
        rng.integers([0, 0, 1, 0], [2, 2, 8, 24], (40_000, 4)), columns=CELL_COLUMNS
    )
    signal = 3 * flights_pdf["cargo"] + 4 * np.sin(flights_pdf["scheduled_hour"] / 3)
    fit = additive.fit_additive(
        aggregate_cells(flights_pdf.assign(delay=rng.normal(signal, 10))), family
    )
    significance_pdf = (
        additive.build_significance_table(spark, [fit]).toPandas().set_index("term")
    )
    assert (significance_pdf.loc[["cargo", "hour"], "p_value"] < 1e-20).all()
    assert (significance_pdf.loc[["arrival", "weekday"], "p_value"] > 0.01).all()
    assert significance_pdf["edf"]["cargo"] == pytest.approx(1)
    assert (
        significance_pdf["edf"]["weekday"]
        < 3
        < 6
        < significance_pdf["edf"]["hour"]
        <= 9
    )


@pytest.mark.parametrize(
    "family", [additive.ODDS_FAMILY, additive.MINUTES_FAMILY], ids=lambda f: f.name
)
@pytest.mark.parametrize(
    "rows",
    [
        [(1, 0, 3, 9, 5.0)],
        [(0, 1, 1, hour, 1.0) for hour in range(24)],
        [(0, 0, 1, 0, -3.0), (1, 1, 2, 1, 8.0)],
        [(n % 2, n % 3 // 2, n % 7 + 1, n % 24, n % 24 - 11.5) for n in range(60)],
    ],
    ids=["one flight", "constant", "confounded", "separable"],
)
def test_degenerate_data_gives_finite_results(family, rows):
    cells_pdf = aggregate_cells(pd.DataFrame(rows, columns=[*CELL_COLUMNS, "delay"]))
    fit = additive.fit_additive(cells_pdf, family)
    np.testing.assert_allclose(fit.fitted, cells_pdf[family.response], atol=1e-3)
    for term in fit.terms:
        assert np.isfinite([*np.ravel(fit.effects(term)), *fit.wald_test(term)]).all()
    assert "coefficients" in fit.summary()


@pytest.mark.parametrize(
    ("statistic", "df"), [(3.841, 1), (5.991, 2), (11.070, 5), (15.507, 8)]
)
def test_chi_square_tail_matches_five_percent_critical_values(statistic, df):
    assert additive.chi_square_tail(statistic, df) == pytest.approx(0.05, abs=1e-4)
