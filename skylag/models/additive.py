"""Additive models of delay (Hastie and Tibshirani, 1986) by direction, cargo, weekday and hour.

The four terms have at most 2 x 2 x 7 x 24 = 672 combinations (cells). Spark aggregates the flights
to one row of sufficient statistics per cell; fitting those is equivalent to fitting all flights.

Weekday and hour are natural cubic splines with a curvature penalty. The weight of each penalty is
estimated with the update of Wood and Fasiolo (2017).
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.runtime import create_local_df
from skylag.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, build_schema

LINEAR_TERMS = ("arrival", "cargo")

# Input column and maximum number of knots for each smooth term.
SMOOTH_TERMS = {"weekday": ("scheduled_weekday", 7), "hour": ("scheduled_hour", 10)}

_CELL_SCHEMA = build_schema(
    arrival=BOOLEAN, cargo=BOOLEAN, scheduled_weekday=INT, scheduled_hour=INT
)
_FITTED_SCHEMA = build_schema(
    _CELL_SCHEMA, flights=LONG, observed=DOUBLE, fitted=DOUBLE
)
_EFFECTS_SCHEMA = build_schema(
    model=STRING, term=STRING, x=INT, effect=DOUBLE, se=DOUBLE
)
_SIGNIFICANCE_SCHEMA = build_schema(
    model=STRING, term=STRING, edf=DOUBLE, test_df=INT, statistic=DOUBLE, p_value=DOUBLE
)

_MAX_STEPS = 100
_PENALTY_RANGE = (1e-9, 1e6)


@dataclass(frozen=True)
class Family:
    """A response distribution, with its inverse link (`mean`), variance and deviance functions."""

    name: str
    response: str
    mean: Callable[[np.ndarray], np.ndarray]
    variance: Callable[[np.ndarray], np.ndarray]
    deviance: Callable[[pd.DataFrame, np.ndarray], float]


def _binomial_deviance(cells: pd.DataFrame, fitted: np.ndarray) -> float:
    rate = cells["delayed_share"].to_numpy()
    return -2 * cells["flights"].dot(
        rate * np.log(fitted) + (1 - rate) * np.log1p(-fitted)
    )


def _squared_error(cells: pd.DataFrame, fitted: np.ndarray) -> float:
    residuals = cells["mean_delay"].to_numpy() - fitted
    return cells["flights"].dot(cells["delay_variance"].to_numpy() + residuals**2)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


ODDS_FAMILY = Family(
    "odds", "delayed_share", _logistic, lambda p: p * (1 - p), _binomial_deviance
)
MINUTES_FAMILY = Family(
    "minutes", "mean_delay", np.asarray, np.ones_like, _squared_error
)


def aggregate_delay_cells(trimmed_flights: DataFrame) -> pd.DataFrame:
    """Aggregate `delays.trim_delay_outliers` output to sufficient statistics (up to 672 rows)."""
    cells = trimmed_flights.groupBy(*_CELL_SCHEMA.names).agg(
        F.count("*").alias("flights"),
        F.avg("is_delayed").alias("delayed_share"),
        F.avg("delayed_minutes").alias("mean_delay"),
        F.var_pop("delayed_minutes").alias("delay_variance"),
    )
    return (
        cells.toArrow().to_pandas().sort_values(_CELL_SCHEMA.names, ignore_index=True)
    )


@dataclass(frozen=True)
class Term:
    """A model term, with its `basis` evaluated at `levels` and its design matrix columns."""

    name: str
    levels: np.ndarray
    basis: np.ndarray
    columns: slice


def _build_spline_basis(
    levels: np.ndarray, max_knots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a natural cubic spline basis evaluated at `levels`, and its penalty matrix.

    The spline is parameterized by its values at the knots.
    """
    if len(levels) < 3:
        return np.eye(len(levels)), np.zeros((len(levels), len(levels)))
    knots = np.quantile(levels, np.linspace(0, 1, min(max_knots, len(levels))))
    gaps = np.diff(knots)
    identity = np.eye(len(knots))
    second_diffs = np.diff(np.diff(identity, axis=0) / gaps[:, None], axis=0)
    upper = np.diag(gaps[1:-1] / 6, 1)
    interior = np.linalg.solve(
        np.diag((gaps[:-1] + gaps[1:]) / 3) + upper + upper.T, second_diffs
    )
    curvature = np.pad(interior, ((1, 1), (0, 0)))

    segment = np.clip(np.searchsorted(knots, levels) - 1, 0, len(gaps) - 1)
    gap = gaps[segment, None]
    fraction = (levels - knots[segment])[:, None] / gap
    basis = sum(
        weight * identity[knot] + (weight**3 - weight) * gap**2 / 6 * curvature[knot]
        for knot, weight in ((segment, 1 - fraction), (segment + 1, fraction))
    )
    return basis, second_diffs.T @ interior


def _build_design_matrix(
    cells: pd.DataFrame,
) -> tuple[np.ndarray, list[Term], list[np.ndarray]]:
    """Return the design matrix (intercept first), its terms and the penalty matrices.

    Only smooth terms with more than two levels have a penalty.
    """
    blocks = [np.ones((len(cells), 1))]
    terms = []
    penalised = []

    def add_term(
        name: str, levels: np.ndarray, basis: np.ndarray, block: np.ndarray
    ) -> slice:
        start = sum(previous.shape[1] for previous in blocks)
        blocks.append(block)
        terms.append(Term(name, levels, basis, slice(start, start + block.shape[1])))
        return terms[-1].columns

    for name in LINEAR_TERMS:
        has_variance = cells[name].nunique() > 1
        add_term(
            name,
            np.ones(1),
            np.ones((1, 1)),
            cells[[name]].to_numpy(float) * has_variance,
        )
    for name, (column, max_knots) in SMOOTH_TERMS.items():
        levels, level_idx = np.unique(cells[column], return_inverse=True)
        basis, penalty = _build_spline_basis(levels, max_knots)
        # Sum-to-zero constraint: each smooth term must average zero over all flights.
        constraint = cells["flights"].to_numpy() @ basis[level_idx]
        null_space = np.linalg.qr(constraint[:, None], mode="complete").Q[:, 1:]
        columns = add_term(
            name, levels, basis @ null_space, basis[level_idx] @ null_space
        )
        if len(levels) > 2:
            penalised.append((columns, null_space.T @ penalty @ null_space))

    design = np.hstack(blocks)
    num_cols = design.shape[1]
    penalties = [
        np.pad(p / p.trace(), (cols.start, num_cols - cols.stop))
        for cols, p in penalised
    ]
    return design, terms, penalties


def _pseudo_inverse(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.pinv(matrix, rcond=1e-13, hermitian=True)


def _fit_penalised(
    cells: pd.DataFrame, family: Family, design: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the penalised deviance with Newton's method.

    Returns the coefficients and the Fisher information matrix.
    """
    flight_counts = cells["flights"].to_numpy()
    observed = cells[family.response].to_numpy()

    def loss(beta: np.ndarray) -> float:
        return (
            family.deviance(cells, family.mean(design @ beta)) + beta @ penalty @ beta
        )

    beta = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        fitted = family.mean(design @ beta)
        current_loss = loss(beta)
        information = (design.T * flight_counts * family.variance(fitted)) @ design
        gradient = design.T @ (flight_counts * (observed - fitted)) - penalty @ beta
        step = _pseudo_inverse(information + penalty) @ gradient
        if gradient @ step <= 1e-11 * flight_counts.sum():
            break
        while loss(beta + step) > current_loss:
            step /= 2
        beta += step
    return beta, information


@dataclass(frozen=True)
class AdditiveFit:
    """A fitted model. `influence` holds each coefficient's effective degrees of freedom."""

    family: Family
    cells: pd.DataFrame
    design: np.ndarray
    terms: list[Term]
    coefficients: np.ndarray
    covariance: np.ndarray
    influence: np.ndarray

    @property
    def fitted(self) -> np.ndarray:
        """The fitted delay probability or delay in minutes for each cell."""
        return self.family.mean(self.design @ self.coefficients)

    def effects(self, term: Term) -> tuple[np.ndarray, np.ndarray]:
        """Return a term's partial effect and standard error at each of its levels."""
        covariance = self.covariance[term.columns, term.columns]
        variance = ((term.basis @ covariance) * term.basis).sum(axis=1)
        return term.basis @ self.coefficients[term.columns], np.sqrt(
            np.maximum(variance, 0)
        )

    def wald_test(self, term: Term) -> tuple[float, int, float, float]:
        """Return a term's effective and test degrees of freedom, chi-square statistic and p-value.

        As in Wood (2013), components that the penalty shrinks to nearly zero are not tested.
        """
        edf = float(self.influence[term.columns].sum())
        block = self.design[:, term.columns] * np.sqrt(
            self.cells[["flights"]].to_numpy()
        )
        r = np.linalg.qr(block, mode="r")
        eigvals, eigvecs = np.linalg.eigh(
            r @ self.covariance[term.columns, term.columns] @ r.T
        )
        tested_idx = np.flatnonzero(eigvals > 0)[::-1][: math.ceil(edf - 0.05)]
        projections = eigvecs[:, tested_idx].T @ r @ self.coefficients[term.columns]
        statistic = float((projections**2 / eigvals[tested_idx]).sum())
        return (
            edf,
            len(tested_idx),
            statistic,
            chi_square_tail(statistic, len(tested_idx)),
        )

    def summary(self) -> dict:
        """Return coefficients, odds ratios if applicable, and the share of deviance explained."""
        cells, family = self.cells, self.family
        mean = np.average(cells[family.response], weights=cells["flights"])
        is_single_class = family is ODDS_FAMILY and mean in (0, 1)
        null_deviance = (
            0 if is_single_class else family.deviance(cells, np.full(len(cells), mean))
        )
        r2 = (
            1 - family.deviance(cells, self.fitted) / null_deviance
            if null_deviance
            else None
        )
        term_coefs = {
            term.name: self.coefficients[term.columns].tolist() for term in self.terms
        }
        stats = {"coefficients": {"constant": [self.coefficients[0]], **term_coefs}}
        if family is MINUTES_FAMILY:
            return {**stats, "variance_explained": r2}
        odds_ratios = {name: np.exp(term_coefs[name][0]) for name in LINEAR_TERMS}
        return {**stats, "odds_ratios": odds_ratios, "deviance_explained": r2}


def fit_additive(cells: pd.DataFrame, family: Family) -> AdditiveFit:
    """Fit a model to non-empty `cells`, alternating coefficient and penalty weight updates."""
    design, terms, penalties = _build_design_matrix(cells)
    n_flights = float(cells["flights"].sum())
    weights = np.full(len(penalties), 0.01 * n_flights)
    zero_penalty = np.zeros((design.shape[1],) * 2)
    for _ in range(_MAX_STEPS):
        penalty = sum(
            (w * p for w, p in zip(weights, penalties, strict=True)), zero_penalty
        )
        beta, information = _fit_penalised(cells, family, design, penalty)
        inverse = _pseudo_inverse(information + penalty)
        influence = np.diag(inverse @ information)
        dispersion = 1.0
        if family is MINUTES_FAMILY:
            dispersion = _squared_error(cells, design @ beta) / max(
                n_flights - influence.sum(), 1
            )
        new_weights = [
            dispersion
            * (np.linalg.matrix_rank(p, tol=1e-9) - weight * (inverse @ p).trace())
            / max(beta @ p @ beta, 1e-30)
            for weight, p in zip(weights, penalties, strict=True)
        ]
        new_weights = np.clip(
            new_weights, *(bound * n_flights for bound in _PENALTY_RANGE)
        )
        if np.allclose(new_weights, weights, rtol=0.01):
            break
        weights = new_weights
    return AdditiveFit(
        family, cells, design, terms, beta, dispersion * inverse, influence
    )


def fit_delay_models(
    trimmed_flights: DataFrame,
    families: Sequence[Family] = (ODDS_FAMILY, MINUTES_FAMILY),
) -> list[AdditiveFit]:
    """Fit one model per family in a single pass over the flights. Empty input returns no fits."""
    cells = aggregate_delay_cells(trimmed_flights)
    return [fit_additive(cells, family) for family in families if len(cells)]


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper tail probability for integer degrees of freedom `dof`."""
    if dof == 0 or statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = np.arange(dof % 2 / 2, dof / 2 - 0.25)
    series = sum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers
    )
    return min(1.0, series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0))


def build_fitted_table(spark: SparkSession, fits: Sequence[AdditiveFit]) -> DataFrame:
    """Return the observed and fitted response for each cell."""
    rows = []
    for fit in fits:
        cells = fit.cells.astype(dict.fromkeys(LINEAR_TERMS, bool))
        cells = cells.assign(observed=cells[fit.family.response], fitted=fit.fitted)
        rows.extend(cells[_FITTED_SCHEMA.names].itertuples(index=False))
    return create_local_df(spark, rows, _FITTED_SCHEMA)


def build_effects_table(spark: SparkSession, fits: Sequence[AdditiveFit]) -> DataFrame:
    """Return the effect, standard error and odds ratio for each term and level."""
    rows = [
        (fit.family.name, term.name, int(x), effect, se)
        for fit in fits
        for term in fit.terms
        for x, effect, se in zip(term.levels, *fit.effects(term), strict=True)
    ]
    odds_ratio = F.when(F.col("model") == ODDS_FAMILY.name, F.exp("effect"))
    return create_local_df(spark, rows, _EFFECTS_SCHEMA).withColumn(
        "odds_ratio", odds_ratio
    )


def build_significance_table(
    spark: SparkSession, fits: Sequence[AdditiveFit]
) -> DataFrame:
    """Return each term's Wald test against the null hypothesis of no effect."""
    rows = [
        (fit.family.name, t.name, *fit.wald_test(t)) for fit in fits for t in fit.terms
    ]
    return create_local_df(spark, rows, _SIGNIFICANCE_SCHEMA)
