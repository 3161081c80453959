"""Compare kernel density estimates and bandwidths with brute-force reference results."""

import numpy as np
import pytest

from skylag import schemas
from skylag.operators import density
from skylag.plans import exploration
from skylag.plans.exploration_sql import FLIGHTS
from tests.support import make_df, sql, collect_sorted_tuples

COUNTS_SCHEMA = schemas.build_schema(
    group=schemas.STRING, value=schemas.DOUBLE, n=schemas.LONG
)

RNG = np.random.default_rng(3)
SAMPLES = {
    "continuous": RNG.normal(0, 0.02, 120),
    "far outliers": np.append(np.rint(RNG.gamma(2, 9, 400)), [-4_320, 5e6]),
    "heavy ties": np.rint(RNG.normal(0, 2, 200_000)),
    "multiples of five": 5 * np.rint(RNG.normal(0, 4, 3_000)),
    "two humps": np.rint(np.append(RNG.normal(-500, 3, 150), RNG.normal(520, 9, 150))),
    "two values": np.array([0.0, 7.0]),
}
ZERO_SPREAD_SAMPLES = {
    "single": np.ones(1),
    "mostly equal": np.array([0.0] * 20 + [9.0]),
}


def normal(z):
    return np.exp(-z * z / 2) / np.sqrt(2 * np.pi)


def brute_force_bandwidth(sample):
    values, counts = np.unique(sample, return_counts=True)
    pairwise_diffs = values[:, None] - values
    pair_counts = np.outer(counts, counts)
    n = len(sample)
    scale = min(
        sample.std(ddof=1), np.subtract(*np.quantile(sample, [0.75, 0.25])) / 1.349
    )
    hermite_coeffs = {4: [1, -6, 3], 6: [1, -15, 45, -15]}

    def psi(order, pilot_bandwidth):
        z = pairwise_diffs / pilot_bandwidth
        total = (
            pair_counts * np.polyval(hermite_coeffs[order], z * z) * normal(z)
        ).sum()
        return total / (n * (n - 1) * pilot_bandwidth ** (order + 1))

    ratio = -psi(4, 1.24 * scale * n ** (-1 / 7)) / psi(6, 1.23 * scale * n ** (-1 / 9))
    h = 20 * scale
    while (
        h
        > (2 * np.sqrt(np.pi) * n * psi(4, 1.357 * ratio ** (1 / 7) * h ** (5 / 7)))
        ** -0.2
    ):
        h *= 0.998
    return h


@pytest.fixture(scope="module")
def counts(spark):
    rows = [
        {"group": group, "value": value, "n": n}
        for group, sample in (SAMPLES | ZERO_SPREAD_SAMPLES).items()
        for value, n in zip(*np.unique(sample, return_counts=True), strict=True)
    ]
    return make_df(spark, COUNTS_SCHEMA, rows)


def test_bandwidth_is_largest_sheather_jones_solution(counts):
    assert collect_sorted_tuples(
        density.estimate_bandwidths(counts, ["group"]), "group", "flights", "bandwidth"
    ) == [
        (group, len(sample), pytest.approx(brute_force_bandwidth(sample), rel=0.004))
        for group, sample in SAMPLES.items()
    ]


def test_density_matches_mean_of_gaussian_kernels(counts):
    curves_pdf = (
        density.estimate_densities(counts, ["group"]).toPandas().sort_values("point")
    )
    assert set(curves_pdf["group"]) == set(SAMPLES)
    for group, curve in curves_pdf.groupby("group"):
        values, weights = np.unique(SAMPLES[group], return_counts=True)
        (h,) = set(curve["bandwidth"])
        x = np.linspace(values[0] - 3 * h, values[-1] + 3 * h, 512)
        expected = normal((x[:, None] - values) / h) @ weights / (h * weights.sum())
        assert h >= 0.5
        assert list(curve["point"]) == list(range(512))
        np.testing.assert_allclose(curve["x"], x, atol=1e-7)
        np.testing.assert_allclose(
            curve["density"], expected, atol=1e-7 * expected.max()
        )


def test_density_queries_estimate_bandwidth_per_direction(spark, untidy_dir):
    flights_pdf = sql(untidy_dir, f"WITH {FLIGHTS} SELECT * FROM flights").to_pandas()
    expected = []
    for arrival, delays in flights_pdf.dropna(subset="delayed_minutes").groupby(
        "arrival"
    ):
        raw = delays["delayed_minutes"].to_numpy()
        low, high = np.quantile(raw, [0.05, 0.95])
        for stage, sample in (
            ("raw", raw),
            ("trimmed", raw[(raw > low) & (raw < high)]),
        ):
            expected.append((arrival, stage, brute_force_bandwidth(sample)))

    def build_expected_rows(min_bandwidth):
        return [
            (*key, pytest.approx(max(h, min_bandwidth), rel=0.004))
            for *key, h in expected
        ]

    columns = ("arrival", "stage", "bandwidth")
    assert collect_sorted_tuples(
        exploration.density_bandwidth(spark, untidy_dir), *columns
    ) == build_expected_rows(0)
    curves_df = exploration.delay_density(spark, untidy_dir)
    assert collect_sorted_tuples(
        curves_df.select(*columns).distinct()
    ) == build_expected_rows(0.5)
