"""Tests for running totals, quantiles, trimming and column profiles."""

import numpy as np
import pytest

from skylag import schemas
from skylag.operators import profiling, quantiles
from skylag.operators.running import running_totals
from tests.support import make_df, collect_sorted_tuples

POINTS_SCHEMA = schemas.build_schema(
    group=schemas.STRING, x=schemas.DOUBLE, n=schemas.LONG
)


def make_points_df(spark, groups):
    rows = [
        {"group": group, "x": x, "n": 2}
        for group, values in groups.items()
        for x in values
    ]
    return make_df(spark, POINTS_SCHEMA, rows)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_range_partitions(
    spark, as_if_large, descending
):
    group_sizes = {"hot": 900, "small": 3, None: 50}
    points_df = make_points_df(
        spark, {group: range(size) for group, size in group_sizes.items()}
    )
    totals_df = running_totals(points_df, ["group"], "x", ["n"], descending)
    assert collect_sorted_tuples(totals_df, "group", "x", "n_so_far", "n_total") == [
        (group, x, 2 * (size - x if descending else x + 1), 2 * size)
        for group, size in group_sizes.items()
        for x in range(size)
    ]


def test_exact_quantiles_match_numpy(spark, as_if_large):
    rng = np.random.default_rng(1)
    groups = {
        "fractions": rng.normal(size=501),
        "one": [3.0],
        "ties": rng.integers(-3, 4, 700).astype(float),
        None: [1.0, 2.0],
    }
    probabilities = {"least": 0, "low": 0.01, "third": 1 / 3, "high": 0.95, "most": 1}
    points_df = make_points_df(spark, {**groups, "unknown": [None]})
    actual = collect_sorted_tuples(
        quantiles.exact_quantiles(points_df, "x", probabilities, ["group"])
    )
    assert [row[:2] for row in actual] == [
        (name, len(values)) for name, values in groups.items()
    ]
    for row, values in zip(actual, groups.values(), strict=True):
        assert row[2:] == pytest.approx(
            np.quantile(values, list(probabilities.values()))
        )


def test_quantile_at_integer_rank_returns_exact_value(spark):
    # In floating point, 100 * 0.07 is slightly above 7 and 100 * 0.57 is slightly below 57.
    assert quantiles.quantile_bounds(
        make_points_df(spark, {"a": range(101)}), "x", (0.07, 0.57)
    ) == (7, 57)


def test_trim_tails_uses_exclusive_bounds_per_group(spark):
    points_df = make_points_df(
        spark, {"a": [*range(101), None], "constant": [4] * 9, None: [1, 2, 3]}
    )
    trimmed_rows = collect_sorted_tuples(
        quantiles.trim_tails(points_df, "x", (0.05, 0.95), ["group"]), "group", "x"
    )
    assert trimmed_rows == [*(("a", x) for x in range(6, 95)), (None, 2)]


def test_describe_is_numerically_stable_and_includes_all_null_columns(spark):
    points_df = make_df(spark, POINTS_SCHEMA, [{"x": 1e9 + x} for x in (1, 2, 3)])
    assert collect_sorted_tuples(
        profiling.describe(points_df, ["n", "x"]), "column_name", "n", "mean", "std"
    ) == [
        ("n", 0, None, None),
        ("x", 3, 1e9 + 2, 1.0),
    ]


@pytest.mark.parametrize(
    ("values", "bins", "counts", "edges"),
    [
        ([0.1, 0.2, 0.3, 0.4, 0.7], 6, [1, 1, 1, 1, 0, 1], (0.1, 0.7)),
        ([5, 5], 4, [0, 0, 2, 0], (4.5, 5.5)),
        ([-1e30, 1, 1e30], 4, [1, 0, 1, 1], (-1e30, 1e30)),
    ],
)
def test_histogram_bins(spark, values, bins, counts, edges):
    histogram_df = profiling.histograms(
        make_points_df(spark, {"a": [*values, None]}), {"x": bins}
    )
    actual = collect_sorted_tuples(histogram_df, "bin", "lo", "hi", "n")
    assert [row[3] for row in actual] == counts
    assert (actual[0][1], actual[-1][2]) == edges
