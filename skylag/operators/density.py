"""Gaussian kernel density estimation with the Sheather-Jones (1991) bandwidth.

The bandwidth rule sums over all pairs of values, but needs only the pair count at each distance.
Value counts are binned on a fine grid and split into tiles. Cross-correlating each tile with itself
and the next gives those counts without a self-join, and distant outliers cost one tile each.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from numpy.polynomial.hermite_e import HermiteE
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag import schemas
from skylag.operators.joins import broadcast_groups, join_groups
from skylag.operators.profiling import describe_counts
from skylag.runtime import materialize, ship_package

GRID_POINTS = 512
GRID_MARGIN_BANDWIDTHS = 3

# Delays are whole minutes; a narrower kernel would only show discretization artifacts.
MIN_BANDWIDTH = 0.5

# Beyond this many bandwidths, a value's contribution to the density is below 1e-22.
_KERNEL_CUTOFF = 10

# A tile spans at least 32 scale units, which is eight times the largest pilot bandwidth tried.
_TILE_CELLS = 2**16
_TILE_SCALES = 32
_WIDEST_PILOT = 4


def _count_pairs_by_distance(tile: pd.DataFrame) -> pd.DataFrame:
    """Count the ordered pairs at each distance whose lower value is in this tile."""
    offsets, counts = tile["offset"].to_numpy(), tile["n"].to_numpy(float)
    in_tile = offsets < _TILE_CELLS
    offsets = offsets - offsets.min()
    stride = max(1, np.gcd.reduce(offsets))
    fft_size = 1 << int(2 * offsets.max() // stride + 1).bit_length()
    tile_fft, combined_fft = (
        np.fft.rfft(np.bincount(offsets // stride, weights), fft_size)
        for weights in (counts * in_tile, counts)
    )
    pair_counts = np.rint(
        np.fft.irfft(tile_fft.conj() * combined_fft, fft_size)[: fft_size // 2]
    )
    lags = np.arange(len(pair_counts)) * stride
    mask = (pair_counts > 0) & (lags <= _TILE_CELLS)
    return pd.DataFrame({"lag": lags, "pairs": np.where(lags, 2, 1) * pair_counts})[
        mask
    ]


def _solve_bandwidth(pairs_pdf: pd.DataFrame) -> pd.DataFrame:
    """Find the largest root of the Sheather-Jones equation by searching from an upper bound."""
    n, scale, cell_width = (
        float(pairs_pdf[name].iloc[0]) for name in ("flights", "scale", "cell")
    )
    distances = pairs_pdf["lag"].to_numpy() * cell_width
    pair_counts = pairs_pdf["pairs"].to_numpy()

    def estimate_roughness(order: int, pilot_bandwidth: float) -> float:
        z = distances / pilot_bandwidth
        derivative = (
            HermiteE.basis(order)(z) * np.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        )
        return (pair_counts * derivative).sum() / (
            n * (n - 1) * pilot_bandwidth ** (order + 1)
        )

    # Constants from the solve-the-equation rule for a Gaussian kernel.
    psi_4 = estimate_roughness(4, 1.24 * scale * n ** (-1 / 7))
    psi_6 = estimate_roughness(6, 1.23 * scale * n ** (-1 / 9))
    pilot_factor = 1.357 * (-psi_4 / psi_6) ** (1 / 7)

    def is_too_wide(h: float) -> bool:
        return (
            h
            > (
                2
                * math.sqrt(math.pi)
                * n
                * estimate_roughness(4, pilot_factor * h ** (5 / 7))
            )
            ** -0.2
        )

    bandwidth = (_WIDEST_PILOT * scale / pilot_factor) ** (7 / 5)
    for step in (5e-3, 2e-4, 1e-5, 5e-7):
        while is_too_wide(bandwidth * (1 - step)):
            bandwidth *= 1 - step
    return pd.DataFrame({"bandwidth": [bandwidth]})


def _apply_per_group(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    **output_types
) -> DataFrame:
    """Apply `func` to each group and add the group keys to its result. Group size must be bounded."""

    def apply_with_keys(key_values: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        return func(group_pdf).assign(**dict(zip(keys, key_values, strict=True)))

    ship_package(df.sparkSession)
    schema = schemas.build_schema(
        schemas.select_fields(df.schema, *keys), **output_types
    )
    return df.groupBy(*keys).applyInPandas(apply_with_keys, schema)


def estimate_bandwidths(
    counts_df: DataFrame, by: Sequence[str], max_groups: int | None = None
) -> DataFrame:
    """Compute `flights`, `min_value`, `max_value` and `bandwidth` per group of value counts.

    Groups with zero spread have no bandwidth and are dropped. Pass `max_groups` if it is known.
    """
    scale = F.least("std", (F.col("q75") - F.col("q25")) / 1.349)
    # Use a power of two so that whole minutes fall exactly on the grid.
    cell_width = F.pow(2.0, F.ceil(F.log2(scale * _TILE_SCALES / _TILE_CELLS)))
    stats_df = (
        describe_counts(counts_df, by)
        .where((F.col("n") > 1) & (scale > 0))
        .withColumns({"flights": F.col("n"), "scale": scale, "cell": cell_width})
        .select(*by, "flights", "min_value", "max_value", "scale", "cell")
    )
    cell_index = F.rint(F.col("value") / F.col("cell"))
    tile_index = F.floor(cell_index / _TILE_CELLS)
    tiles_df = (
        join_groups(counts_df, broadcast_groups(stats_df, max_groups), by)
        .withColumn("tile", F.explode(F.array(tile_index, tile_index - 1)))
        .withColumn(
            "offset", (cell_index - F.col("tile") * float(_TILE_CELLS)).cast("long")
        )
        .groupBy(*stats_df.columns, "tile", "offset")
        .agg(F.sum("n").alias("n"))
    )
    pair_counts_df = (
        _apply_per_group(
            tiles_df,
            [*stats_df.columns, "tile"],
            _count_pairs_by_distance,
            lag=schemas.LONG,
            pairs=schemas.DOUBLE,
        )
        .groupBy(*stats_df.columns, "lag")
        .agg(F.sum("pairs").alias("pairs"))
    )
    return _apply_per_group(
        pair_counts_df, stats_df.columns, _solve_bandwidth, bandwidth=schemas.DOUBLE
    )


def estimate_densities(
    counts_df: DataFrame,
    by: Sequence[str],
    num_points: int = GRID_POINTS,
    min_bandwidth: float = MIN_BANDWIDTH,
    max_groups: int | None = None,
) -> DataFrame:
    """Estimate each group's density on an evenly spaced grid extending slightly past its range."""
    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = F.col("step")
    margin = GRID_MARGIN_BANDWIDTHS * bandwidth
    grids_df = materialize(
        estimate_bandwidths(counts_df, by, max_groups)
        .withColumn("bandwidth", F.greatest(bandwidth, F.lit(min_bandwidth)))
        .withColumn("start", F.col("min_value") - margin)
        .withColumn("step", (F.col("max_value") + margin - start) / (num_points - 1))
        .drop("min_value", "max_value")
    )

    def nearest_grid_index(offset: Column) -> Column:
        index = F.rint((F.col("value") + offset - start) / step)
        return F.least(F.greatest(index, F.lit(0)), F.lit(num_points - 1)).cast("int")

    cutoff = _KERNEL_CUTOFF * bandwidth
    x = start + F.col("point") * step
    weight = F.col("n") * F.exp(-(((x - F.col("value")) / bandwidth) ** 2) / 2)
    weights_df = (
        join_groups(counts_df, broadcast_groups(grids_df, max_groups), by)
        .withColumn(
            "point",
            F.explode(
                F.sequence(nearest_grid_index(-cutoff), nearest_grid_index(cutoff))
            ),
        )
        .select(*grids_df.columns, "point", weight.alias("weight"))
    )
    all_points_df = grids_df.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))).alias("point")
    )
    density = F.sum("weight") / (F.col("flights") * bandwidth * math.sqrt(2 * math.pi))
    return (
        weights_df.unionByName(all_points_df.withColumn("weight", F.lit(0.0)))
        .groupBy(*grids_df.columns, "point")
        .agg(density.alias("density"))
        .select(*by, "point", "bandwidth", x.alias("x"), "density")
    )
