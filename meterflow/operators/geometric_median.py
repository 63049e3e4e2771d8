"""Approximate geometric median of each group's positions, with a guaranteed error bound.

An iterative solver would scan the positions dozens of times. Instead, one aggregation reduces each
group to the cell centroids of a polar grid around a robust initial estimate: a bounded-size summary
that is fine near the centre and coarse far away. Distance is convex, so the summary's minimum mean
distance is a lower bound on the true minimum. The summary's optimum is evaluated on all positions
and accepted if it is within tolerance of that bound; otherwise a finer grid is centred on it.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.operators.joins import join_lookup
from meterflow.session import materialize_to_parquet, materialize

# Sector width of the initial polar grid, in radians. Ring width is twice this, in log distance.
FIRST_SECTOR = 0.05

_ABSOLUTE_SLACK = 1e-9
_INNERMOST_RING = 1e-10
_SUMMARY_GAP = 1e-6


def compute_geometric_medians(
    positions: DataFrame, key: str, slack: float = 1e-3
) -> DataFrame:
    """Return ``n_positions``, ``centre_lat``, ``centre_lon`` and ``mean_distance`` for each key.

    Distances are Euclidean in the ``lat``/``lon`` plane. The mean distance exceeds the optimum by
    at most the relative tolerance ``slack``, plus an absolute tolerance of 1e-9 degrees.
    """
    if slack < 10 * _SUMMARY_GAP:
        raise ValueError(f"slack must be at least {10 * _SUMMARY_GAP:.0e}.")
    centres = materialize(
        positions.groupBy(key).agg(
            F.percentile_approx("lat", 0.5, 100).alias("centre_lat"),
            F.percentile_approx("lon", 0.5, 100).alias("centre_lon"),
        )
    )
    has_converged = (
        F.col("mean_distance") <= F.col("lower_bound") * (1 + slack) + _ABSOLUTE_SLACK
    )
    converged_dfs, sector = [], FIRST_SECTOR
    while True:
        candidates = materialize_to_parquet(
            _compute_mean_distances(
                positions, key, _refine_centres(positions, key, centres, sector)
            )
        )
        converged_dfs.append(candidates.where(has_converged))
        centres = candidates.where(~has_converged).select(
            key, "centre_lat", "centre_lon"
        )
        if centres.isEmpty():
            break
        sector /= 2
    return reduce(DataFrame.unionByName, converged_dfs).select(
        key, "n_positions", "centre_lat", "centre_lon", "mean_distance"
    )


def _with_centre_distances(
    positions: DataFrame, key: str, centres: DataFrame
) -> DataFrame:
    north = F.col("lat") - F.col("centre_lat")
    east = F.col("lon") - F.col("centre_lon")
    return join_lookup(positions, centres, [key]).withColumns(
        {"north": north, "east": east, "distance": F.sqrt(north * north + east * east)}
    )


def _refine_centres(
    positions: DataFrame, key: str, centres: DataFrame, sector: float
) -> DataFrame:
    """Move each centre to the optimum of its polar-grid summary and add ``lower_bound``."""
    ring = F.floor(F.log(F.greatest("distance", F.lit(_INNERMOST_RING))) / (2 * sector))
    cells = (
        _with_centre_distances(positions, key, centres)
        .withColumns(
            {"ring": ring, "sector": F.floor(F.atan2("north", "east") / sector)}
        )
        .groupBy(*centres.columns, "ring", "sector")
        .agg(
            F.count("*").alias("weight"),
            *(F.avg(name).alias(name) for name in ("north", "east")),
        )
    )

    def solve_group(summary: pd.DataFrame) -> pd.DataFrame:
        weights = summary["weight"].to_numpy() / summary["weight"].sum()
        offset, lower_bound = _minimise(summary[["north", "east"]].to_numpy(), weights)
        centre = summary.head(1)
        return centre[[key]].assign(
            centre_lat=centre["centre_lat"] + offset[0],
            centre_lon=centre["centre_lon"] + offset[1],
            lower_bound=lower_bound,
        )

    schema = StructType(list(centres.schema)).add("lower_bound", "double")
    return materialize(cells.groupBy(key).applyInPandas(solve_group, schema))


def _compute_mean_distances(
    positions: DataFrame, key: str, centres: DataFrame
) -> DataFrame:
    return (
        _with_centre_distances(positions, key, centres)
        .groupBy(*centres.columns)
        .agg(
            F.count("*").alias("n_positions"), F.avg("distance").alias("mean_distance")
        )
    )


def _minimise(points: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weighted geometric median and a lower bound on its cost, by the ellipsoid method.

    Unlike Weiszfeld's algorithm, convergence does not slow when the optimum is an input point.
    The optimum always lies in ``point + axes @ unit disc``; each step bisects that ellipse.
    """
    point = best_point = np.zeros(2)
    best_cost = weights @ np.linalg.norm(points, axis=1)
    lower_bound = 0.0
    axes = 2 * best_cost * np.eye(2)
    while best_cost - lower_bound > _SUMMARY_GAP * best_cost + _INNERMOST_RING:
        offsets = point - points
        distances = np.linalg.norm(offsets, axis=1)
        cost = weights @ distances
        if cost < best_cost:
            best_point, best_cost = point, cost
        gradient = axes.T @ (
            weights / np.where(distances > 0, distances, np.inf) @ offsets
        )
        gradient_norm = np.linalg.norm(gradient)
        lower_bound = max(lower_bound, cost - gradient_norm)
        if gradient_norm > 0:
            direction = gradient / gradient_norm
            step = axes @ direction
            point = point - step / 3
            axes = 2 / np.sqrt(3) * axes + (2 / 3 - 2 / np.sqrt(3)) * np.outer(
                step, direction
            )
    return best_point, lower_bound
