"""Compute the geometric median of each group of points, with a guaranteed error bound.

Each iteration aggregates a group's points into grid cells that are fine near a candidate centre and
coarse far from it, so the summary has bounded size however large the group is. The distance from
any location to a cell's centroid never exceeds the mean distance to its points, so the summary's
optimum is a lower bound on the true optimum. A candidate is accepted once it is within tolerance of
that bound, usually in the second iteration; otherwise the summary yields the next candidate.
"""

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, first, floor, greatest, lit, log2, var_pop
from pyspark.sql.types import StructType

from blotter.functions.geo import AXES, EARTH_RADIUS_KM, haversine_km, unit_vector
from blotter.operators.columns import union_all
from blotter.operators.joins import join_lookup
from blotter.sources.storage import materialize

# Initial ratio of a cell's distance from the centre to its width. Doubles every other iteration.
_FIRST_RESOLUTION = 8

# Cells stop shrinking within this distance of the candidate centre.
_MIN_CELL_KM = 0.001
_EPSILON_KM = 1e-5

_CANDIDATE_COLS = ("centre_lat", "centre_lon", "start_km")


def compute_geometric_medians(
    points: DataFrame,
    initial_centres: DataFrame,
    key: str,
    relative_error: float = 0.0009,
    absolute_error_km: float = 0.0009,
) -> DataFrame:
    """Find a `centre_lat` and `centre_lon` per key that minimize `mean_km` within the tolerances.

    `points` must have `lat` and `lon` and lie within about 100 km of their key's row in
    `initial_centres`. The result also includes the number of `points` and `start_km`, their mean
    distance from the initial centre.
    """
    converged = (
        col("mean_km") <= col("bound_km") * (1 + relative_error) + absolute_error_km
    )
    # Tolerances may be too tight to verify, so also stop once an exact summary yields no step.
    step_km = haversine_km(
        *map(col, ("centre_lat", "centre_lon", "next_lat", "next_lon"))
    )
    converged |= (col("blur_km") < _EPSILON_KM) & (step_km < _EPSILON_KM)
    centres = initial_centres.withColumn("start_km", lit(None).cast("double"))
    accepted = []
    for iteration in count():
        cells = _aggregate_by_cell(
            points, centres, key, _FIRST_RESOLUTION << iteration // 2
        )
        results = materialize(_solve_medians_from_cells(cells, key))
        accepted.append(
            results.where(converged).select(key, *_CANDIDATE_COLS, "points", "mean_km")
        )
        centres = results.where(~converged).select(
            key, "next_lat", "next_lon", "start_km"
        )
        centres = centres.toDF(key, *_CANDIDATE_COLS)
        if centres.isEmpty():
            return union_all(*accepted)


def _aggregate_by_cell(
    points: DataFrame, centres: DataFrame, key: str, resolution: int
) -> DataFrame:
    point = (col("lat"), col("lon"))
    centre = (col("centre_lat"), col("centre_lon"))
    coords_km = {
        axis: coord * EARTH_RADIUS_KM for axis, coord in unit_vector(*point).items()
    }
    ring_radius_km = F.pow(2.0, floor(log2(greatest("km", lit(_MIN_CELL_KM)))))
    return (
        join_lookup(points.select(key, "lat", "lon"), centres, [key])
        .withColumns({**coords_km, "km": haversine_km(*point, *centre)})
        .withColumn("side", ring_radius_km / resolution)
        .groupBy(key, "side", *(floor(col(axis) / col("side")) for axis in AXES))
        .agg(
            F.count("*").alias("points"),
            F.sum("km").alias("km"),
            sum(var_pop(axis) for axis in AXES).alias("variance"),
            *(avg(axis).alias(axis) for axis in AXES),
            *(first(name).alias(name) for name in _CANDIDATE_COLS),
        )
        .select(key, *_CANDIDATE_COLS, "points", "km", "variance", *AXES)
    )


def _solve_medians_from_cells(cells: DataFrame, key: str) -> DataFrame:
    schema = StructType(list(cells.select(key, *_CANDIDATE_COLS, "points").schema))
    for name in ("mean_km", "bound_km", "blur_km", "next_lat", "next_lon"):
        schema.add(name, "double")
    smoothing_km = _MIN_CELL_KM / 10
    # Interpolate between Weiszfeld's step (guaranteed descent) and Newton's (fast convergence).
    alphas = 1 - 0.25 ** np.arange(16)

    def fit_median(
        centroids: np.ndarray, weights: np.ndarray, variances: np.ndarray | float
    ):
        """Return the variance-smoothed geometric median and a lower bound on its mean distance."""

        def distances(centre: np.ndarray) -> np.ndarray:
            return np.sqrt(
                np.square(centroids - centre).sum(axis=1) + variances + smoothing_km**2
            )

        median = weights @ centroids
        for _ in range(100):
            km = distances(median)
            directions = (centroids - median) / km[:, None]
            neg_grad = weights @ directions
            grad_norm = np.linalg.norm(neg_grad)
            if grad_norm < 1e-5:
                break
            diagonal = np.eye(3) * (weights / km).sum()
            correction = (directions.T * (weights / km)) @ directions
            steps = (
                np.linalg.solve(diagonal - alpha * correction, neg_grad)
                for alpha in alphas
            )
            median = min(
                (median + step for step in steps), key=lambda p: weights @ distances(p)
            )
        # The bound holds by convexity: the optimum is at most the sum of both mean distances away.
        return median, weights @ km * (1 - grad_norm) / (1 + grad_norm) - smoothing_km

    def solve_group(summary: pd.DataFrame) -> pd.DataFrame:
        total = summary["points"].sum()
        centroids = summary[list(AXES)].to_numpy()
        weights = summary["points"].to_numpy() / total
        _, bound_km = fit_median(centroids, weights, 0.0)
        # Without its variance, a distant cluster would act as one point and bias the next centre.
        (x, y, z), _ = fit_median(centroids, weights, summary["variance"].to_numpy())
        mean_km = summary["km"].sum() / total
        candidate = summary.head(1).fillna({"start_km": mean_km})
        return candidate.assign(
            points=total,
            mean_km=mean_km,
            bound_km=bound_km,
            blur_km=np.sqrt(summary["variance"].max()),
            next_lat=np.degrees(np.arctan2(z, np.hypot(x, y))),
            next_lon=np.degrees(np.arctan2(y, x)),
        )[schema.names]

    return cells.groupBy(key).applyInPandas(solve_group, schema)
