"""Entropy balancing (Hainmueller, 2012): find sampling rates closest to 1 that meet token targets.

Among all capped rates that meet every group's target, exponential tilting minimises the relative
entropy over tokens: a document's rate is the exponential of the sum of its groups' Lagrange
multipliers. The multipliers minimise a convex dual. Each Newton iteration computes the dual's
value, gradient and Hessian in one Spark aggregation, then solves a sparse linear system with one
row per group.
"""

import json
import math
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    expr,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    struct,
)

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 60
_MAX_STEP_SIZE = 2.0
_MAX_HESSIAN_ENTRIES = 2_000_000

# Multiplier for groups with a zero target. Their sampling rate underflows to 0.
_EXCLUDED = -1e4


def tilted_rate(
    multipliers: np.ndarray, group_cols: list[str], max_rate: float
) -> Column:
    """Return each row's capped sampling rate. `group_cols` contain indices into `multipliers`."""
    return least(exp(_tilt(multipliers, group_cols)), lit(float(max_rate)))


def solve_multipliers(
    df: DataFrame, group_cols: list[str], targets: np.ndarray, max_rate: float
) -> np.ndarray:
    """Solve for one Lagrange multiplier per target.

    `df` must have a `tokens` column and an index into `targets` in each of `group_cols`.
    Raises ValueError if no rates up to `max_rate` meet all targets simultaneously.
    """

    def evaluate_dual(multipliers: np.ndarray) -> _Dual:
        return _Dual.at(multipliers, df, group_cols, targets, max_rate)

    dual = evaluate_dual(np.where(targets > 0, 0.0, _EXCLUDED))
    step = dual.newton_step()
    for _ in range(_MAX_ITERATIONS):
        if np.all(np.abs(dual.gradient) <= _TOLERANCE * targets):
            return dual.multipliers
        trial = evaluate_dual(dual.multipliers + step)
        rounding_tolerance = 1e-12 * targets.sum()
        if (
            trial.value
            <= dual.value + 1e-4 * (dual.gradient @ step) + rounding_tolerance
        ):
            dual, step = trial, trial.newton_step()
        else:
            step = step / 2
    raise ValueError(f"The targets cannot all be met with rates of at most {max_rate}")


def _tilt(multipliers: np.ndarray, group_cols: list[str]) -> Column:
    multiplier_array = from_json(lit(json.dumps(multipliers.tolist())), "array<double>")
    return sum(get(multiplier_array, col(group_col)) for group_col in group_cols)


@dataclass(frozen=True)
class _Dual:
    """The dual objective and its derivatives at one point.

    The Hessian is stored in sparse COO format, with values `curvatures` at (`rows`, `columns`).
    """

    multipliers: np.ndarray
    value: float
    gradient: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    curvatures: np.ndarray
    damping: np.ndarray

    @classmethod
    def at(
        cls,
        multipliers: np.ndarray,
        df: DataFrame,
        group_cols: list[str],
        targets: np.ndarray,
        max_rate: float,
    ) -> "_Dual":
        sampled = col("tokens") * tilted_rate(multipliers, group_cols, max_rate)
        excess = greatest(_tilt(multipliers, group_cols) - math.log(max_rate), lit(0.0))
        indices = (
            struct(col(a).alias("row"), col(b).alias("column"))
            for a, b in product(group_cols, group_cols)
        )
        sums = (
            df.select(
                sampled.alias("taken"), excess.alias("excess"), inline(array(*indices))
            )
            .groupBy("row", "column")
            .agg(
                F.sum("taken"),
                expr("sum(if(excess > 0, 0, taken))"),
                expr("sum(taken * (1 + excess))"),
                F.min("excess"),
            )
            .limit(_MAX_HESSIAN_ENTRIES + 1)
            .toArrow()
            .sort_by([("row", "ascending"), ("column", "ascending")])
        )
        if len(sums) > _MAX_HESSIAN_ENTRIES:
            raise ValueError("Too many combinations of groups to balance at once")
        rows, columns, sampled, curvatures, potential, excess = (
            c.to_numpy() for c in sums.columns
        )

        def sum_by_group(values: np.ndarray) -> np.ndarray:
            return np.bincount(rows, values * (rows == columns), len(targets))

        achieved = sum_by_group(sampled)
        gradient = achieved - targets
        # A fully capped group has zero curvature. Choose its damping so that the update moves it
        # back to the cap boundary, plus a regular step from there.
        step_size = sum_by_group(excess) + np.abs(gradient) / np.maximum(
            achieved, 1e-300
        )
        cap_damping = np.where(
            gradient > 0, gradient / np.maximum(step_size, 1e-300), achieved + 1
        )
        damping = np.where(sum_by_group(curvatures) > 0, 1e-9 * achieved, cap_damping)
        value = sum_by_group(potential).sum() / len(group_cols) - multipliers @ targets
        return cls(multipliers, value, gradient, rows, columns, curvatures, damping)

    def newton_step(self) -> np.ndarray:
        """Solve the Newton system using conjugate gradients with a Jacobi preconditioner."""
        size = len(self.gradient)
        diagonal_entries = self.curvatures * (self.rows == self.columns)
        diagonal = np.bincount(self.rows, diagonal_entries, size) + self.damping
        step, residual = np.zeros(size), -self.gradient
        direction = residual / diagonal
        initial_error = error = residual @ direction
        for _ in range(size):
            if error <= 1e-16 * initial_error:
                break
            hess_product = np.bincount(
                self.rows, self.curvatures * direction[self.columns], size
            )
            hess_product += self.damping * direction
            step_size = error / (direction @ hess_product)
            step = step + step_size * direction
            residual = residual - step_size * hess_product
            previous_error = error
            error = residual @ (residual / diagonal)
            direction = residual / diagonal + error / previous_error * direction
        return step / max(1.0, np.abs(step).max(initial=0) / _MAX_STEP_SIZE)
