"""Bounding boxes of points on the unit sphere, used to bound distances between point sets.

A box is a struct of the minimum and maximum on each axis. Distances are squared chord lengths.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, struct

from blotter.functions.geo import AXES, unit_vector


def point_box(lat: Column, lon: Column) -> Column:
    """Return the bounding box of a single point."""
    coords = unit_vector(lat, lon)
    return struct(
        *(coords[a].alias(f"{bound}_{a}") for bound in ("low", "high") for a in AXES)
    )


def bounding_box(box: Column) -> Column:
    """Aggregate a group's boxes into their minimum bounding box."""
    aggs = {"low": F.min, "high": F.max}
    return struct(
        *(aggs[b](box[f"{b}_{a}"]).alias(f"{b}_{a}") for b in aggs for a in AXES)
    )


def _axis_gaps(left: Column, right: Column) -> list[tuple[Column, Column]]:
    """Return the signed gaps per axis: each box's lower bound minus the other's upper bound."""
    return [
        (
            left[f"low_{axis}"] - right[f"high_{axis}"],
            right[f"low_{axis}"] - left[f"high_{axis}"],
        )
        for axis in AXES
    ]


def min_distance(left: Column, right: Column) -> Column:
    """Return a lower bound on the distance from any point in one box to any in the other."""
    return sum(F.pow(greatest(*gaps, lit(0.0)), 2) for gaps in _axis_gaps(left, right))


def max_distance(left: Column, right: Column) -> Column:
    """Return an upper bound on the distance from any point in one box to any in the other."""
    return sum(F.pow(least(*gaps), 2) for gaps in _axis_gaps(left, right))


def grid_cell(box: Column, cell_size: float | None) -> Column:
    """Return the grid cell of a box's lower corner, or the corner itself without a `cell_size`."""
    corner = {axis: box[f"low_{axis}"] for axis in AXES}
    if cell_size:
        corner = {
            axis: floor(value / cell_size).cast("double")
            for axis, value in corner.items()
        }
    return struct(*(value.alias(axis) for axis, value in corner.items()))
