"""Detect incident hotspots on a grid with a default cell size of 0.01 degrees."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    inline,
    lit,
    min_by,
    shiftleft,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from blotter.operators.components import connected_components
from blotter.operators.joins import join_lookup
from blotter.plans.places.distances import read_geolocated_incidents
from blotter.sources.storage import materialize

_CELL_KEY = ["cell_y", "cell_x"]
_NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def _count_incidents_by_cell(
    spark: SparkSession, data_dir: str, cells_per_degree: int
) -> DataFrame:
    def to_cell_index(column: str) -> Column:
        return floor(col(column) * cells_per_degree).cast("int")

    return materialize(
        read_geolocated_incidents(spark, data_dir)
        .groupBy(
            to_cell_index("lat").alias("cell_y"), to_cell_index("lon").alias("cell_x")
        )
        .agg(count("*").alias("incident_count"))
    )


def _shift_cells(cells: DataFrame, offsets: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset, shifting its cell by `dy` and `dx`."""
    offset_array = array(
        *(struct(lit(dy).alias("dy"), lit(dx).alias("dx")) for dy, dx in offsets)
    )
    return cells.select("*", inline(offset_array)).withColumns(
        {"cell_y": col("cell_y") + col("dy"), "cell_x": col("cell_x") + col("dx")}
    )


def grid_hotspots(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Score each non-empty cell by comparing its neighbourhood's counts with the citywide mean.

    `z_score` is the Getis-Ord Gi* statistic over the non-empty cells in its 3x3 neighbourhood.
    """
    cells = _count_incidents_by_cell(spark, data_dir, cells_per_degree)
    n_cells, mean, stddev = cells.agg(
        count("*"), avg("incident_count"), stddev_pop("incident_count")
    ).first()
    is_centre = (col("dy") == 0) & (col("dx") == 0)
    n_nearby = col("nearby_cells").cast("double")
    std_error = (
        sqrt(try_divide(n_nearby * (n_cells - n_nearby), lit(n_cells - 1))) * stddev
    )
    return (
        _shift_cells(cells, _NEIGHBOUR_OFFSETS)
        .groupBy(_CELL_KEY)
        .agg(
            F.max(when(is_centre, col("incident_count"))).alias("incident_count"),
            count("*").cast("int").alias("nearby_cells"),
            F.sum("incident_count").alias("nearby_count"),
        )
        .filter(col("incident_count").isNotNull())
        .withColumn(
            "z_score", try_divide(col("nearby_count") - n_nearby * mean, std_error)
        )
    )


def hotspot_regions(
    spark: SparkSession, data_dir: str, *, cells_per_degree: int = 100
) -> DataFrame:
    """Group adjacent cells with at least the mean incident count into connected regions.

    `region_y` and `region_x` identify a region by its lowest (`cell_y`, `cell_x`) cell.
    """
    cells = _count_incidents_by_cell(spark, data_dir, cells_per_degree)
    mean_rounded_up = expr(
        "(sum(incident_count) + count(*) - 1) div nullif(count(*), 0)"
    )
    # Node IDs sort by cell_y, then cell_x.
    node_id = shiftleft(col("cell_y").cast("bigint"), 32) + col("cell_x")
    dense_cells = cells.filter(
        col("incident_count") >= cells.select(mean_rounded_up).scalar()
    )
    dense_cells = dense_cells.withColumn("node", node_id)

    shifted = _shift_cells(
        dense_cells, [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]
    )
    edges = shifted.join(dense_cells, _CELL_KEY, "semi").select(
        "node", node_id.alias("neighbour")
    )
    labelled = dense_cells.join(connected_components(edges), "node", "left").withColumn(
        "region", coalesce("component", "node")
    )
    regions = labelled.groupBy("region").agg(
        min_by("cell_y", "node").alias("region_y"),
        min_by("cell_x", "node").alias("region_x"),
        count("*").alias("region_cells"),
        F.sum("incident_count").alias("region_incidents"),
    )
    return join_lookup(labelled, regions, ["region"]).drop(
        "region", "node", "component"
    )
