"""Spatial grid index on the unit sphere for rows with `lat` and `lon`.

The sphere is divided into latitude bands, and each band into as many cells as fit around it. This
keeps cell size consistent towards the poles, and each band wraps around at the antimeridian.

Cells are identified by a hash, which adds only one number to each shuffled row.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
    xxhash64,
)

# Added to the angular search radius so that rounding cannot exclude boundary points. About 6 mm.
_MARGIN = 1e-9


def _cells_per_band(band: Column, cell_size: float) -> Column:
    """Return the number of cells in a latitude band."""
    return greatest(floor(math.tau * cos((band + 0.5) * cell_size) / cell_size), lit(1))


def containing_cell(cell_size: float, *keys: Column | str) -> Column:
    """Return the cell id for a row's coordinates. Each combination of `keys` has its own grid."""
    band = floor(radians("lat") / cell_size)
    n_cells = _cells_per_band(band, cell_size)
    return xxhash64(*keys, band, pmod(floor(col("lon") / 360 * n_cells), n_cells))


def explode_nearby_cells(
    df: DataFrame, radius: float, cell_size: float, *keys: Column | str
) -> DataFrame:
    """Emit each row once per `cell` that could contain a point within chord distance `radius`."""
    lat = radians("lat")
    angle = 2 * math.asin(radius / 2) + _MARGIN
    bands = sequence(*(floor((lat + offset) / cell_size) for offset in (-angle, angle)))
    n_cells = _cells_per_band(col("_band"), cell_size)
    # Longitude half-width of the search area in degrees. If it covers a pole, use all longitudes.
    lon_delta = degrees(asin(least(math.sin(angle) / cos(lat), lit(1.0))))
    lon_delta = when(F.abs(lat) + angle < math.pi / 2, lon_delta).otherwise(180)
    first_sector, last_sector = (
        floor((col("lon") + sign * col("_sideways")) / 360 * col("_around"))
        for sign in (-1, 1)
    )
    sectors = sequence(
        first_sector, least(last_sector, first_sector + col("_around") - 1)
    )
    return (
        df.withColumn("_sideways", lon_delta)
        .withColumn("_band", explode(bands))
        .withColumn("_around", n_cells)
        .withColumn("_sector", explode(sectors))
        .withColumn("cell", xxhash64(*keys, "_band", pmod("_sector", "_around")))
        .drop("_sideways", "_band", "_around", "_sector")
    )
