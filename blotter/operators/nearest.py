"""Find the nearest site to each point by great-circle distance, without a cross join."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    lit,
    min_by,
    rint,
    sqrt,
    struct,
    zeroifnull,
)

from blotter.functions.geo import AXES, EARTH_RADIUS_KM, unit_vector
from blotter.operators.columns import union_all
from blotter.operators.joins import join_lookup
from blotter.operators.ordered import add_row_numbers
from blotter.operators.proximity import join_nearby
from blotter.settings import INLINE_SITES
from blotter.sources.storage import materialize, release_materialized

_POSITION_COLS = ["lat", "lon"]

# Slightly above the floating-point error of a distance on the unit sphere.
_TOLERANCE = 1e-15


class SiteIndex:
    """Nearest-neighbour index over sites with `station_lat` and `station_lon`.

    Sites get a `site_no` from 1 in `preference` order, and ties go to the lowest number. A small
    set of sites is inlined in the query to avoid shuffling the points. A large set is searched on
    a grid whose radius expands until every point is matched.
    """

    def __init__(self, sites: DataFrame, preference: Sequence[Column | str]):
        spark = sites.sparkSession
        limit = INLINE_SITES.of(spark)
        head = sites.orderBy(*preference).limit(limit + 1).toArrow()
        if head.num_rows <= limit:
            site_numbers = pa.array(range(1, head.num_rows + 1), pa.int32())
            self._few = head
            self.table = spark.createDataFrame(
                head.append_column("site_no", site_numbers)
            )
        else:
            numbered = add_row_numbers(sites, preference, "site_no")
            self._few = None
            self.table = materialize(
                numbered.withColumn("site_no", col("site_no").cast("int"))
            )

    def with_nearest(self, points: DataFrame) -> DataFrame:
        """Add the nearest `site_no` to rows with `lat` and `lon`; null if there are no sites."""
        if self._few is None:
            return join_lookup(points, self._search(points), _POSITION_COLS, "left")
        if self._few.num_rows == 0:
            return points.withColumn("site_no", lit(None).cast("int"))
        return self._compare_with_all(points)

    def join_nearest(self, points: DataFrame) -> DataFrame:
        """Join each point to its nearest site, adding all site columns."""
        return join_lookup(self.with_nearest(points), self.table, ["site_no"])

    def _compare_with_all(self, points: DataFrame) -> DataFrame:
        lat, lon = (
            np.radians(self._few[f"station_{name}"].to_numpy())
            for name in _POSITION_COLS
        )
        sites = np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )
        # A site's score is its squared chord distance minus a term common to all sites. Using the
        # first site as the origin preserves the precision needed to distinguish nearby sites.
        origin = sites[0].tolist()
        offsets = sites - sites[0]
        sq_norms = np.square(offsets).sum(axis=1)
        # A penalty just above the floating-point error resolves exact ties to the lower `site_no`.
        penalties = np.arange(len(sites)) * _TOLERANCE * np.sqrt(sq_norms.max())
        scores_sql = ", ".join(
            f"{base!r}D - x * {x!r}D - y * {y!r}D - z * {z!r}D"
            for base, x, y, z in np.column_stack(
                [sq_norms + penalties, 2 * offsets]
            ).tolist()
        )
        # Non-nullable columns keep the generated code short and stop a later join duplicating it.
        vector = unit_vector(col("lat"), col("lon"))
        nearest_site_no = array_position("_scores", array_min("_scores")).cast("int")
        return (
            points.withColumns(
                {a: zeroifnull(vector[a] - pos) for a, pos in zip(AXES, origin)}
            )
            .withColumn("_scores", expr(f"array({scores_sql})"))
            .withColumn("site_no", zeroifnull(nearest_site_no))
            .drop("_scores", *AXES)
        )

    def _search(self, points: DataFrame) -> DataFrame:
        sites = self.table.select("station_lat", "station_lon", "site_no")
        sites = sites.toDF(*_POSITION_COLS, "site_no")
        pending = materialize(points.select(_POSITION_COLS).distinct())
        quantized_distance = rint(sqrt("squared_chord") / (100 * _TOLERANCE))
        nearest = min_by("site_no", struct(quantized_distance, "site_no")).alias(
            "site_no"
        )
        matches = []
        radius_km = 2.0
        while True:
            candidates = join_nearby(pending, sites, [], radius_km)
            matches.append(materialize(candidates.groupBy(_POSITION_COLS).agg(nearest)))
            previous = pending
            pending = materialize(pending.join(matches[-1], _POSITION_COLS, "anti"))
            release_materialized(previous)
            if pending.isEmpty() or radius_km > math.pi * EARTH_RADIUS_KM:
                return union_all(*matches)
            radius_km *= 4
