"""Station location optimisation using k-means and geometric medians."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lit, struct, try_divide

from blotter.functions.geo import station_distance_km
from blotter.operators.medians import compute_geometric_medians
from blotter.operators.nearest import SiteIndex
from blotter.plans.places.distances import (
    read_geolocated_incidents,
    filter_geolocated_stations,
    with_own_station,
)
from blotter.sources.storage import materialize
from blotter.sources.tables import read_table

_SITE_COLUMNS = ["station_lat", "station_lon"]


def _mean_per_incident(value: Column) -> Column:
    return try_divide(F.sum(value * col("incidents")), F.sum("incidents"))


def _recentre_sites(sites: SiteIndex, points: DataFrame) -> SiteIndex:
    # Add each site to its own cluster with zero weight, so an empty cluster keeps its position.
    zero_weight_sites = sites.table.select(*_SITE_COLUMNS, lit(0), "site_no")
    centroid = (
        coalesce(_mean_per_incident(col(axis)), first(axis)).alias(f"station_{axis}")
        for axis in ("lat", "lon")
    )
    assignments = sites.with_nearest(points).select(
        "lat", "lon", "incidents", "site_no"
    )
    updated_sites = (
        assignments.union(zero_weight_sites)
        .groupBy(col("site_no").alias("number"))
        .agg(*centroid)
    )
    return SiteIndex(updated_sites, preference=["number"])


def relocate_stations(
    spark: SparkSession, data_dir: str, *, moves: int = 10, reach_km: float = 50.0
) -> DataFrame:
    """Suggest station sites by iteratively moving each to the centroid of its nearest incidents.

    This is Lloyd's k-means, initialised with the current sites. Incidents more than `reach_km` from
    all of them are dropped as coordinate outliers. Each iteration scans the distinct positions once
    and shuffles only partial sums.
    """
    stations = filter_geolocated_stations(read_table(spark, data_dir, "stations"))
    initial_sites = SiteIndex(
        stations.select(_SITE_COLUMNS).distinct(), preference=_SITE_COLUMNS
    )
    positions = read_geolocated_incidents(spark, data_dir).groupBy("lat", "lon").count()
    points = materialize(
        initial_sites.join_nearest(positions)
        .filter(station_distance_km() <= reach_km)
        .select("lat", "lon", col("count").alias("incidents"))
    )
    sites = initial_sites
    for _ in range(moves):
        sites = _recentre_sites(sites, points)
    site_stats = (
        sites.join_nearest(points)
        .groupBy("site_no")
        .agg(
            F.sum("incidents").alias("incident_count"),
            _mean_per_incident(station_distance_km()).alias("mean_km"),
        )
    )
    return (
        initial_sites.table.select("site_no", *_SITE_COLUMNS)
        .toDF("site_no", "start_lat", "start_lon")
        .join(
            sites.table.select("site_no", *_SITE_COLUMNS).toDF("site_no", "lat", "lon"),
            "site_no",
        )
        .join(site_stats, "site_no", "left")
        .fillna({"incident_count": 0})
    )


def precinct_median_sites(
    spark: SparkSession, data_dir: str, *, reach_km: float = 50.0
) -> DataFrame:
    """Compare the geometric median of each precinct's incidents with its current station.

    `best_km` is guaranteed to be within 0.1% plus one metre of the minimum mean distance. Incidents
    more than `reach_km` from the station are dropped as coordinate outliers.
    """
    stations = (
        filter_geolocated_stations(read_table(spark, data_dir, "stations"))
        .groupBy("prec")
        .agg(F.min(struct(*_SITE_COLUMNS)).alias("site"))
        .select("prec", "site.*")
    )
    points = with_own_station(
        read_geolocated_incidents(spark, data_dir, "area"), stations
    )
    initial_centres = stations.toDF("area", "centre_lat", "centre_lon")
    return compute_geometric_medians(
        points.filter(station_distance_km() <= reach_km), initial_centres, "area"
    ).select(
        "area",
        col("points").alias("incident_count"),
        col("start_km").alias("station_km"),
        col("centre_lat").alias("best_lat"),
        col("centre_lon").alias("best_lon"),
        col("mean_km").alias("best_km"),
    )
