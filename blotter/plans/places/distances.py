"""Distances from incidents to their precinct's stations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    struct,
)

from blotter.functions.geo import (
    has_coordinates,
    is_valid_location,
    nearest_distance_km,
    station_distance_km,
)
from blotter.operators.joins import join_lookup
from blotter.operators.skew import merge_group
from blotter.plans.closures.counts import case_counts, with_closed_case_rate
from blotter.sources.tables import read_incidents, read_table

# KLL quantile sketch size. Keeps the rank error below 0.1%.
_SKETCH_SIZE = 4096


def filter_geolocated_stations(stations: DataFrame) -> DataFrame:
    """Return the stations that have both coordinates."""
    return stations.dropna(subset=["station_lat", "station_lon"])


def station_sites(stations: DataFrame) -> DataFrame:
    """Return one row per `prec`, with its station and annex coordinates in a `sites` array."""
    sites = collect_set(struct("station_lat", "station_lon"))
    return (
        filter_geolocated_stations(stations).groupBy("prec").agg(sites.alias("sites"))
    )


def with_own_station(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    """Join incidents to stations on precinct, returning one row per incident-station pair."""
    return join_lookup(incidents, stations.withColumnRenamed("prec", "area"), ["area"])


def read_geolocated_incidents(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read `lat`, `lon` and the given columns for incidents with valid coordinates."""
    incidents = read_incidents(spark, data_dir).select("lat", "lon", *columns)
    return incidents.filter(is_valid_location(col("lat"), col("lon")))


def incident_station_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute great-circle km from each incident with coordinates to its precinct's stations."""
    incidents = read_incidents(spark, data_dir).select(
        "report_no", "area", "lat", "lon"
    )
    geolocated = incidents.filter(has_coordinates(col("lat"), col("lon")))
    return with_own_station(geolocated, read_table(spark, data_dir, "stations")).select(
        "report_no", "area", "division", station_distance_km().alias("distance_km")
    )


def closure_by_distance_band(
    spark: SparkSession, data_dir: str, *, last_band_km: int = 10
) -> DataFrame:
    """Compute the closed case rate by distance to the precinct's nearest station.

    Bands are 1 km wide and the last is open-ended. `covered_share` is the cumulative share of
    incidents up to and including each band.
    """
    sites = station_sites(read_table(spark, data_dir, "stations"))
    distance_km = nearest_distance_km(col("lat"), col("lon"), col("sites"))
    band = least(floor(distance_km), lit(last_band_km)).cast("int")
    band_counts = (
        with_own_station(
            read_geolocated_incidents(spark, data_dir, "area", "status_desc"), sites
        )
        .groupBy(band.alias("band_km"))
        .agg(*case_counts())
    )
    running_window = Window.orderBy("band_km")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("total_cases").over(running_window) / F.sum(
        "total_cases"
    ).over(full_window)
    return with_closed_case_rate(band_counts).withColumn(
        "covered_share", cumulative_share
    )


def approx_distance_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 incident-to-station distance in km for each division.

    Unlike the mean, percentiles are robust to a few outlier coordinates.
    """
    stations = filter_geolocated_stations(read_table(spark, data_dir, "stations"))
    percentiles = (
        kll_sketch_get_quantile_double("sketch", lit(percent / 100)).alias(
            f"p{percent}_km"
        )
        for percent in (50, 90, 99)
    )
    return (
        with_own_station(read_geolocated_incidents(spark, data_dir, "area"), stations)
        .select(
            "division",
            station_distance_km().alias("km"),
            merge_group().alias("merge_group"),
        )
        .groupBy("division", "merge_group")
        .agg(kll_sketch_agg_double("km", _SKETCH_SIZE).alias("sketch"))
        .groupBy("division")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .select(
            "division",
            kll_sketch_get_n_double("sketch").alias("pair_count"),
            *percentiles,
        )
    )
