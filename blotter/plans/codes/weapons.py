"""Incidents whose modus operandi codes mention a weapon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
)

from blotter.functions.codes import WEAPON_KEYWORDS
from blotter.functions.geo import has_coordinates, station_distance_km
from blotter.functions.numbers import percentage
from blotter.operators.code_lists import (
    count_listed_codes,
    join_code_list,
    find_weapon_codes,
)
from blotter.operators.nearest import SiteIndex
from blotter.plans.closures.counts import with_known_year
from blotter.plans.places.distances import (
    read_geolocated_incidents,
    filter_geolocated_stations,
    with_own_station,
)
from blotter.sources.tables import read_incidents, read_mo_codes, read_table


def weapon_distances_by_division(
    incidents: DataFrame,
    mo_codes: DataFrame,
    stations: DataFrame,
    words: Sequence[str] = WEAPON_KEYWORDS,
) -> DataFrame:
    """Count weapon code matches per `division`, with mean distance (km) to the precinct's station.

    An incident counts once for each of its weapon codes. `incidents` may be a streaming DataFrame.
    """
    geolocated = incidents.filter(has_coordinates(col("lat"), col("lon")))
    matches = join_code_list(
        geolocated.select("area", "lat", "lon", "mocodes"),
        find_weapon_codes(mo_codes, words),
    )
    return (
        with_own_station(matches, stations)
        .groupBy("division")
        .agg(
            count("*").alias("incidents_total"),
            F.round(avg(station_distance_km()), 3).alias("average_distance"),
        )
    )


def weapon_incident_distances(
    spark: SparkSession, data_dir: str, *, words: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Count weapon-coded incidents per division, with their mean distance to its station."""
    return weapon_distances_by_division(
        read_incidents(spark, data_dir),
        read_mo_codes(spark, data_dir),
        read_table(spark, data_dir, "stations"),
        words,
    ).orderBy(desc("incidents_total"), "division")


def weapon_share_by_year(
    spark: SparkSession, data_dir: str, *, words: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Compute the share of weapon-coded incidents per year and precinct, counting each once."""
    incidents = read_incidents(spark, data_dir).select("date_occ", "area", "mocodes")
    weapon_codes = find_weapon_codes(read_mo_codes(spark, data_dir), words)
    return (
        with_known_year(count_listed_codes(incidents, weapon_codes, "weapons"))
        .groupBy("year", "area")
        .agg(
            count("*").alias("incident_count"),
            count_if(col("weapons") >= 1).alias("weapon_count"),
            count_if(col("weapons") >= 2).alias("multi_weapon_count"),
        )
        .withColumn(
            "weapon_rate", percentage(col("weapon_count"), col("incident_count"))
        )
    )


def weapon_incidents_by_nearest_station(
    spark: SparkSession, data_dir: str, *, words: Sequence[str] = WEAPON_KEYWORDS
) -> DataFrame:
    """Assign weapon incidents to the nearest station, and count those that would change precinct.

    Distance ties are broken by lowest precinct number, then by division name.
    """
    geolocated = read_geolocated_incidents(spark, data_dir, "area", "mocodes")
    weapon_codes = find_weapon_codes(read_mo_codes(spark, data_dir), words)
    counts = count_listed_codes(geolocated, weapon_codes, "weapons")
    station_index = SiteIndex(
        filter_geolocated_stations(read_table(spark, data_dir, "stations")),
        preference=[asc_nulls_last("prec"), asc_nulls_last("division")],
    )
    is_same_precinct = coalesce(col("area") == col("prec"), lit(False))
    return (
        station_index.join_nearest(
            counts.filter(col("weapons") > 0).select("area", "lat", "lon")
        )
        .groupBy("division")
        .agg(
            count("*").alias("incident_count"),
            count_if(~is_same_precinct).alias("other_area_count"),
            F.round(avg(station_distance_km()), 3).alias("average_distance"),
        )
    )
