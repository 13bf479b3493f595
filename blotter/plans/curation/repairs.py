"""Suggested corrections for malformed but recoverable values that reports drop or misinterpret.

These jobs do not apply the corrections. Published reports continue to read the original rows.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    regexp_replace,
    struct,
    trim,
    when,
)

from blotter.functions.cases import normalize_open_status, is_closed
from blotter.functions.dates import (
    UNPADDED_TIME_FORMAT,
    event_time,
    format_source_timestamp,
    parse_utc_timestamp,
)
from blotter.functions.geo import (
    has_coordinates,
    is_valid_location,
    nearest_distance_km,
)
from blotter.operators.columns import with_required
from blotter.plans.places.distances import station_sites, with_own_station
from blotter.sources.tables import read_incidents, read_table

# Alternative source timestamp formats, each mapped to the regex its input must match.
_FALLBACK_TIME_FORMATS = {
    UNPADDED_TIME_FORMAT: r"\d\d?/\d\d?/[1-9]\d{3} .*",
    "M/d/yyyy H:m:s a": r"\d\d?/\d\d?/[1-9]\d{3} .*",
    "yyyy-MM-dd'T'HH:mm:ss": r"[1-9]\d{3}-.*",
    "M/d/yyyy": r"\d\d?/\d\d?/[1-9]\d{3}",
}


def parse_time_lenient(text: Column) -> Column:
    """Parse a timestamp string using the fallback formats.

    Date-only values parse as midnight. A 24-hour time must be consistent with its AM/PM suffix.
    """
    trimmed = trim(text)
    parse_attempts = (
        when(
            trimmed.rlike(rf"\A{pattern}\z"), parse_utc_timestamp(trimmed, time_format)
        )
        for time_format, pattern in _FALLBACK_TIME_FORMATS.items()
    )
    return coalesce(*parse_attempts)


def repair_codes(mocodes: Column) -> Column:
    """Normalize delimiters to single spaces and zero-pad short codes to four digits."""
    normalized = trim(regexp_replace(mocodes, "[ ,]+", " "))
    # All commas were removed above, so a comma can mark padded codes for trimming to four digits.
    padded = regexp_replace(normalized, r"(?<![^ ])(\d{1,3})(?![^ ])", ",000$1")
    return regexp_replace(padded, r",\d*(\d{4})", "$1")


def suggest_text_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a correction for each malformed date, code list and open status."""
    checks = {
        "date_occ": event_time(col("date_occ")).isNull(),
        "date_rptd": event_time(col("date_rptd")).isNull(),
        "mocodes": ~col("mocodes").rlike(r"\A\d{4}(?: \d{4})*+\z"),
        "status_desc": is_closed(col("status_desc")),
    }
    column_name = col("column_name")
    raw_text = col("filed_text")
    repaired = (
        when(column_name == "mocodes", repair_codes(raw_text))
        .when(column_name == "status_desc", normalize_open_status(raw_text))
        .otherwise(format_source_timestamp(col("time")))
    )
    candidates = (
        read_incidents(spark, data_dir)
        .withColumns(
            {name: when(condition, col(name)) for name, condition in checks.items()}
        )
        .unpivot("report_no", list(checks), "column_name", "filed_text")
        .filter(raw_text.isNotNull())
        .withColumn(
            "time", when(column_name.startswith("date"), parse_time_lenient(raw_text))
        )
    )
    suggestions = with_required(candidates, repaired_text=repaired)
    return suggestions.filter(col("repaired_text") != raw_text).drop("time")


def suggest_position_repairs(
    spark: SparkSession, data_dir: str, *, reach_km: float = 50.0
) -> DataFrame:
    """List incidents far from their precinct and suggest fixes for swapped axes or wrong signs.

    A single outlier can dominate a division's mean distance. The repaired columns are null if no
    axis swap or sign flip brings the incident within `reach_km` of one of its precinct's stations.
    """
    lat = col("lat")
    lon = col("lon")
    sites = col("sites")

    def build_candidate(new_lat: Column, new_lon: Column) -> Column:
        distance_km = nearest_distance_km(new_lat, new_lon, sites).alias("km")
        candidate = struct(distance_km, new_lat.alias("lat"), new_lon.alias("lon"))
        return when(is_valid_location(new_lat, new_lon), candidate)

    candidates = (
        build_candidate(first * first_sign, second * second_sign)
        for first, second in ((lat, lon), (lon, lat))
        for first_sign, second_sign in product((1, -1), repeat=2)
    )
    incidents = read_incidents(spark, data_dir).select(
        "report_no", "area", "lat", "lon"
    )
    stations = station_sites(read_table(spark, data_dir, "stations"))
    repair = when(col("best.km") <= reach_km, col("best"))
    return (
        with_own_station(incidents.filter(has_coordinates(lat, lon)), stations)
        .withColumn("distance_km", nearest_distance_km(lat, lon, sites))
        .filter((col("distance_km") > reach_km) | ~is_valid_location(lat, lon))
        .withColumn("best", least(*candidates))
        .select(
            *incidents.columns,
            "distance_km",
            *(repair[name].alias(f"repaired_{name}") for name in ("lat", "lon", "km")),
        )
    )
