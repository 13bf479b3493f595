"""Closed-case rates compared across offences, precincts and years.

Each job pre-aggregates the incidents in a single pass. Subtotals and windows then process one row
per year, precinct and offence, regardless of the number of incidents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, grouping_id, try_divide

from blotter.plans.closures.counts import (
    case_counts,
    summed_case_counts,
    with_closed_case_rate,
    with_known_year_and_area,
    with_year,
)
from blotter.sources.tables import read_incidents

_DIMENSIONS = ("year", "area", "crime_desc")


def _closed_case_ratio(window: WindowSpec) -> Column:
    return F.sum("closed_cases").over(window) / F.sum("total_cases").over(window)


def closure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case counts and rates per year, precinct and offence, with all subtotals.

    `total_level` is the grouping ID, which distinguishes subtotals from null values: it adds 4 if a
    row spans all years, 2 if all precincts and 1 if all offences.
    """
    cube = (
        with_year(read_incidents(spark, data_dir))
        .groupBy(*_DIMENSIONS)
        .agg(*case_counts())
        .cube(*_DIMENSIONS)
        .agg(grouping_id().cast("int").alias("total_level"), *summed_case_counts())
        .select("total_level", *_DIMENSIONS, "total_cases", "closed_cases")
    )
    return with_closed_case_rate(cube)


def closure_rate_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each precinct's year-over-year rate change and rolling three-year rate."""
    incidents = with_known_year_and_area(read_incidents(spark, data_dir))
    rates = with_closed_case_rate(incidents.groupBy("area", "year").agg(*case_counts()))
    window = Window.partitionBy("area").orderBy("year")
    prior_year_rate = first("closed_case_rate").over(window.rangeBetween(-1, -1))
    return rates.select(
        "area",
        "year",
        "total_cases",
        "closed_case_rate",
        (col("closed_case_rate") - prior_year_rate).alias("rate_change"),
        (_closed_case_ratio(window.rangeBetween(-2, 0)) * 100).alias("three_year_rate"),
    )


def offence_adjusted_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each precinct's closed cases with the number expected from its offence mix.

    The expected count uses the city-wide closed-case rate for the same offence and year, so a
    `closure_ratio` above 1 cannot be explained by offences that are easier to close.
    """
    expected = col("total_cases") * _closed_case_ratio(
        Window.partitionBy("year", "crime_desc")
    )
    return (
        with_known_year_and_area(read_incidents(spark, data_dir))
        .groupBy(*_DIMENSIONS)
        .agg(*case_counts())
        .withColumn("expected", expected)
        .groupBy("year", "area")
        .agg(*summed_case_counts(), F.sum("expected").alias("expected_closed"))
        .withColumn("closure_ratio", try_divide("closed_cases", "expected_closed"))
    )
