"""Temporal patterns: reporting delays, hour-of-week profiles and daily spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_diff,
    floor,
    sqrt,
    unix_date,
    year,
    zeroifnull,
)

from blotter.functions.cases import is_assault
from blotter.functions.dates import event_day, event_time, hour_of_week
from blotter.operators.columns import with_required
from blotter.operators.gaps import fill_gaps
from blotter.operators.quantiles import percentile, with_cumulative_counts
from blotter.sources.tables import read_incidents


def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting delay percentiles per offence, to assess how complete recent counts are.

    The percentiles are exact and in days. Reports filed before the crime date are excluded.
    """
    dated_incidents = with_required(
        read_incidents(spark, data_dir),
        occurred_on=event_day(col("date_occ")),
        filed_on=event_day(col("date_rptd")),
    )
    histogram = (
        dated_incidents.filter(col("filed_on") >= col("occurred_on"))
        .groupBy("crime_desc", date_diff("filed_on", "occurred_on").alias("days"))
        .agg(
            F.count("*").alias("incidents"),
            count_if(year("filed_on") > year("occurred_on")).alias("in_later_year"),
        )
    )
    return (
        with_cumulative_counts(histogram, ["crime_desc"], "days", "incidents")
        .groupBy("crime_desc")
        .agg(
            F.sum("incidents").alias("incident_count"),
            percentile("days", 50).alias("median_days"),
            percentile("days", 90).alias("p90_days"),
            percentile("days", 99).alias("p99_days"),
            F.max("days").alias("max_days"),
            F.sum("in_later_year").alias("later_year_count"),
        )
    )


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each precinct's incidents and assaults per hour of the week, for shift planning."""
    incidents = read_incidents(spark, data_dir).filter(col("area").isNotNull())
    counts = (
        with_required(incidents, hour=hour_of_week(event_time(col("date_occ"))))
        .groupBy("area", "hour")
        .agg(
            F.count("*").alias("incident_count"),
            count_if(is_assault(col("crime_desc"))).alias("assault_count"),
        )
    )
    area_total = F.sum("incident_count").over(Window.partitionBy("area"))
    return fill_gaps(counts, ["area"], "hour", range(7 * 24)).select(
        "area",
        (floor(col("hour") / 24) + 1).cast("int").alias("weekday_no"),
        (col("hour") % 24).alias("hour_no"),
        "incident_count",
        "assault_count",
        (col("incident_count") / area_total).alias("week_share"),
    )


def daily_incident_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    baseline_days: int = 28,
    deviations: int = 3,
    min_incidents: int = 3,
) -> DataFrame:
    """Detect spikes in each precinct's daily incident count against a rolling baseline.

    A spike is more than `deviations` standard deviations above the mean of the preceding
    `baseline_days` days. Days without incidents count as 0.
    """
    incidents = read_incidents(spark, data_dir).filter(col("area").isNotNull())
    daily_counts = (
        with_required(incidents, occurred_on=event_day(col("date_occ")))
        .groupBy("area", "occurred_on")
        .agg(F.count("*").alias("incident_count"))
    )
    area_window = Window.partitionBy("area").orderBy(unix_date("occurred_on"))
    baseline_window = area_window.rangeBetween(-baseline_days, -1)
    count = col("incident_count").cast("decimal(16, 0)")
    total = col("total")
    sum_squares = col("squares")
    # Scale both by the baseline length to keep them integers, so that rounding cannot turn a count
    # exactly on the threshold into a spike.
    scaled_excess = count * baseline_days - total
    scaled_variance = sum_squares * baseline_days - total * total
    return (
        daily_counts.withColumn("total", zeroifnull(F.sum(count).over(baseline_window)))
        .withColumn("squares", zeroifnull(F.sum(count * count).over(baseline_window)))
        .filter((count >= min_incidents) & (scaled_excess > 0))
        .filter(scaled_excess * scaled_excess > scaled_variance * deviations**2)
        .select(
            "area",
            "occurred_on",
            "incident_count",
            (total.cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )
