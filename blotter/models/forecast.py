"""Forecast monthly incidents a year ahead as a precinct's yearly level times a seasonal share.

The level comes from a recency-weighted linear regression on yearly totals. Monthly shares are
estimated per precinct and shrunk towards the citywide share when the precinct has few incidents.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, make_date, month, when

from blotter.functions.dates import event_month
from blotter.operators.columns import with_required
from blotter.operators.gaps import fill_gaps
from blotter.sources.storage import materialize
from blotter.sources.tables import read_incidents

# A year's weight in the trend, relative to the year after it.
_YEARLY_DECAY = 0.8

# Ridge penalty added to the variance of the years. It halves the slope with two years of history
# and has little effect with five.
_TREND_PRIOR = 0.25

# Incident count at which precinct and citywide seasonality are weighted equally.
_SEASON_PRIOR = 20_000


def _estimate_yearly_levels(history: DataFrame, years: range) -> DataFrame:
    totals = history.groupBy("area", "year").agg(F.sum("incidents").alias("incidents"))
    running_total = F.sum("incidents").over(Window.partitionBy("area").orderBy("year"))
    age = years.stop - col("year")
    incidents = col("incidents")
    weight = F.pow(_YEARLY_DECAY, age)

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    covariance = weighted_mean(age * incidents) - weighted_mean(age) * weighted_mean(
        incidents
    )
    variance = weighted_mean(age * age) - weighted_mean(age) * weighted_mean(age)
    slope = covariance / (variance + _TREND_PRIOR)
    # Exclude years before a precinct's first incident, which carry no trend information.
    return (
        fill_gaps(totals, ["area"], "year", years)
        .withColumn("so_far", running_total)
        .filter(col("so_far") > 0)
        .groupBy("area")
        .agg(
            greatest(
                weighted_mean(incidents) - slope * weighted_mean(age), lit(0.0)
            ).alias("level")
        )
    )


def forecast_monthly_incidents(
    spark: SparkSession, data_dir: str, *, first_year: int = 2010, year: int = 2025
) -> DataFrame:
    """Forecast each precinct's monthly counts for `year` from prior years, alongside actuals."""
    incidents = read_incidents(spark, data_dir).filter(col("area").isNotNull())
    counts = materialize(
        with_required(incidents, start=event_month(col("date_occ")))
        .groupBy("area", F.year("start").alias("year"), month("start").alias("month"))
        .agg(count("*").alias("incidents"))
        .filter(col("year").between(first_year, year))
    )
    is_past = col("year") < year
    monthly_totals = counts.groupBy("area", "month").agg(
        F.sum(when(is_past, col("incidents"))).alias("past"),
        F.sum(when(~is_past, col("incidents"))).alias("actual_count"),
    )
    month_window = Window.partitionBy("month")
    city_share = F.sum("past").over(month_window) / F.sum("area_past").over(
        month_window
    )
    share = (col("past") + _SEASON_PRIOR * city_share) / (
        col("area_past") + _SEASON_PRIOR
    )
    return (
        fill_gaps(monthly_totals, ["area"], "month", range(1, 13))
        .withColumn("area_past", F.sum("past").over(Window.partitionBy("area")))
        .join(
            _estimate_yearly_levels(counts.filter(is_past), range(first_year, year)),
            "area",
        )
        .select(
            "area",
            make_date(lit(year), "month", lit(1)).alias("month_start"),
            "actual_count",
            (col("level") * share).alias("forecast_count"),
        )
    )
