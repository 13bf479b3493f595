"""Incidents per victim age group."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from blotter.functions.cases import AGE_BANDS, ASSAULT, age_group
from blotter.functions.numbers import Band
from blotter.operators.quantiles import median, with_cumulative_counts
from blotter.operators.user_code import count_by_rule
from blotter.sources.tables import read_incidents

AgeRule = Callable[[int | None], str | None]


def filter_known_age_victims(incidents: DataFrame, offence: str = ASSAULT) -> DataFrame:
    """Return incidents whose description contains `offence` and whose victim has a known age."""
    return incidents.filter(
        col("crime_desc").contains(offence) & (col("victim_age") > 0)
    )


def incidents_by_age_group(
    incidents: DataFrame, offence: str = ASSAULT, bands: Sequence[Band] = AGE_BANDS
) -> DataFrame:
    """Return an offence's `incident_count` per non-empty `age_group`, largest first."""
    return (
        filter_known_age_victims(incidents, offence)
        .groupBy(age_group(col("victim_age"), bands).alias("age_group"))
        .agg(count("*").alias("incident_count"))
        .orderBy(desc("incident_count"), "age_group")
    )


def make_age_band_rule(bands: Sequence[Band]) -> AgeRule:
    """Build a Python function that maps an age to its band label."""

    def get_age_label(age: int | None) -> str:
        if age is not None:
            for label, min_age, max_age in bands:
                if (min_age is None or min_age <= age) and (
                    max_age is None or age <= max_age
                ):
                    return label
        return "Unknown"

    return get_age_label


def assaults_by_age_group(
    spark: SparkSession,
    data_dir: str,
    *,
    offence: str = ASSAULT,
    bands: Sequence[Band] = AGE_BANDS
) -> DataFrame:
    """Count aggravated assaults per victim age group, largest group first."""
    return incidents_by_age_group(read_incidents(spark, data_dir), offence, bands)


def assaults_by_custom_age_group(
    spark: SparkSession,
    data_dir: str,
    *,
    offence: str = ASSAULT,
    rule: AgeRule | None = None
) -> DataFrame:
    """Count aggravated assaults per label that a Python function gives to the victim's age.

    For groupings that bands cannot express. Without a rule, the usual age groups apply.
    """
    victims = filter_known_age_victims(read_incidents(spark, data_dir), offence)
    return (
        count_by_rule(victims, "victim_age", rule or make_age_band_rule(AGE_BANDS))
        .toDF("age_group", "incident_count")
        .orderBy(desc("incident_count"), "age_group")
    )


def age_groups_by_offence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each offence's victim counts by age group and add the median victim age."""
    age = when(col("victim_age") > 0, col("victim_age"))
    histogram = (
        read_incidents(spark, data_dir).groupBy("crime_desc", age.alias("age")).count()
    )
    column_by_label = {
        label: label.lower().replace(" ", "_") for label, _, _ in AGE_BANDS
    }
    column_by_label["Unknown"] = "unknown_age"
    group_counts = (
        F.sum(when(col("age_group") == label, col("count")).otherwise(0)).alias(column)
        for label, column in column_by_label.items()
    )
    return (
        with_cumulative_counts(histogram, ["crime_desc"], "age", "count")
        .withColumn("age_group", age_group(col("age")))
        .groupBy("crime_desc")
        .agg(
            *group_counts,
            F.sum("count").alias("incident_count"),
            median("age").alias("median_age"),
        )
    )
