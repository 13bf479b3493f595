"""Crime and inequality by ZIP code, income decile and community."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from blotter.functions.cases import is_assault, is_closed
from blotter.functions.numbers import percentage
from blotter.operators.ordered import OrderedGroups, RunningSum, add_row_numbers
from blotter.plans.census.income import build_zip_profiles
from blotter.sources.tables import read_incidents, read_table


def _with_incident_counts(zip_codes: DataFrame, incidents: DataFrame) -> DataFrame:
    # Pre-aggregate so both sides have one row per ZIP code and a hot key cannot skew the join.
    counts = incidents.groupBy("zip_code").agg(
        count("*").alias("incident_count"),
        count_if(is_assault(col("crime_desc"))).alias("assault_count"),
        count_if(is_closed(col("status_desc"))).alias("closed_count"),
    )
    return zip_codes.join(counts, "zip_code", "left").fillna(0, counts.columns[1:])


def zip_crime_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incident and assault counts per ZIP code, with population and per capita income."""
    profiles = build_zip_profiles(spark, data_dir)
    return _with_incident_counts(profiles, read_incidents(spark, data_dir)).select(
        "zip_code",
        "population",
        "income_per_capita",
        "incident_count",
        "assault_count",
        (col("incident_count") / col("population") * 1000).alias("incidents_per_1000"),
    )


def crime_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident and closed-case rates per ZIP code income decile, where 1 is the lowest."""
    profiles = (
        build_zip_profiles(spark, data_dir)
        .filter(col("income_per_capita").isNotNull())
        .select("zip_code", "population", "income_per_capita")
    )
    ranked = add_row_numbers(profiles, ["income_per_capita", "zip_code"], "place")
    decile = floor(10 * (col("place") - 1) / ranked.count()) + 1
    incident_count = F.sum("incident_count")
    return (
        _with_incident_counts(ranked, read_incidents(spark, data_dir))
        .groupBy(decile.cast("int").alias("decile"))
        .agg(
            count("*").alias("zip_count"),
            F.sum("population").alias("population"),
            incident_count.alias("incident_count"),
            (incident_count / F.sum("population") * 1000).alias("incidents_per_1000"),
            percentage(F.sum("closed_count"), incident_count).alias("closed_case_rate"),
        )
    )


def community_income_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's per capita income and the Gini index across its ZIP codes.

    The index is defined over all pairs of ZIP codes, weighted by population. Sorting by income
    reduces it to a running sum of population, which avoids a self-join.
    """
    profiles = (
        build_zip_profiles(spark, data_dir)
        .filter((col("households") > 0) & (col("income") > 0))
        .select("community", "zip_code", "population", "income_per_capita")
    )
    communities = OrderedGroups(["community"], ["income_per_capita", "zip_code"])
    sliced = communities.slice_hot(
        profiles, proxy=read_table(spark, data_dir, "zip_income")
    )
    total_income = col("population") * col("income_per_capita")
    midrank = col("residents_so_far") - col("population") / 2
    gini = (
        2 * F.sum(total_income * midrank) / (F.sum("population") * F.sum(total_income))
        - 1
    )
    return (
        communities.scan(sliced, residents_so_far=RunningSum(col("population")))
        .groupBy("community")
        .agg(
            count("*").alias("zip_count"),
            F.sum("population").alias("population"),
            (F.sum(total_income) / F.sum("population")).alias("income_per_capita"),
            F.round(gini, 6).alias("gini"),
        )
    )
