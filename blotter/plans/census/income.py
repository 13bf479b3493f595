"""Per capita income by ZIP code.

This is an estimate: median household income is used as a proxy for the mean, and the income and
census data are from different years.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when

from blotter.functions.csv_fields import BACKSLASH
from blotter.functions.numbers import clean_currency, per_capita
from blotter.operators.joins import join_skewed, join_salted
from blotter.operators.ranking import row_number_within, top_k_exact
from blotter.sources.archive import unpack_archive
from blotter.sources.delivery import read_dataset
from blotter.sources.tables import read_table, scan_parquet, table_path

_DATASETS = ("zip_population", "zip_income")


def _income_per_resident() -> Column:
    value = per_capita(col("income"), col("households"), col("population"))
    return value.alias("income_per_capita")


def _parse_income(income: DataFrame) -> DataFrame:
    return income.withColumn("income", clean_currency(col("income_text")))


def compute_income_per_capita(population: DataFrame, income: DataFrame) -> DataFrame:
    """Join census and income rows on `zip_code` and compute `income_per_capita` for each pair.

    The value is 0 if there are no residents, and otherwise null if income or households is null.
    """
    census = population.select("zip_code", "population", "households")
    parsed_income = _parse_income(income).select("zip_code", "income")
    return join_skewed(census, parsed_income, ["zip_code"]).select(
        "zip_code", _income_per_resident()
    )


def build_zip_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one row per populated ZIP code, taking each column's maximum across duplicates."""
    profile_cols = ("population", "households", "median_age", "income", "community")
    population, income = (read_table(spark, data_dir, name) for name in _DATASETS)
    return (
        population.unionByName(_parse_income(income), allowMissingColumns=True)
        .filter(col("zip_code").isNotNull())
        .groupBy("zip_code")
        .agg(*(F.max(column).alias(column) for column in profile_cols))
        .filter(col("population") > 0)
        .select("*", _income_per_resident())
    )


def income_per_capita(
    spark: SparkSession,
    data_dir: str,
    *,
    population_path: str | None = None,
    income_path: str | None = None,
) -> DataFrame:
    """Estimate per capita income for each ZIP code present in both Parquet tables."""
    return compute_income_per_capita(
        scan_parquet(spark, population_path or table_path(data_dir, "zip_population")),
        scan_parquet(spark, income_path or table_path(data_dir, "zip_income")),
    )


def income_per_capita_csv(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Estimate per capita income directly from the raw CSV files, without converting them.

    Files are read from `source_dir` if given, or else from the archive in the data directory.
    """
    source_dir = source_dir or unpack_archive(spark, data_dir, _DATASETS)
    population, income = (
        read_dataset(spark, source_dir, name, escape=BACKSLASH, by_header=by_header)
        for name in _DATASETS
    )
    return compute_income_per_capita(population, income)


def income_per_capita_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per capita income, filling nulls with 0 and sorting by ZIP code."""
    return (
        income_per_capita(spark, data_dir)
        .fillna({"income_per_capita": 0.0})
        .orderBy("zip_code")
    )


def richest_zip_codes(
    spark: SparkSession, data_dir: str, *, places: int = 20
) -> DataFrame:
    """Return the top `places` per capita incomes. A duplicated ZIP code can rank more than once."""
    # A census row can only rank with its ZIP code's highest incomes, or the lowest if its household
    # count is negative. Keeping just those avoids a quadratic join on duplicated ZIP codes.
    population = (
        read_table(spark, data_dir, "zip_population")
        .filter((col("population") > 0) & col("households").isNotNull())
        .withColumn("sign", when(col("households") < 0, -1).otherwise(1))
    )
    incomes = (
        _parse_income(read_table(spark, data_dir, "zip_income"))
        .filter(col("income").isNotNull())
        .select("zip_code", "income", explode(lit([-1, 1])).alias("sign"))
        .withColumn("signed_income", col("income") * col("sign"))
    )
    join_keys = ["zip_code", "sign"]
    return (
        join_salted(
            population,
            top_k_exact(incomes, join_keys, "signed_income", places),
            join_keys,
        )
        .select("zip_code", _income_per_resident())
        .orderBy(desc("income_per_capita"), "zip_code")
        .limit(places)
        .select(
            row_number_within([], "income_per_capita", tiebreak=["zip_code"]).alias(
                "place"
            ),
            "*",
        )
    )
