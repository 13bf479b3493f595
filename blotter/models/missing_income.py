"""Impute missing ZIP code household income from census features.

The model is linear in log income, which keeps estimates positive and targets the typical income
rather than a mean skewed by a few high-income ZIP codes.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    when,
)

from blotter.plans.census.income import build_zip_profiles
from blotter.sources.storage import materialize

# Total ridge penalty. It is divided by the training set size, so it mainly affects small samples.
_REG_PARAM = 0.5


def _with_log_estimate(zip_profiles: DataFrame, default_income: float) -> DataFrame:
    """Add a log income `prediction` from a model fitted on rows with a non-null `label`."""
    has_label = col("label").isNotNull()
    valid_age = when(col("median_age").between(1, 120), col("median_age"))
    n_examples, min_label, max_label, mean_age = (
        zip_profiles.filter(has_label)
        .agg(count("*"), F.min("label"), F.max("label"), avg(valid_age))
        .first()
    )
    if not n_examples:
        return zip_profiles.withColumn("prediction", log(lit(default_income)))

    features = {
        "log_household_size": log(col("population") / col("households")),
        "log_population": log("population"),
        "age": coalesce(valid_age, lit(mean_age or 0.0)),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    features_df = assembler.transform(zip_profiles.withColumns(features))
    ridge = LinearRegression(solver="normal", regParam=_REG_PARAM / n_examples)
    model = ridge.fit(features_df.filter(has_label))
    # Clip to the training label range so census outliers cannot produce extreme estimates.
    clipped = least(greatest("prediction", lit(min_label)), lit(max_label))
    return model.transform(features_df).withColumn("prediction", clipped)


def estimate_zip_income(
    spark: SparkSession, data_dir: str, *, default_income: float = 50_000.0
) -> DataFrame:
    """Estimate each ZIP code's household income from its population, households and median age.

    `row_role` is 'missing' when income is unknown. Otherwise, ZIP codes divisible by five are held
    out as 'test' for evaluation and the model is fitted on the remaining 'train' rows. If there are
    no training rows, every ZIP code gets `default_income`.
    """
    known_income = when(col("income") > 0, col("income"))
    role = when(known_income.isNull(), "missing").when(col("zip_code") % 5 == 0, "test")
    zip_profiles = materialize(
        build_zip_profiles(spark, data_dir)
        .filter(col("households") > 0)
        .withColumns(
            {"known_income": known_income, "row_role": role.otherwise("train")}
        )
        .withColumn("label", when(col("row_role") == "train", log("known_income")))
        .drop("community", "income", "income_per_capita")
    )
    estimated_income = greatest(F.round(exp("prediction"), 2), lit(0.01))
    return _with_log_estimate(zip_profiles, default_income).select(
        "zip_code",
        "row_role",
        "known_income",
        estimated_income.alias("estimated_income"),
    )
