"""Operators that run user-supplied Python functions or SQL queries."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, udf


def count_by_rule(
    df: DataFrame, column: str, rule: Callable[[Any], Any], label_type: str = "string"
) -> DataFrame:
    """Apply `rule` to a column as a UDF and return the count of `rows` per resulting `label`.

    Rows are pre-aggregated by value, so the UDF runs per distinct value rather than per row.
    """
    # Disable Arrow, which would convert integers to floats whenever one of them is null.
    label_udf = udf(rule, label_type, useArrow=False)
    value_counts = df.groupBy(col(column).alias("value")).count()
    return value_counts.groupBy(label_udf("value").alias("label")).agg(
        F.sum("count").alias("rows")
    )


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register the DataFrames as session temp views under the given names and run the query."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
