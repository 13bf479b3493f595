"""Exact quantiles of integers with a limited range, such as ages or delays in days.

Rows are first aggregated into a histogram. Each group then has one row per distinct value,
regardless of input size, and only the histogram is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative count `last_position` and group total `known_rows`, excluding nulls."""
    non_null_count = when(col(value_col).isNotNull(), col(count_col))
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "last_position": F.sum(non_null_count).over(window.orderBy(value_col)),
            "known_rows": F.sum(non_null_count).over(window),
        }
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the lowest value with at least `percent`% of rows at or below it."""
    reaches_percentile = col("last_position") * 100 >= col("known_rows") * percent
    return F.min(when(reaches_percentile, col(value_col)))


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values if the count is even."""
    upper = F.min(when(col("last_position") * 2 > col("known_rows"), col(value_col)))
    return (percentile(value_col, 50).cast("double") + upper) / 2
