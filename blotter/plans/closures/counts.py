"""Total and closed case counts shared by all closure reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from blotter.functions.cases import OPEN_STATUSES, is_closed
from blotter.functions.dates import event_year
from blotter.functions.numbers import percentage
from blotter.operators.columns import with_required


def with_year(incidents: DataFrame) -> DataFrame:
    """Add the `year` in which each incident occurred, or null if its date is invalid."""
    return incidents.withColumn("year", event_year(col("date_occ")))


def with_known_year(incidents: DataFrame) -> DataFrame:
    """Add `year` and drop incidents without a valid date."""
    return with_required(incidents, year=event_year(col("date_occ")))


def with_known_year_and_area(incidents: DataFrame) -> DataFrame:
    """Add `year` and keep only incidents with both a valid date and a precinct."""
    return with_known_year(incidents.filter(col("area").isNotNull()))


def case_counts(open_statuses: Sequence[str] = OPEN_STATUSES) -> list[Column]:
    """Return aggregates that count incidents as `total_cases` and `closed_cases`."""
    return [
        count("*").alias("total_cases"),
        count_if(is_closed(col("status_desc"), open_statuses)).alias("closed_cases"),
    ]


def summed_case_counts() -> list[Column]:
    """Return aggregates that roll up case counts to a coarser grain."""
    return [F.sum(column).alias(column) for column in ("total_cases", "closed_cases")]


def with_closed_case_rate(counts: DataFrame) -> DataFrame:
    """Add `closed_case_rate` as an unrounded percentage."""
    rate = percentage(col("closed_cases"), col("total_cases"))
    return counts.withColumn("closed_case_rate", rate)
