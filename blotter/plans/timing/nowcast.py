"""Nowcasting: adjusting recent counts for crimes that have not been reported yet.

Uses the chain-ladder method. Older months show what fraction of the reports filed within k months
arrived before the k-th month. The product of those fractions estimates a recent month's
completeness.
"""

import math
from datetime import date
from statistics import median, median_low

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    get,
    least,
    lit,
    months_between,
    sequence,
    trunc,
    try_divide,
    when,
)

from blotter.functions.dates import event_month
from blotter.operators.columns import with_required
from blotter.operators.gaps import fill_gaps
from blotter.sources.storage import materialize
from blotter.sources.tables import read_incidents


def _months_since_crime(month: Column) -> Column:
    return months_between(month, "month_start").cast("int")


def _latest_full_month(counts: DataFrame) -> date | None:
    """Return the latest month with at least two filings and at least 10% of the monthly median.

    Falls back to the median month if none qualifies, or None if there are no filings.
    """
    # Collects only one row per calendar month.
    filings = dict(counts.groupBy("filed_in").sum("incidents").collect())
    if not filings:
        return None
    min_filings = max(2, median(filings.values()) / 10)
    return max(
        (month for month in filings if filings[month] >= min_filings),
        default=median_low(filings),
    )


def _estimate_completeness(counts: DataFrame, months: int) -> list[float]:
    """Estimate the fraction of a month's reports filed so far, indexed by its age in months."""
    steps = explode(sequence("delay", least("age", lit(months))))
    filed_earlier = F.sum(
        when(col("delay") < col("step"), col("incidents")).otherwise(0)
    )
    ratios_df = (
        counts.withColumn("step", steps)
        .groupBy("step")
        .agg(filed_earlier / F.sum("incidents"))
    )
    ratio_by_step = dict(ratios_df.collect())
    return [
        math.prod(ratio_by_step.get(step, 1.0) for step in range(age + 1, months + 1))
        for age in range(months)
    ]


def nowcast_recent_months(
    spark: SparkSession, data_dir: str, *, months: int = 12, as_of: str | None = None
) -> DataFrame:
    """Estimate each precinct's final counts for recent months, allowing for late reports.

    Without this adjustment, the latest months always look like a fall in crime. The reference month
    is the one containing `as_of`, such as '2025-06-30'. It defaults to the last month with a normal
    filing volume, so that a mistyped date cannot shift it. Later filings are ignored, as are those
    made more than `months` after the crime. Every precinct gets a row for each month.
    """
    dated_incidents = with_required(
        read_incidents(spark, data_dir),
        month_start=event_month(col("date_occ")),
        filed_in=event_month(col("date_rptd")),
    )
    counts = materialize(
        dated_incidents.groupBy("area", "month_start", "filed_in").agg(
            count("*").alias("incidents")
        )
    )
    as_of_date = date.fromisoformat(as_of) if as_of else _latest_full_month(counts)
    as_of_month = trunc(lit(as_of_date).cast("date"), "month")
    counts = counts.withColumns(
        {
            "delay": _months_since_crime(col("filed_in")),
            "age": _months_since_crime(as_of_month),
        }
    ).filter(col("delay").between(0, months) & (col("filed_in") <= as_of_month))
    reported = counts.groupBy("area", "age").agg(
        F.sum("incidents").alias("reported_count")
    )
    return (
        fill_gaps(reported, ["area"], "age", range(months))
        .select(
            "area",
            add_months(as_of_month, -col("age")).alias("month_start"),
            "reported_count",
            get(lit(_estimate_completeness(counts, months)), "age").alias(
                "completeness"
            ),
        )
        .withColumn("expected_count", try_divide("reported_count", "completeness"))
    )
