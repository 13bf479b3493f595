"""Samples of closed reports for manually auditing the closed-case rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, xxhash64

from blotter.functions.cases import is_closed
from blotter.operators.ranking import top_k_exact
from blotter.plans.closures.counts import with_known_year_and_area
from blotter.sources.tables import read_incidents


def audit_sample(
    spark: SparkSession, data_dir: str, *, draws: int = 5, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of closed reports, stratified by year and precinct.

    Reports are ranked by a hash of the seed and their key, so the sample does not depend on input
    order. `weight` is the sampling weight: the number of reports each sampled report represents.
    """
    strata_cols = ["year", "area"]
    closed = read_incidents(spark, data_dir).filter(is_closed(col("status_desc")))
    reports = (
        with_known_year_and_area(closed).select(*strata_cols, "report_no").distinct()
    )
    hashed = reports.withColumn(
        "ticket", xxhash64(lit(seed), *strata_cols, "report_no")
    )
    strata_sizes = reports.groupBy(strata_cols).agg(count("*").alias("stratum_reports"))
    return (
        top_k_exact(hashed, strata_cols, "ticket", draws, tiebreak=["report_no"])
        .join(strata_sizes, strata_cols)
        .select(
            *strata_cols,
            col("ranking").alias("draw_no"),
            "report_no",
            "stratum_reports",
            (col("stratum_reports") / least("stratum_reports", lit(draws))).alias(
                "weight"
            ),
        )
    )
