"""Incremental aggregation of case counts per year and precinct."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from blotter.plans.closures.counts import (
    case_counts,
    summed_case_counts,
    with_closed_case_rate,
    with_known_year_and_area,
)
from blotter.schemas import INCIDENT_DATASETS
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import read_incident_tables, scan_parquet
from blotter.sources.versioned import VersionedTable


def add_batch(summary: VersionedTable, incidents: DataFrame, batch_name: str) -> None:
    """Merge a batch's counts into the summary, unless `batch_name` has already been applied.

    Only the batch and the summary are read. `added_cases` holds the count from the latest batch.
    """
    if batch_name in summary.applied_changes():
        return
    counts = (
        with_known_year_and_area(incidents)
        .groupBy("year", "area")
        .agg(*case_counts(), count("*").alias("added_cases"))
    )
    if summary.version():
        counts = (
            counts.unionByName(summary.read().withColumn("added_cases", lit(0)))
            .groupBy("year", "area")
            .agg(*summed_case_counts(), F.sum("added_cases").alias("added_cases"))
        )
    summary.commit(counts, batch_name)


def refresh_precinct_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: Sequence[str] = (),
) -> DataFrame:
    """Idempotently merge each dataset's yearly precinct counts into the summary, oldest first.

    The summary is the versioned table `<out_dir>/precinct_counts`. `batches` lists the paths of
    additional Parquet incident tables. Paths that have already been merged are skipped.
    """
    out_dir = out_dir or new_shared_path(spark, "counts")
    summary = VersionedTable(spark, f"{out_dir}/precinct_counts")
    for name, incidents in zip(
        INCIDENT_DATASETS, read_incident_tables(spark, data_dir)
    ):
        add_batch(summary, incidents, name)
    for path in batches:
        add_batch(summary, scan_parquet(spark, path), path)
    return with_closed_case_rate(summary.read()).select(
        "year", "area", "total_cases", "closed_cases", "closed_case_rate", "added_cases"
    )
