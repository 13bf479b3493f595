"""The whole way from delivered files to the four published reports, restartable at any point."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from blotter.operators.columns import union_all
from blotter.plans.census.income import income_per_capita
from blotter.plans.closures.rankings import top_precincts
from blotter.plans.codes.weapons import weapon_incident_distances
from blotter.plans.victims.age_groups import assaults_by_age_group
from blotter.session import run_concurrently
from blotter.sources.archive import unpack_archive
from blotter.sources.delivery import DATASETS, delivery_fingerprint, read_dataset
from blotter.sources.storage import new_shared_path, write_once
from blotter.sources.tables import table_path, write_parquet

# Each published report, with the column whose sum is its control total.
REPORTS = {
    assaults_by_age_group: "incident_count",
    top_precincts: "closed_case_rate",
    income_per_capita: "income_per_capita",
    weapon_incident_distances: "incidents_total",
}


def publish_reports(
    spark: SparkSession, source_dir: str, out_dir: str, by_header: bool = False
) -> DataFrame:
    """Write `<out_dir>/tables` and `<out_dir>/reports`; return each report's control totals.

    A finished output is stamped with the delivery that it came from. The next run keeps outputs
    with the right stamp and replaces the rest, whether half-written or from another delivery.
    """
    delivery = f"{delivery_fingerprint(spark, source_dir)} {by_header=}"
    tables_dir = f"{out_dir}/tables"

    def store_once(path: str, build: Callable[[], DataFrame]) -> None:
        write_once(spark, path, delivery, lambda: write_parquet(build(), path))

    def load(dataset: str) -> None:
        path = table_path(tables_dir, dataset)
        store_once(
            path, partial(read_dataset, spark, source_dir, dataset, by_header=by_header)
        )

    def publish(report: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        path = f"{out_dir}/reports/{report.__name__}"
        store_once(path, partial(report, spark, tables_dir))
        return spark.read.parquet(path).agg(
            lit(report.__name__).alias("report"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(REPORTS[report])).cast("double").alias("measure_sum"),
        )

    run_concurrently(spark, [partial(load, dataset) for dataset in DATASETS])
    return union_all(
        *run_concurrently(spark, [partial(publish, report) for report in REPORTS])
    )


def files_to_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    out_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Load a delivery and publish the four reports, resuming where an earlier run stopped.

    The files are those in `source_dir`, or else the data folder's archived delivery. To resume,
    give the same `out_dir` again.
    """
    out_dir = out_dir or new_shared_path(spark, "published")
    source_dir = source_dir or unpack_archive(
        spark, data_dir, folder=f"{out_dir}/unpacked"
    )
    return publish_reports(spark, source_dir, out_dir, by_header)
