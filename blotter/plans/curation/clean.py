"""Cleaned and deduplicated tables built from raw incident rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, trim, when, year, zeroifnull

from blotter.functions.cases import is_closed, normal_address
from blotter.functions.dates import event_day, event_time, to_utc_date
from blotter.functions.geo import is_valid_location
from blotter.operators.columns import with_required
from blotter.operators.joins import join_lookup, materialize_for_join
from blotter.schemas import INCIDENT_DATASETS
from blotter.session import run_concurrently
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import (
    read_incidents,
    read_incidents_with_source,
    write_parquet,
)


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Drop exact duplicates and undated rows, convert types, and replace placeholders with null."""
    has_location = is_valid_location(col("lat"), col("lon"))
    return with_required(
        incidents.distinct(), occurred_at=event_time(col("date_occ"))
    ).select(
        "report_no",
        year(to_utc_date(col("occurred_at"))).alias("year"),
        "occurred_at",
        event_day(col("date_rptd")).alias("reported_on"),
        "area",
        "crime_desc",
        when(col("victim_age") > 0, col("victim_age")).alias("victim_age"),
        is_closed(col("status_desc")).alias("is_closed"),
        when(has_location, col("lat")).alias("lat"),
        when(has_location, col("lon")).alias("lon"),
    )


def curate_incidents(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write one cleaned incident table from both datasets and quarantine undated rows.

    `<out_dir>/incidents` is partitioned by year. Rows with a missing or invalid `date_occ` go to
    `<out_dir>/quarantine`.
    """
    out_dir = out_dir or new_shared_path(spark, "curated")
    incidents = read_incidents(spark, data_dir)
    # Rebalance to write a few evenly sized files per year and split skewed partitions.
    cleaned = clean_incidents(incidents).hint("rebalance", "year")
    undated = incidents.filter(event_time(col("date_occ")).isNull()).distinct()
    published, _ = run_concurrently(
        spark,
        [
            lambda: write_parquet(
                cleaned, f"{out_dir}/incidents", partition_by=["year"]
            ),
            lambda: write_parquet(undated, f"{out_dir}/quarantine"),
        ],
    )
    return published


def get_latest_versions(incidents: DataFrame) -> DataFrame:
    """Return the latest row per report, adding `reported_at` and `row_count`.

    `incidents` must have a `source` column.
    """
    versions = incidents.withColumns(
        {
            "reported_at": event_time(col("date_rptd")),
            "is_newer": col("source") == INCIDENT_DATASETS[-1],
        }
    )
    sort_cols = ["reported_at", "is_newer", "status_desc", "area", "victim_age"]
    other_cols = [
        column for column in versions.columns if column not in ("report_no", *sort_cols)
    ]
    # Unlike a window, partial aggregation reduces heavily duplicated reports before the shuffle.
    return (
        versions.groupBy("report_no")
        .agg(
            F.max(struct(*sort_cols, *other_cols)).alias("winner"),
            count("*").alias("row_count"),
        )
        .select("report_no", "winner.*", "row_count")
        .select(*versions.drop("is_newer").columns, "row_count")
    )


def latest_report_versions(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate both datasets to one row per report so amendments are not double-counted.

    Keeps the latest filing, breaking ties by newer dataset, then by greatest status, area and age.
    The full rows are written to `<out_dir>/current_reports`.
    """
    out_dir = out_dir or new_shared_path(spark, "current")
    latest = get_latest_versions(read_incidents_with_source(spark, data_dir))
    return write_parquet(latest, f"{out_dir}/current_reports").select(
        "report_no",
        "reported_at",
        "source",
        "status_desc",
        "area",
        "victim_age",
        "row_count",
    )


def fill_missing_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid coordinates using the most frequent ones for the same address.

    `support_count` is the number of incidents at that address with the imputed coordinates, or 0
    if the address has no valid coordinates.
    """
    incidents = read_incidents(spark, data_dir)
    has_location = is_valid_location(col("lat"), col("lon"))
    address = normal_address(col("address")).alias("address")
    most_frequent_coords = (
        incidents.filter(has_location & (trim("address") != ""))
        .groupBy(address, "lat", "lon")
        .agg(count("*").alias("support_count"))
        .groupBy("address")
        .agg(
            F.min(struct(-col("support_count"), "lat", "lon", "support_count")).alias(
                "usual"
            )
        )
    )
    to_impute = materialize_for_join(
        incidents.filter(~has_location).select("report_no", address)
    )
    return join_lookup(to_impute, most_frequent_coords, ["address"], "left").select(
        "report_no",
        "address",
        "usual.lat",
        "usual.lon",
        zeroifnull("usual.support_count").alias("support_count"),
    )
