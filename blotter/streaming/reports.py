"""Streaming versions of the published reports, updated as incidents arrive.

State is one row per aggregation group, so it stays small without a watermark, and an incident
reported years late still updates the month or year in which it occurred.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.cases import age_group
from blotter.functions.dates import event_month
from blotter.plans.closures.counts import case_counts, with_year
from blotter.plans.closures.rankings import rank_top_precincts
from blotter.plans.codes.weapons import weapon_distances_by_division
from blotter.plans.victims.age_groups import filter_known_age_victims
from blotter.schemas import INCIDENT_DATASETS
from blotter.sources.tables import read_mo_codes, read_table
from blotter.streaming.backfill import Backfill
from blotter.streaming.sinks import BatchLog, KeyedTable, build_stream_writer


def monthly_assaults_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by `start_monthly_assaults`."""
    columns = "month_start date, age_group string, incident_count bigint"
    return KeyedTable(
        spark, f"{out_dir}/monthly_assaults", columns, ["month_start", "age_group"]
    )


def start_monthly_assaults(
    incidents: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the changed counts of assaults per month and victim age group after each batch."""
    counts = (
        filter_known_age_victims(incidents)
        .groupBy(
            event_month(col("date_occ")).alias("month_start"),
            age_group(col("victim_age")).alias("age_group"),
        )
        .agg(count("*").alias("incident_count"))
    )
    upsert = monthly_assaults_table(incidents.sparkSession, out_dir).upsert
    return (
        build_stream_writer(counts, out_dir, "monthly_assaults", "update", every)
        .foreachBatch(upsert)
        .start()
    )


def top_precincts_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """Return the log of report snapshots written by `start_top_precincts`."""
    columns = "year int, precinct string, closed_case_rate double, ranking int"
    return BatchLog(spark, f"{out_dir}/top_precincts", columns)


def start_top_precincts(
    incidents: DataFrame, stations: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Publish each year's top precincts after each batch, ranked from the running case counts."""
    report_log = top_precincts_log(incidents.sparkSession, out_dir)

    def write_rankings(counts: DataFrame, batch_id: int) -> None:
        report_log.write(rank_top_precincts(counts, stations), batch_id)

    counts = with_year(incidents).groupBy("year", "area").agg(*case_counts())
    return (
        build_stream_writer(counts, out_dir, "top_precincts", "complete", every)
        .foreachBatch(write_rankings)
        .start()
    )


def weapon_distances_log(spark: SparkSession, out_dir: str) -> BatchLog:
    """Return the log of report snapshots written by `start_weapon_distances`."""
    columns = "division string, incidents_total bigint, average_distance double"
    return BatchLog(spark, f"{out_dir}/weapon_distances", columns)


def start_weapon_distances(
    incidents: DataFrame,
    mo_codes: DataFrame,
    stations: DataFrame,
    out_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish each division's running weapon match count and mean distance after each batch."""
    totals = weapon_distances_by_division(incidents, mo_codes, stations)
    report_log = weapon_distances_log(incidents.sparkSession, out_dir)
    writer = build_stream_writer(totals, out_dir, "weapon_distances", "complete", every)
    return writer.foreachBatch(report_log.write).start()


def stream_assaults_by_age_group(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain monthly assault counts per victim age group, including late-arriving rows."""
    backfill = Backfill(spark, data_dir, out_dir)
    incidents = backfill.replay(
        INCIDENT_DATASETS, "date_occ", "crime_desc", "victim_age"
    )
    backfill.run(start_monthly_assaults, incidents)
    return monthly_assaults_table(spark, backfill.out_dir).read()


def stream_top_precincts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain each year's top three precincts by closed-case rate as incidents arrive."""
    backfill = Backfill(spark, data_dir, out_dir)
    incidents = backfill.replay(INCIDENT_DATASETS, "date_occ", "area", "status_desc")
    stations = read_table(spark, data_dir, "stations")
    backfill.run(start_top_precincts, incidents, stations)
    return top_precincts_log(spark, backfill.out_dir).read_latest()


def stream_weapon_distances(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the count and mean distance of weapon-coded incidents per division."""
    backfill = Backfill(spark, data_dir, out_dir)
    incidents = backfill.replay(INCIDENT_DATASETS, "area", "mocodes", "lat", "lon")
    lookups = read_mo_codes(spark, data_dir), read_table(spark, data_dir, "stations")
    backfill.run(start_weapon_distances, incidents, *lookups)
    return weapon_distances_log(spark, backfill.out_dir).read_latest()
