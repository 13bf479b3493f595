"""Restate the incident reports after applying deliveries, amendments and case updates."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blotter.operators.columns import union_all
from blotter.operators.joins import join_lookup
from blotter.plans.closures.counts import case_counts, with_year
from blotter.plans.closures.rankings import rank_top_precincts
from blotter.plans.codes.weapons import weapon_distances_by_division
from blotter.plans.curation.clean import get_latest_versions
from blotter.plans.curation.merges import (
    accept_delivery,
    apply_updates,
    upsert_reports,
    drop_withdrawn,
)
from blotter.plans.victims.age_groups import incidents_by_age_group
from blotter.schemas import INCIDENTS
from blotter.session import run_concurrently
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import (
    read_incidents_with_source,
    read_mo_codes,
    read_table,
    write_parquet,
)


class _Report(NamedTuple):
    """A report builder over incidents, with SQL expressions for its year, label and metric."""

    build: Callable[[DataFrame], DataFrame]
    year: str
    label: str
    figure: str

    def figures(self, report_df: DataFrame, value_column: str) -> DataFrame:
        exprs = f"int({self.year})", self.label, f"double({self.figure})"
        return report_df.selectExpr(*exprs).toDF("year", "label", value_column)


def _reports(mo_codes: DataFrame, stations: DataFrame) -> dict[str, _Report]:
    def build_top_precincts(incidents: DataFrame) -> DataFrame:
        counts = with_year(incidents).groupBy("year", "area").agg(*case_counts())
        return rank_top_precincts(counts, stations)

    def build_distances(incidents: DataFrame) -> DataFrame:
        return weapon_distances_by_division(incidents, mo_codes, stations)

    return {
        "assaults_by_age_group": _Report(
            incidents_by_age_group, "NULL", "age_group", "incident_count"
        ),
        "top_precincts": _Report(
            build_top_precincts, "year", "precinct", "closed_case_rate"
        ),
        "weapon_incident_distances": _Report(
            build_distances, "NULL", "division", "incidents_total"
        ),
    }


def restate_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the incidents, republish their three reports and return old and new metric values.

    Upserts the delivery in `source_dir` (default: the archived delivery), deduplicates each
    incident to its latest version and applies the case updates. Writes the resulting `incidents`,
    the rejected lines (`quarantine`), the `unknown_updates` and the new `reports` to `out_dir`.
    """
    out_dir = out_dir or new_shared_path(spark, "restated")
    stored = read_incidents_with_source(spark, data_dir)
    updates = read_table(spark, data_dir, "case_updates")
    delivered = accept_delivery(spark, data_dir, source_dir, out_dir)
    updated = apply_updates(
        get_latest_versions(upsert_reports(stored, delivered)), updates
    )
    current = write_parquet(
        drop_withdrawn(updated).select(INCIDENTS.names), f"{out_dir}/incidents"
    )
    known_keys = (
        stored.select("report_no").union(delivered.select("report_no")).distinct()
    )
    unmatched_updates = join_lookup(
        updates, known_keys, ["report_no"], "anti"
    ).distinct()
    write_parquet(unmatched_updates, f"{out_dir}/unknown_updates")

    def restate(name: str, report: _Report) -> DataFrame:
        published = write_parquet(report.build(current), f"{out_dir}/reports/{name}")
        old = report.figures(report.build(stored), "old")
        new = report.figures(published, "new")
        return old.unionByName(new, allowMissingColumns=True).withColumn(
            "report", lit(name)
        )

    reports = _reports(
        read_mo_codes(spark, data_dir), read_table(spark, data_dir, "stations")
    )
    return (
        union_all(
            *run_concurrently(
                spark, [partial(restate, *entry) for entry in reports.items()]
            )
        )
        .groupBy("report", "year", "label")
        .agg(F.max("old").alias("old_value"), F.max("new").alias("new_value"))
    )
