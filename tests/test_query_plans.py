"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from blotter.catalog import JOBS
from tests.compare import get_physical_plan


@pytest.fixture(scope="module")
def plan(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(JOBS[name](session, sample_dir))


def test_predicate_pushdown_and_column_pruning_apply_to_both_scans(plan):
    scans = re.findall(r"FileScan .*", plan("assaults_by_age_group"))
    assert len(scans) == 2
    for scan in scans:
        assert (
            "StringContains(crime_desc,AGGRAVATED ASSAULT), GreaterThan(victim_age,0)"
            in scan
        )
        assert scan.endswith("ReadSchema: struct<crime_desc:string,victim_age:int>")


@pytest.mark.parametrize(
    "name",
    [
        "assaults_by_age_group",
        "assaults_by_custom_age_group",
        "age_groups_by_offence",
        "top_precincts",
        "top_precincts_sql",
        "closure_cube",
        "weapon_incident_distances",
        "weapon_share_by_year",
        "weapon_incidents_by_nearest_station",
        "reporting_delay_percentiles",
        "approx_frequent_addresses",
    ],
)
def test_partial_aggregation_precedes_any_shuffle_or_python_udf(plan, name):
    above_first_scan = plan(name).partition("FileScan")[0]
    assert (
        re.findall(r"partial_|Exchange|EvalPython", above_first_scan)[-1] == "partial_"
    )


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("precinct_league_table", "RLIKE(date_occ"),
        ("top_precincts_sql", "gettimestamp"),
    ],
)
def test_date_is_parsed_once_per_row(plan, name, parser):
    plan_text = plan(name)
    above_first_scan = plan_text[: plan_text.index("FileScan")]
    assert above_first_scan.count(parser) == 1


def test_lookup_joins_are_broadcast_when_small_and_salted_when_large(
    plan, large_data_spark, sample_dir
):
    name = "weapon_incident_distances"
    assert plan(name).count("BroadcastHashJoin") == 2
    large_data_plan = get_physical_plan(JOBS[name](large_data_spark, sample_dir))
    assert "Broadcast" not in large_data_plan and "_salt" in large_data_plan


def test_audit_sample_uses_partial_window_group_limit(plan):
    assert re.search(r"WindowGroupLimit .*Partial", plan("audit_sample"))
