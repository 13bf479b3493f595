"""Tests for the four published reports against hand-computed results for 12 incidents."""

import pytest
from pyspark.sql.functions import lit

from blotter.plans.census import income
from blotter.plans.closures import rankings
from blotter.plans.codes.weapons import weapon_incident_distances
from blotter.plans.victims import age_groups
from blotter.schemas import SOURCE_HEADERS
from blotter.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, collect_rows
from tests.tables import incident, write_tables

ASSAULT = "AGGRAVATED ASSAULT"
COLUMNS = (
    "date_occ",
    "area",
    "crime_desc",
    "victim_age",
    "status_desc",
    "mocodes",
    "lat",
    "lon",
)
INCIDENTS = [
    (
        "01/01/2019 12:00:00 AM",
        1,
        f"ARMED, {ASSAULT}",
        17,
        "Closed",
        "0100 0200",
        11,
        10,
    ),
    ("03/05/2019 12:00:00 PM", 2, ASSAULT, 18, "Closed", "0300", 20, 10),
    ("06/15/2019 08:00:00 AM", 3, ASSAULT, 24, "Closed", "0400 0500", 10, 20),
    ("12/31/2019 11:59:59 PM", 4, ASSAULT, 25, "Closed", "0100", 0, 30),
    ("01/01/2020 12:00:00 AM", 1, ASSAULT, 64, None, "0100", 10, 10),
    ("02/29/2020 01:00:00 PM", 1, ASSAULT, 40, "Closed", None, 10, 10),
    ("03/01/2020 01:00:00 PM", 2, ASSAULT, 65, "Closed", "0100", 20, None),
    ("04/01/2020 01:00:00 PM", 2, ASSAULT, 0, "UNK", "", 20, 10),
    ("05/01/2020 01:00:00 PM", 2, ASSAULT, None, "Closed", "9999", 20, 10),
    ("06/01/2020 01:00:00 PM", 3, ASSAULT.lower(), 30, "Invest Cont", "0400", 10, 20),
    ("07/01/2020 01:00:00 PM", 9, None, 30, "Closed", "0100", 10, 10),
    ("not a date", 1, ASSAULT, -1, "Closed", "100", 10, 10),
]
CODE_LINES = [
    "0100 Showed a GUN",
    "0200 Weapon hidden",
    "0300 Fire had begun",
    "0400 Ran",
    "0500",
]
CENSUS = [
    (5, 200, None),
    (1, 1000, 250),
    (2, 0, 0),
    (3, 500, 100),
    (4, None, 10),
    (6, 9, 5),
]
INCOMES = {1: "$40,000", 2: "$5", 3: "---", 4: "$1", 5: "$1", 7: "$9"}

AGE_REPORT = [("Adults", 3), ("Young Adults", 2), ("Elderly", 1), ("Kids", 1)]
WEAPON_REPORT = [("NORTH", 3, 74.13), ("SOUTH", 1, 0.0)]
TIED_RANKINGS_2019 = [
    (2019, name, 100.0, 1) for name in ("EAST", "NORTH", "SOUTH", "WEST")
]
TWO_THIRDS_PERCENT = 2 / 3 * 100


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        incident(n, **dict(zip(COLUMNS, values))) for n, values in enumerate(INCIDENTS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("dozen"),
        incidents_old=rows[:4],
        incidents_new=rows[4:],
        stations=[
            (1, "NORTH", 10, 10),
            (2, "SOUTH", 10, 20),
            (3, "EAST", 20, 10),
            (4, "WEST", 30, 10),
        ],
        mo_lines=list(enumerate(CODE_LINES, start=1)),
        zip_population=CENSUS,
        zip_income=[(zip_code, None, text) for zip_code, text in INCOMES.items()],
    )


def test_age_groups_are_sorted_by_count_descending(spark, data_dir):
    assert collect_rows(age_groups.assaults_by_age_group(spark, data_dir)) == AGE_REPORT
    assert (
        collect_rows(age_groups.assaults_by_custom_age_group(spark, data_dir))
        == AGE_REPORT
    )


def test_offence_and_age_bands_are_configurable(spark, data_dir):
    bands = [("Minor", None, 20), ("Senior", 60, None)]
    report = age_groups.assaults_by_age_group(
        spark, data_dir, offence="ASSAULT", bands=bands
    )
    assert collect_rows(report) == [("Unknown", 3), ("Minor", 2), ("Senior", 2)]


def test_age_grouping_accepts_custom_rule(spark, data_dir):
    report = age_groups.assaults_by_custom_age_group(
        spark, data_dir, rule=lambda age: "odd" if age % 2 else None
    )
    assert collect_rows(report) == [(None, 4), ("odd", 3)]


def test_top_precincts_keeps_ties_and_drops_areas_without_station(spark, data_dir):
    assert collect_rows(rankings.top_precincts(spark, data_dir)) == [
        (None, "NORTH", 100.0, 1),
        *TIED_RANKINGS_2019,
        (2020, "NORTH", 100.0, 1),
        (2020, "SOUTH", TWO_THIRDS_PERCENT, 3),
    ]


def test_ranks_and_open_statuses_are_configurable(spark, data_dir):
    report = rankings.top_precincts(spark, data_dir, ranks=1, open_statuses=["Closed"])
    assert collect_rows(report.filter("year = 2020")) == [(2020, "EAST", 100.0, 1)]


def test_sql_report_counts_null_status_as_open(spark, data_dir):
    assert collect_rows(rankings.top_precincts_sql(spark, data_dir)) == [
        *TIED_RANKINGS_2019,
        (2020, "SOUTH", TWO_THIRDS_PERCENT, 2),
        (2020, "NORTH", 50.0, 3),
    ]


def test_custom_sql_can_reference_tables_by_name(spark, data_dir):
    query = "SELECT count(*) FROM incidents JOIN stations ON prec = area"
    assert collect_rows(rankings.top_precincts_sql(spark, data_dir, query=query)) == [
        (11,)
    ]


def test_top_precincts_exact_breaks_ties_and_labels_unknown_areas(spark, data_dir):
    assert collect_rows(rankings.top_precincts_exact(spark, data_dir)) == [
        (2019, "NORTH", 100.0, 1),
        (2019, "SOUTH", 100.0, 2),
        (2019, "EAST", 100.0, 3),
        (2020, "NORTH", 100.0, 1),
        (2020, "Unknown", 100.0, 2),
        (2020, "SOUTH", TWO_THIRDS_PERCENT, 3),
    ]
    assert rankings.top_precincts_exact(spark, data_dir, places=1).count() == 2


def test_unpadded_dates_are_parsed_only_when_enabled(spark, data_folder):
    data_dir = data_folder(
        incidents_old=[incident(date_occ="3/7/2014 9:30:00 PM"), incident()]
    )
    strict = rankings.top_precincts_exact(spark, data_dir)
    lenient = rankings.top_precincts_exact(spark, data_dir, unpadded_dates=True)
    assert collect_rows(strict.select("year")) == [(2020,)]
    assert collect_rows(lenient.select("year")) == [(2014,), (2020,)]


def test_income_is_zero_without_population_and_null_for_other_missing_inputs(
    spark, data_dir
):
    report = income.income_per_capita(
        spark,
        "unused",
        population_path=table_path(data_dir, "zip_population"),
        income_path=table_path(data_dir, "zip_income"),
    )
    assert_same_rows(report, [(1, 10_000.0), (2, 0.0), (3, None), (4, 0.0), (5, None)])


def test_filled_income_has_no_nulls_and_is_sorted_by_zip_code(spark, data_dir):
    report = income.income_per_capita_filled(spark, data_dir)
    assert collect_rows(report) == [
        (1, 10_000.0),
        (2, 0.0),
        (3, 0.0),
        (4, 0.0),
        (5, 0.0),
    ]


def test_incident_is_counted_once_per_weapon_code(spark, data_dir):
    assert collect_rows(weapon_incident_distances(spark, data_dir)) == WEAPON_REPORT
    assert collect_rows(weapon_incident_distances(spark, data_dir, words=["RAN"])) == [
        ("EAST", 2, 0.0)
    ]


def test_reports_accept_source_headers_and_extra_columns(spark, data_dir, out_dir):
    for name in ("incidents_old", "incidents_new", "stations", "mo_lines"):
        headers = SOURCE_HEADERS | (
            {"area": "AREA "} if name == "incidents_old" else {}
        )
        df = read_table(spark, data_dir, name).withColumnsRenamed(headers)
        df.select(lit(0).alias("Part 1-2"), "*").write.parquet(
            table_path(out_dir, name)
        )
    assert collect_rows(weapon_incident_distances(spark, out_dir)) == WEAPON_REPORT
    assert collect_rows(age_groups.assaults_by_age_group(spark, out_dir)) == AGE_REPORT
