"""Test jobs against hand-computed results for ties, nulls and boundaries, using synthetic data."""

import math
from datetime import datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blotter.catalog import JOBS
from blotter.functions.geo import haversine_km
from tests.compare import assert_same_rows, collect_rows
from tests.tables import after_start, file_lines, incident, source_time, update

CLOSED, OPEN = "Arrest Made", "UNK"
KM_PER_DEGREE = 6371 * math.pi / 180


def make_incidents_with_statuses(year, area, *statuses, **overrides):
    occurred_at = source_time(datetime(year, 6, 1)) if year else "soon"
    return [
        incident(date_occ=occurred_at, area=area, status_desc=status, **overrides)
        for status in statuses
    ]


def make_incidents_with_mo_codes(*code_lists, **overrides):
    return [
        incident(n, mocodes=codes, **overrides)
        for n, codes in enumerate(code_lists, start=1)
    ]


def assert_job_output(spark, job_name, data_dir, expected):
    assert_same_rows(JOBS[job_name](spark, data_dir), expected)


def test_league_table_and_rates_by_year(spark, data_folder):
    rows = make_incidents_with_statuses(
        2020, 3, CLOSED, OPEN
    ) + make_incidents_with_statuses(2020, 2, None, CLOSED, OPEN, OPEN)
    rows += make_incidents_with_statuses(2020, 10, OPEN)
    rows += (
        make_incidents_with_statuses(2020, None, CLOSED, OPEN)
        + make_incidents_with_statuses(None, 3, CLOSED)
        + make_incidents_with_statuses(2021, 3, "unk")
    )
    data_dir = data_folder(incidents_old=rows)
    expected_rankings = [
        (2020, 2, 4, 2, 50.0, 1, 1, 25.0, 2),
        (2020, 3, 2, 1, 50.0, 1, 2, 50.0, 1),
        (2020, 10, 1, 0, 0.0, 3, 3, 0.0, 3),
        (2021, 3, 1, 1, 100.0, 1, 1, 100.0, 1),
    ]
    assert_job_output(spark, "precinct_league_table", data_dir, expected_rankings)
    expected_rates = [(2020, 4, "2:2/4,3:1/2,null:1/2,10:0/1"), (2021, 1, "3:1/1")]
    assert_job_output(spark, "precinct_rates_by_year", data_dir, expected_rates)


def test_closure_cube_distinguishes_subtotals_from_null_keys(spark, data_folder):
    rows = make_incidents_with_statuses(
        2020, None, CLOSED, crime_desc="A"
    ) + make_incidents_with_statuses(None, None, OPEN, crime_desc="A")
    expected = []
    for grouping_id, offence in enumerate(["A", None, "A", None]):
        expected += [
            (grouping_id, 2020, None, offence, 1, 1, 100.0),
            (grouping_id, None, None, offence, 1, 0, 0.0),
            (grouping_id + 4, None, None, offence, 2, 1, 50.0),
        ]
    assert_job_output(spark, "closure_cube", data_folder(incidents_new=rows), expected)


def test_closure_rate_change_requires_consecutive_years(spark, data_folder):
    rows = make_incidents_with_statuses(2016, 1, CLOSED) + make_incidents_with_statuses(
        2017, 1, CLOSED, OPEN, OPEN, OPEN
    )
    rows += make_incidents_with_statuses(2019, 1, CLOSED)
    expected = [
        (1, 2016, 1, 100.0, None, 100.0),
        (1, 2017, 4, 25.0, -75.0, 40.0),
        (1, 2019, 1, 100.0, None, 40.0),
    ]
    assert_job_output(
        spark,
        "closure_rate_change",
        data_folder(
            incidents_old=rows + make_incidents_with_statuses(2018, None, OPEN)
        ),
        expected,
    )


def test_closures_are_adjusted_for_offence_mix(spark, data_folder):
    rows = make_incidents_with_statuses(
        2020, 1, CLOSED, crime_desc=None
    ) + make_incidents_with_statuses(2020, 2, OPEN, OPEN, CLOSED, crime_desc=None)
    rows += make_incidents_with_statuses(
        2020, 3, OPEN, crime_desc="B"
    ) + make_incidents_with_statuses(2020, None, CLOSED, crime_desc="B")
    expected = [
        (2020, 1, 1, 1, 0.5, 2.0),
        (2020, 2, 3, 1, 1.5, 2 / 3),
        (2020, 3, 1, 0, 0.0, None),
    ]
    assert_job_output(
        spark, "offence_adjusted_closure", data_folder(incidents_old=rows), expected
    )


def test_status_history_and_transitions(spark, data_folder):
    days = [after_start(days=n) for n in range(9)]
    updates = [
        update(5, 1, days[4], withdrawn=True, status_desc=None),
        update(4, 1, days[4], status_desc=OPEN),
        *[update(2, 1, days[1])] * 2,
        update(3, 1, days[0]),
        *(
            update(10 + n, 2, days[2 * n], status_desc=s)
            for n, s in enumerate([CLOSED, OPEN, None])
        ),
    ]
    data_dir = data_folder(case_updates=updates)
    expected_history = [
        (1, 1, CLOSED, False, days[0], days[4], 2),
        (1, 2, OPEN, False, days[4], days[4], 1),
        (1, 3, None, True, days[4], None, 1),
        (2, 1, CLOSED, False, days[0], days[2], 1),
        (2, 2, OPEN, False, days[2], days[4], 1),
        (2, 3, None, False, days[4], None, 1),
    ]
    assert_job_output(spark, "case_status_history", data_dir, expected_history)
    expected_transitions = [
        (CLOSED, OPEN, 2, 3.0, 1.0),
        (OPEN, "Withdrawn", 1, 0.0, 0.5),
        (OPEN, None, 1, 2.0, 0.5),
    ]
    assert_job_output(spark, "status_transitions", data_dir, expected_transitions)


def test_as_of_rates_use_inclusive_cutoff_and_stop_at_latest_update(spark, data_folder):
    updates = [
        update(1, 1, after_start(days=30)),
        update(2, 2, after_start(days=30, seconds=1), status_desc=None),
        update(3, 3, after_start(days=90)),
        update(4, 3, after_start(days=90), withdrawn=True),
    ]
    rows = [*map(incident, (1, 2, 3, 4)), incident(5, date_rptd=None)]
    expected = [(1, 30, 4, 1, 25.0), (1, 90, 3, 2, 200 / 3)]
    assert_job_output(
        spark,
        "closure_rates_as_of",
        data_folder(incidents_old=rows, case_updates=updates),
        expected,
    )


def test_reporting_delay_percentiles_are_discrete(spark, data_folder):
    delays = (-1, 0, 1, 2, 3, 4, 5, 6, 7, 60, 61)
    rows = [
        incident(crime_desc=None, date_occ=source_time(after_start(days=-d, hours=23)))
        for d in delays
    ]
    assert_job_output(
        spark,
        "reporting_delay_percentiles",
        data_folder(incidents_old=rows),
        [(None, 10, 4, 60, 61, 61, 1)],
    )


def test_weekday_hour_profile_starts_at_monday_midnight(spark, data_folder):
    timestamps = [
        "03/01/2020 11:59:59 PM",
        "03/02/2020 12:00:00 AM",
        "03/02/2020 12:30:00 PM",
    ]
    rows = [incident(date_occ=timestamp) for timestamp in timestamps] + [
        incident(date_occ=timestamps[0], crime_desc=None)
    ]
    profile_df = JOBS["weekday_hour_profile"](
        spark, data_folder(incidents_old=[*rows, incident(area=None)])
    )
    expected_nonzero = [
        (1, 7, 23, 2, 1, 0.5),
        (1, 1, 0, 1, 1, 0.25),
        (1, 1, 12, 1, 1, 0.25),
    ]
    assert_same_rows(profile_df.filter("incident_count > 0"), expected_nonzero)
    assert profile_df.count() == 168


def test_age_group_boundaries(spark, data_folder):
    rows = [
        incident(crime_desc="A", victim_age=age)
        for age in (17, 18, 24, 25, 64, 65, 0, -1)
    ]
    data_dir = data_folder(
        incidents_old=[*rows, incident(crime_desc=None, victim_age=None)]
    )
    expected = [("A", 1, 2, 2, 1, 2, 8, 24.5), (None, 0, 0, 0, 0, 1, 1, None)]
    assert_job_output(spark, "age_groups_by_offence", data_dir, expected)


def census_data_dir(data_folder):
    """Write test data with per capita incomes of 10, 30 (max over duplicate rows), 30 and null."""
    return data_folder(
        zip_population=[
            (1, 100, 10, None),
            (2, 300, 10, None),
            (2, 50, 30, None),
            (3, 10, 1, None),
        ]
        + [(4, 500, 5, None), (5, 0, 5, None), (None, 9, 9, None)],
        zip_income=[
            (1, "Hill", "$100"),
            (2, "Hill", " 300 "),
            (3, None, "$300.00"),
            (4, "Hill", "---"),
        ]
        + [(5, "Hill", "$9"), (None, "Hill", "$9")],
        incidents_old=make_incidents_with_statuses(2020, 1, CLOSED, OPEN, zip_code=2)
        + make_incidents_with_statuses(2020, 1, OPEN, zip_code=2, crime_desc="THEFT")
        + make_incidents_with_statuses(2020, 1, OPEN, zip_code=5),
    )


def test_census_jobs_handle_duplicates_missing_values_and_ties(spark, data_folder):
    data_dir = census_data_dir(data_folder)
    expected_richest = [(1, 2, 180.0), (2, 3, 30.0), (3, 1, 10.0), (4, 2, 10.0)]
    assert collect_rows(JOBS["richest_zip_codes"](spark, data_dir)) == expected_richest
    expected_rates = [
        (1, 100, 10.0, 0, 0, 0.0),
        (2, 300, 30.0, 3, 2, 10.0),
        (3, 10, 30.0, 0, 0, 0.0),
        (4, 500, None, 0, 0, 0.0),
    ]
    assert_job_output(spark, "zip_crime_rates", data_dir, expected_rates)
    expected_deciles = [
        (1, 1, 100, 0, 0.0, None),
        (4, 1, 300, 3, 10.0, 100 / 3),
        (7, 1, 10, 0, 0.0, None),
    ]
    assert_job_output(spark, "crime_by_income_decile", data_dir, expected_deciles)
    gini = 2 * 100 * 300 * 20 / (2 * 400**2 * 25)
    expected_inequality = [("Hill", 2, 400, 25.0, gini), (None, 1, 10, 30.0, 0.0)]
    assert_job_output(
        spark, "community_income_inequality", data_dir, expected_inequality
    )


def test_mo_code_pairs_count_each_incident_once(spark, data_folder):
    data_dir = data_folder(
        incidents_old=make_incidents_with_mo_codes(
            "B A A", "A  B C", "A", "C", " ", None
        )
    )
    expected = [
        ("A", "B", 2, 3, 2, 4 / 3),
        ("A", "C", 1, 3, 2, 2 / 3),
        ("B", "C", 1, 2, 2, 1.0),
    ]
    assert_job_output(spark, "mo_code_pairs", data_dir, expected)


def test_each_mo_code_token_uses_last_matching_description(spark, data_folder):
    lookup_lines = [(1, "A old"), (2, "A  new"), (3, "B text"), (4, "B"), (5, " blank")]
    data_dir = data_folder(
        incidents_old=make_incidents_with_mo_codes("A  B A", "X", None),
        mo_lines=lookup_lines,
    )
    expected = [
        (1, 1, "A", " new"),
        (1, 2, "", "blank"),
        (1, 3, "B", None),
        (1, 4, "A", " new"),
        (2, 1, "X", "Unknown"),
    ]
    assert_job_output(spark, "incident_mo_codes", data_dir, expected)


def test_top_mo_codes_keep_ties_and_compute_share_over_all_incidents(
    spark, data_folder
):
    rows = make_incidents_with_mo_codes(
        "A A B C D E", "A B C D", "A B", None, crime_desc="T"
    )
    rows += make_incidents_with_mo_codes("E", crime_desc=None)
    data_dir = data_folder(incidents_old=rows, mo_lines=[(1, "A first"), (2, "A")])
    expected = [("T", "A", "first", 3, 0.75, 1), ("T", "B", "Unknown", 3, 0.75, 1)]
    expected += [("T", code, "Unknown", 2, 0.5, 3) for code in "CD"]
    assert_job_output(spark, "top_mo_codes_by_offence", data_dir, expected)


def test_weapon_share_counts_distinct_codes(spark, data_folder):
    lookup_lines = [(1, "A Begun"), (2, "A GUN"), (3, "B weapon"), (4, "gun")]
    rows = make_incidents_with_mo_codes(
        "A A", "A B", "gun", None, area=None
    ) + make_incidents_with_mo_codes("A", date_occ=None)
    data_dir = data_folder(incidents_old=rows, mo_lines=lookup_lines)
    assert_job_output(
        spark, "weapon_share_by_year", data_dir, [(2020, None, 4, 2, 1, 50.0)]
    )


def test_station_distances_and_nearest_station_distance_bands(spark, data_folder):
    stations = [
        (1, "MAIN", 10.0, 10.0),
        (1, "ANNEX", 10.0, 11.0),
        (1, None, None, None),
    ]
    rows = [
        incident(1),
        incident(2, lat=-10.0, lon=-170.0),
        incident(3, lat=0.0),
        incident(4, area=2),
    ]
    distances_df = JOBS["incident_station_distances"](
        spark, data_folder(incidents_old=rows, stations=stations)
    )
    assert_same_rows(
        distances_df.select(
            "report_no",
            "division",
            F.round(distances_df.distance_km / KM_PER_DEGREE, 5),
        ),
        [
            (1, "MAIN", 0.0),
            (1, "ANNEX", 1.0),
            (1, None, None),
            (2, "MAIN", 180.0),
            (2, "ANNEX", 179.0),
            (2, None, None),
        ],
    )
    rows = [
        incident(lat=11 + km / KM_PER_DEGREE, status_desc=s)
        for km, s in [(0, OPEN), (0.999, None), (1.001, OPEN), (500, CLOSED)]
    ]
    data_dir = data_folder(incidents_old=[*rows, incident(lat=91.0)], stations=stations)
    expected_bands = [
        (0, 2, 1, 50.0, 0.5),
        (1, 1, 0, 0.0, 0.75),
        (10, 1, 1, 100.0, 1.0),
    ]
    assert_job_output(spark, "closure_by_distance_band", data_dir, expected_bands)


def test_haversine_returns_null_for_non_finite_coordinates(spark):
    distance_cols = (
        haversine_km(*map(lit, (lat, 1.0, 2.0, 3.0))) for lat in (math.nan, math.inf)
    )
    assert collect_rows(spark.range(1).select(*distance_cols)) == [(None, None)]


def test_missing_coordinates_are_imputed_with_mode_per_address(spark, data_folder):
    geocoded_rows = [
        incident(9, address="é st", lat=lat, lon=lon)
        for lat, lon in [(2, 5), (2, 4), (3, 1)] * 2 + [(1, 1)]
    ]
    rows_to_impute = [
        incident(1, address=" É  ST ", lat=0.0),
        incident(2, address=" ", lat=None),
        incident(3, lon=181.0),
    ]
    data_dir = data_folder(
        incidents_old=[*geocoded_rows, incident(8, address=None)],
        incidents_new=rows_to_impute,
    )
    expected = [
        (1, "É ST", 2.0, 4.0, 2),
        (2, None, None, None, 0),
        (3, "1 MAIN ST", None, None, 0),
    ]
    assert_job_output(spark, "fill_missing_coordinates", data_dir, expected)


def test_quality_report_counts_rule_violations_per_era(spark, data_folder):
    data_dir = data_folder(
        incidents_old=[
            incident(1, mocodes="A"),
            incident(2, mocodes=" ", status_desc=" unk", victim_age=0),
        ],
        incidents_new=[{"report_no": 1}],
        stations=[(1, "N", None, None), (None, "X", None, None)],
    )
    rules = "bad_date no_station no_offence no_status no_position "
    rules += "no_age no_codes repeated_report missed_open"
    expected = [
        ("incidents_old", rule, int(n > 4), 2) for n, rule in enumerate(rules.split())
    ]
    expected += [
        ("incidents_new", rule, int(n < 8), 1) for n, rule in enumerate(rules.split())
    ]
    assert_job_output(spark, "incident_quality_report", data_dir, expected)


def test_join_key_audit_reports_first_issue_per_key(spark, data_folder):
    data_dir = data_folder(
        incidents_old=make_incidents_with_mo_codes("A A ", "B")
        + [incident(area=None), incident(area=7)],
        stations=[(1, "N", None, None), (2, "S", None, None), (2, "S", None, None)],
        mo_lines=[(1, "A x"), (2, "B"), (3, "B y")],
        zip_population=[(5, 1, 1, None)] * 2,
        zip_income=[(5, None, None), (None, None, None)],
    )
    expected = [
        ("area", None, "null_key", 1, 0),
        ("area", "7", "left_only", 1, 0),
        ("area", "2", "right_only", 0, 2),
        ("mo_code", "", "left_only", 1, 0),
        ("mo_code", "B", "repeated", 1, 2),
        ("zip_code", "5", "repeated", 2, 1),
        ("zip_code", None, "null_key", 0, 1),
    ]
    assert_job_output(spark, "join_key_audit", data_dir, expected)


def test_era_drift_is_total_variation_distance(spark, data_folder):
    data_dir = data_folder(
        incidents_old=[incident()] * 3 + [incident(area=None)],
        incidents_new=[incident(victim_age=-1)],
    )
    expected = [
        ("crime_desc", "AGGRAVATED ASSAULT", 4, 1, 1.0, 1.0, 0.0),
        ("status_desc", "Invest Cont", 4, 1, 1.0, 1.0, 0.0),
        ("area", "1", 3, 1, 0.75, 1.0, 0.25),
        ("area", None, 1, 0, 0.25, 0.0, 0.25),
        ("victim_age", "30", 4, 0, 1.0, 0.0, 1.0),
        ("victim_age", "-1", 0, 1, 0.0, 1.0, 1.0),
    ]
    assert_job_output(spark, "era_drift", data_dir, expected)


def test_csv_schema_inference_uses_all_rows(spark, data_folder):
    lines = ["", 'A ,"B,b",C,D', "07,1,2,,surplus", "-3,1e3, 4", "+5"]
    expected = [
        ("f", 1, "A ", "integer", 3, 0),
        ("f", 2, "B,b", "double", 2, 0),
        ("f", 3, "C", "string", 2, 1),
        ("f", 4, "D", "string", 0, 0),
    ]
    assert_job_output(
        spark,
        "infer_csv_schemas",
        data_folder(csv_lines=file_lines("stations", "f", lines)),
        expected,
    )


def test_text_repairs_are_suggested_only_for_unambiguous_values(spark, data_folder):
    date_repairs = {
        "1/3/2013 2:05:00 pm": "01/03/2013 02:05:00 PM",
        "01/03/2013 14:00:00 PM": "01/03/2013 02:00:00 PM",
        "01/03/2013 00:30:00 AM": "01/03/2013 12:30:00 AM",
        "2013-01-03T23:59:59": "01/03/2013 11:59:59 PM",
        "1/3/2013": "01/03/2013 12:00:00 AM",
    }
    unrepairable_dates = ["01/03/2013 14:00:00 AM", "02/30/2013 01:00:00 AM", None]
    rows = [
        incident(date_occ=raw_date) for raw_date in [*date_repairs, *unrepairable_dates]
    ]
    rows += [
        incident(2, mocodes=" 344,0100  12345", status_desc="INVEST CONT "),
        incident(3, mocodes="0100"),
    ]
    expected = [(1, "date_occ", *repair) for repair in date_repairs.items()]
    expected += [
        (2, "mocodes", " 344,0100  12345", "0344 0100 12345"),
        (2, "status_desc", "INVEST CONT ", "Invest Cont"),
    ]
    assert_job_output(
        spark, "suggest_text_repairs", data_folder(incidents_old=rows), expected
    )


def test_position_repairs_fix_swapped_coordinates_and_sign_errors(spark, data_folder):
    coordinates = [
        (40.1, -100.0),
        (-100.0, 40.0),
        (-40.1, -100.0),
        (41.0, -100.0),
        (0.0, 0.0),
    ]
    rows = [incident(n, lat=lat, lon=lon) for n, (lat, lon) in enumerate(coordinates)]
    data_dir = data_folder(incidents_old=rows, stations=[(1, "N", -100.0, 40.0)])
    repairs_df = JOBS["suggest_position_repairs"](spark, data_dir).drop(
        "area", "lat", "lon", "distance_km"
    )
    assert_same_rows(
        repairs_df,
        [
            (1, 40.0, -100.0, 0.0),
            (2, 40.1, -100.0, KM_PER_DEGREE / 10),
            (3, None, None, None),
        ],
    )
