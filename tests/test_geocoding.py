"""Tests that nearest-neighbour search is exact on every code path and efficient on dense data."""

import numpy as np

from blotter.plans.places.geocoding import reverse_geocode_incidents
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.costs import task_costs
from tests.tables import incident

DEGREES_PER_METRE = 1 / 111_195
STATIONS = [(1, "S", None, None)]


def make_scattered_incidents(count, extent_metres, north=0, **values):
    offsets = (
        np.random.default_rng(count).uniform(0, extent_metres, (count, 2)).tolist()
    )
    return [
        incident(
            n,
            lat=10 + (north + y) * DEGREES_PER_METRE,
            lon=10 + x * DEGREES_PER_METRE,
            zip_code=n % 5,
        )
        | values
        for n, (y, x) in enumerate(offsets)
    ]


def test_geocoding_dense_data_shuffles_few_bytes_per_incident(
    spark, data_folder, tmp_path
):
    rows = make_scattered_incidents(18_000, 1000) + make_scattered_incidents(
        2000, 1000, zip_code=None
    )
    data_dir = data_folder(incidents_old=rows, stations=STATIONS)
    with task_costs(spark, tmp_path) as metrics:
        assert len(collect_rows(reverse_geocode_incidents(spark, data_dir))) == 2000
    assert metrics["moved"] / len(rows) < 300


def test_votes_are_exact_in_dense_clusters_and_at_or_beyond_search_radius(
    spark, data_folder
):
    donors = make_scattered_incidents(3000, 10) + make_scattered_incidents(400, 3000)
    recipients = make_scattered_incidents(
        30, 60, zip_code=None
    ) + make_scattered_incidents(200, 4000, zip_code=None)
    for north, radius in ((10_000, 20), (20_000, 160)):
        recipients += make_scattered_incidents(1, 0, north, zip_code=None)
        donors += make_scattered_incidents(1, 0, north + radius - 0.3)
        donors += make_scattered_incidents(2, 0, north + radius + 0.5, zip_code=9)
    data_dir = data_folder(
        incidents_old=donors, incidents_new=recipients, stations=STATIONS
    )
    result_df = reverse_geocode_incidents(spark, data_dir)
    assert_matches_sql(result_df, reverse_geocode_incidents, data_dir)


def test_outlier_missing_area_and_zip_code_requires_few_scans(
    spark, data_folder, tmp_path
):
    rows = make_scattered_incidents(10_000, 10_000) + make_scattered_incidents(
        1, 0, north=50_000, area=None, zip_code=None
    )
    data_dir = data_folder(incidents_old=rows, stations=STATIONS)
    with task_costs(spark, tmp_path) as metrics:
        result_df = reverse_geocode_incidents(spark, data_dir)
        assert_matches_sql(result_df, reverse_geocode_incidents, data_dir)
    assert metrics["read"] / len(rows) < 9


def test_donor_votes_only_for_columns_with_valid_values(spark, data_folder):
    rows = []
    for north, step in ((0, 5), (10_000, 50), (100_000, 5000)):
        values = [(None, None), (None, None), (1, None), (90, 7), (2, 8)]
        rows += [
            incident(
                area=area,
                zip_code=zip_code,
                lat=10 + (north + max(n - 1, 0) * step) * DEGREES_PER_METRE,
            )
            for n, (area, zip_code) in enumerate(values)
        ]
    data_dir = data_folder(
        incidents_old=rows, stations=[*STATIONS, (2, "T", None, None)]
    )
    result_df = reverse_geocode_incidents(spark, data_dir)
    assert_matches_sql(result_df, reverse_geocode_incidents, data_dir)


def test_value_is_unchanged_without_donor_or_valid_location(
    spark, data_folder, out_dir
):
    rows = [incident(1, area=90, zip_code=None)] * 2 + [
        incident(2, area=None, zip_code=7)
    ]
    rows += [incident(3, zip_code=None, lat=lat) for lat in (None, 0.0, 91.0)]
    data_dir = data_folder(incidents_old=rows, stations=[(None, "S", None, None)])
    assert_same_rows(
        reverse_geocode_incidents(spark, data_dir, out_dir=out_dir),
        [(1, "area", 90, None, None, 0), (1, "zip_code", None, 7, 0.0, 1)] * 2
        + [(2, "area", None, None, None, 0)],
    )
    rows[:2] = [incident(1, area=90, zip_code=7)] * 2
    stored_df = spark.read.parquet(f"{out_dir}/incidents")
    assert_same_rows(stored_df, [tuple(row.values()) for row in rows])


def test_outliers_are_resolved_in_few_stages_and_joined_once(
    spark, data_folder, tmp_path
):
    overrides = ({"area": None}, {"zip_code": None}, {"area": 90, "zip_code": None})
    outliers = [
        row
        for override in overrides
        for row in make_scattered_incidents(1, 0, north=-50_000, **override)
    ]
    data_dir = data_folder(
        incidents_old=make_scattered_incidents(5000, 1000) + outliers * 2,
        stations=STATIONS,
    )
    with task_costs(spark, tmp_path) as metrics:
        result_df = reverse_geocode_incidents(spark, data_dir)
        assert_matches_sql(result_df, reverse_geocode_incidents, data_dir)
    assert metrics["stages"] < 75
    assert "Join" not in get_physical_plan(result_df)
