"""Tests for near repeats in sparse cells and at boundaries between dense and sparse cells."""

import numpy as np
import pytest

from blotter.functions.geo import km_to_chord
from blotter.operators.cells import explode_nearby_cells
from blotter.plans.places.repeats import near_repeat_incidents
from blotter.settings import MAX_PAIRWISE_CELL_EVENTS
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.costs import task_costs
from tests.tables import after_start, make_df, incident, source_time


def make_clustered_incidents(count, degrees, days, reports):
    """Generate incidents with coordinates normally distributed around a centre point."""
    rng = np.random.default_rng(count)
    coordinates = rng.normal(10, degrees, (count, 2)).tolist()
    report_day_pairs = rng.integers(0, (reports, days), (count, 2)).tolist()
    return [
        incident(
            report_no, lat=lat, lon=lon, date_occ=source_time(after_start(days=day))
        )
        for (lat, lon), (report_no, day) in zip(coordinates, report_day_pairs)
    ]


def test_sparse_incidents_have_bounded_io_per_row(spark, data_folder, tmp_path):
    rows = make_clustered_incidents(20_000, degrees=0.03, days=700, reports=10**9)
    data_dir = data_folder(incidents_old=rows)
    with task_costs(spark, tmp_path) as metrics:
        assert collect_rows(near_repeat_incidents(spark, data_dir))
    assert metrics["moved"] / len(rows) < 250


def test_predecessors_are_counted_once_across_dense_and_sparse_cells(
    spark, data_folder
):
    session = spark.newSession()
    session.conf.set(MAX_PAIRWISE_CELL_EVENTS.key, "150")
    data_dir = data_folder(
        incidents_old=make_clustered_incidents(
            2000, degrees=0.01, days=60, reports=1500
        )
    )
    assert_matches_sql(
        near_repeat_incidents(session, data_dir), near_repeat_incidents, data_dir
    )


def test_sparse_cells_are_paired_and_counted_with_one_shuffle(spark, data_folder):
    data_dir = data_folder(
        incidents_old=make_clustered_incidents(200, degrees=0.01, days=60, reports=150)
    )
    assert (
        get_physical_plan(near_repeat_incidents(spark, data_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_position_is_replicated_to_fewer_than_two_cells_on_average(spark):
    coordinates = (
        np.random.default_rng(0).uniform((-80, -180), (80, 180), (2000, 2)).tolist()
    )
    positions = make_df(spark, coordinates, "lat double, lon double")
    radius = km_to_chord(0.25)
    assert explode_nearby_cells(positions, radius, 6 * radius).count() < 2 * len(
        coordinates
    )


@pytest.mark.parametrize(
    ("lats", "lons"),
    [
        ((89.97, 90), (0, 360)),
        ((-90, -89.995), (0, 360)),
        ((-0.02, 0.02), (179.98, 180.02)),
    ],
)
def test_predecessors_are_found_across_poles_and_antimeridian(
    spark, data_folder, lats, lons
):
    coordinates = np.random.default_rng(0).uniform(*zip(lats, lons), (1500, 2)).tolist()
    rows = [
        incident(
            n,
            lat=lat,
            lon=(lon + 180) % 360 - 180,
            date_occ=source_time(after_start(hours=n)),
        )
        for n, (lat, lon) in enumerate(coordinates)
    ]
    data_dir = data_folder(incidents_old=rows)
    assert_matches_sql(
        near_repeat_incidents(spark, data_dir), near_repeat_incidents, data_dir
    )


def test_preserves_duplicate_rows_and_excludes_incomplete_rows(any_spark, data_folder):
    def make_incident_at_hour(report_no, hour, **overrides):
        return (
            incident(report_no, date_occ=source_time(after_start(hours=hour)))
            | overrides
        )

    rows = [
        make_incident_at_hour(2, 0),
        make_incident_at_hour(1, 0),
        make_incident_at_hour(1, 0),
        *[make_incident_at_hour(3, 168)] * 2,
        make_incident_at_hour(3, 169),
    ]
    missing_fields = (
        {"crime_desc": None},
        {"date_occ": None},
        {"lat": None},
        {"lon": 0.0},
    )
    rows += [
        make_incident_at_hour(n, n, **field) for field in missing_fields for n in (8, 9)
    ]
    repeats = near_repeat_incidents(any_spark, data_folder(incidents_old=rows))
    assert_same_rows(repeats, [(3, after_start(hours=168), 2, 1)] * 2)


def test_events_are_replicated_to_cells_only_after_shuffle(
    spark, data_folder, tmp_path
):
    rows = make_clustered_incidents(20_000, degrees=0.1, days=700, reports=10**9)
    repeats = near_repeat_incidents(spark, data_folder(incidents_old=rows))
    with task_costs(spark, tmp_path) as metrics:
        assert collect_rows(repeats)
    assert metrics["moved"] / len(rows) < 50
    assert (
        "_sector"
        in get_physical_plan(repeats).partition("Exchange hashpartitioning")[0]
    )
