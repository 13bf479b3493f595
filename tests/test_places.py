"""Tests for spatial jobs on layouts where a single wrong link or count changes the result."""

import random

import numpy as np
import pytest

from blotter.plans.codes.weapons import weapon_incidents_by_nearest_station
from blotter.plans.places.geocoding import reverse_geocode_incidents
from blotter.plans.places.hotspots import grid_hotspots, hotspot_regions
from blotter.plans.places.repeats import near_repeat_incidents
from blotter.plans.places.series import linked_case_series
from tests.brute_force import great_circle_km
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import after_start, incident, source_time, write_tables


def make_incident_clusters(seed):
    """Generate small, well-separated clusters that vary in density, time span and MO codes."""
    rng = random.Random(seed)
    rows = []
    for cluster_id in range(60):
        lat, lon = rng.uniform(-80, 80), rng.choice([179.999, rng.uniform(-180, 180)])
        spread, half_weeks = rng.choice([0, 0.002, 0.006]), rng.choice([2, 12, 60])
        coordinates = [
            (rng.gauss(lat, spread), (rng.gauss(lon, spread) + 180) % 360 - 180)
            for _ in range(rng.choice([2, 30]))
        ]
        codes = [f"{code:04}" for code in range(rng.choice([5, 8, 14]))]
        for _ in range(30):
            time = after_start(
                hours=84 * rng.randrange(half_weeks), seconds=rng.choice([0, 0, 1])
            )
            rows.append(
                incident(
                    100 * cluster_id + rng.randrange(100),
                    date_occ=source_time(time),
                    mocodes=" ".join(rng.sample(codes, rng.randint(2, 5))),
                    **dict(zip(("lat", "lon"), rng.choice(coordinates))),
                )
            )
    return rows


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        3,
        incidents_new=make_incident_clusters(seed=1),
    )


@pytest.mark.parametrize("job", [near_repeat_incidents, linked_case_series])
def test_dense_cluster_optimizations_match_brute_force(any_spark, crowded_dir, job):
    assert_matches_sql(job(any_spark, crowded_dir), job, crowded_dir)


def make_incident_cluster(count, side_metres, start=0, lat=10.0):
    """Generate incidents one second apart, uniformly distributed over a square."""
    offsets = (
        np.random.default_rng(start)
        .uniform(0, side_metres / 111_195, (count, 2))
        .tolist()
    )
    return [
        incident(
            n, date_occ=source_time(after_start(seconds=n)), mocodes=f"A B C {n % 7}"
        )
        | {"lat": lat + lat_offset, "lon": 10 + lon_offset}
        for n, (lat_offset, lon_offset) in enumerate(offsets, start)
    ]


@pytest.mark.parametrize("metres", [0, 150])
def test_dense_location_avoids_pairwise_comparison(spark, data_folder, metres):
    # Enumerating all pairs of these incidents would produce 1.8 billion rows.
    count = 60_000
    data_dir = data_folder(incidents_old=make_incident_cluster(count, metres))
    repeats = near_repeat_incidents(spark, data_dir).drop("occurred_at")
    assert_same_rows(repeats, [(n, n, n - 1) for n in range(1, count)])
    assert_same_rows(
        linked_case_series(spark, data_dir), [(n, 0, count) for n in range(count)]
    )


def test_counts_are_exact_for_cluster_wider_than_search_radius(spark, data_folder):
    rows = make_incident_cluster(4000, 600)
    lat, lon = (np.array([row[axis] for row in rows]) for axis in ("lat", "lon"))
    masks = (
        great_circle_km(lat[:n], lon[:n], lat[n], lon[n]) <= 0.25
        for n in range(len(rows))
    )
    predecessors = [np.flatnonzero(within_radius).tolist() for within_radius in masks]
    assert_same_rows(
        near_repeat_incidents(spark, data_folder(incidents_old=rows)).drop(
            "occurred_at"
        ),
        [
            (n, len(reports), reports[-1])
            for n, reports in enumerate(predecessors)
            if reports
        ],
    )


@pytest.mark.parametrize(("gap_metres", "series"), [(499, 1), (500.1, 2)])
def test_clusters_are_linked_only_if_closest_pair_is_within_radius(
    spark, data_folder, gap_metres, series
):
    rows = make_incident_cluster(3000, 100) + make_incident_cluster(
        3000, 100, start=3000, lat=10 + (100 + gap_metres) / 111_195
    )
    series_df = linked_case_series(spark, data_folder(incidents_old=rows))
    assert collect_rows(series_df.select("series_size").distinct()) == [
        (6000 // series,)
    ]


def test_reverse_geocoding_uses_nearest_neighbours_at_any_distance(
    spark, data_folder, out_dir
):
    degrees_per_metre = 1 / 111_195
    rows = [
        incident(1, area=90, zip_code=None),
        incident(2, area=2, zip_code=7, lat=11.0),
        incident(3, area=1, zip_code=8, lat=11 + 0.9 * degrees_per_metre),
        incident(4, area=None, zip_code=8, lat=11 + 0.9 * degrees_per_metre),
        *[incident(5, area=2, zip_code=9, lat=11 + 2 * degrees_per_metre)] * 3,
        incident(6, area=None, lat=0.0),
    ]
    data_dir = data_folder(
        incidents_old=rows, stations=[(n, "S", None, None) for n in (1, 2, 2)]
    )
    km_per_degree = 6371 * np.pi / 180
    assert_same_rows(
        reverse_geocode_incidents(spark, data_dir, out_dir=out_dir),
        [
            (1, "area", 90, 1, km_per_degree, 1),
            (1, "zip_code", None, 8, km_per_degree, 2),
            (4, "area", None, 1, 0.0, 1),
        ],
    )
    rows[0] |= {"area": 1, "zip_code": 8}
    rows[3] |= {"area": 1}
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/incidents"),
        [tuple(row.values()) for row in rows],
    )


def make_incident_in_cell(y, x):
    return incident(lat=(y + 0.5) / 100, lon=(x + 0.5) / 100)


def test_long_chain_of_diagonally_adjacent_cells_is_one_region(any_spark, data_folder):
    zigzag = [(abs(x % 40 - 20) - 10, x) for x in range(-100, 100)]
    data_dir = data_folder(
        incidents_old=[make_incident_in_cell(*cell) for cell in [*zigzag, (12, 0)]]
    )
    assert_same_rows(
        hotspot_regions(any_spark, data_dir),
        [(*cell, 1, -10, -100, 200, 200) for cell in zigzag]
        + [(12, 0, 1, 12, 0, 1, 1)],
    )


@pytest.mark.parametrize(
    "cells", [[(5, 5)], [(5, 5), (9, 9)], [(5, 5), (5, 6), (5, 6)]]
)
def test_z_score_is_null_for_degenerate_grids(spark, data_folder, cells):
    scores = grid_hotspots(
        spark,
        data_folder(incidents_old=[make_incident_in_cell(*cell) for cell in cells]),
    )
    assert collect_rows(scores.select("z_score")) == [(None,)] * len(set(cells))


def test_nearest_station_breaks_ties_by_lowest_precinct_then_name(spark, data_folder):
    station_keys = [(None, "A"), (4, "A"), (3, None), (3, "C"), (3, "B")]
    data_dir = data_folder(
        incidents_old=[
            incident(area=area, mocodes="0100 0100") for area in (3, 4, None)
        ],
        mo_lines=[(1, "0100 Gun")],
        stations=[(*key, 10.0, 11.0) for key in station_keys],
    )
    assert collect_rows(weapon_incidents_by_nearest_station(spark, data_dir)) == [
        ("B", 3, 2, 111.195)
    ]
