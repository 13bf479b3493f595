"""Tests that compare sketches, samples and iterative algorithms with exact results."""

from collections import defaultdict
from math import ceil, floor

import numpy as np
import pytest

from blotter.plans.closures.audit import audit_sample
from blotter.plans.codes.combinations import approx_similar_reports
from blotter.plans.places.addresses import (
    approx_distinct_addresses,
    approx_frequent_addresses,
)
from blotter.plans.places.distances import approx_distance_percentiles
from blotter.plans.places.siting import precinct_median_sites, relocate_stations
from tests.brute_force import check_similar_sets, min_mean_distance_km, lloyd, mean_km
from tests.compare import assert_same_rows, run_reference_query, collect_rows
from tests.tables import incident, write_tables


@pytest.fixture(scope="module")
def many_dir(tmp_path_factory):
    """Write data with more distinct addresses and distances than the sketches can store exactly."""
    rng = np.random.default_rng(1)
    streets = np.concatenate(
        [np.arange(60_000), np.repeat(np.arange(200), np.arange(200))]
    )
    rows = [
        incident(
            report_no,
            address=f"{street} RD",
            area=report_no % 2,
            lat=10 + rng.exponential(0.1),
        )
        for report_no, street in enumerate(rng.permutation(streets))
    ]
    folder = tmp_path_factory.mktemp("many")
    return write_tables(
        folder, files=3, incidents_new=rows, stations=[(1, "NORTH", 10.0, 10.0)]
    )


@pytest.fixture
def scenario(request):
    return tuple(map(request.getfixturevalue, request.param.split()))


DEFAULT_SCENARIOS = ["spark sample_dir", "large_data_spark awkward_dir"]
with_default_scenarios = pytest.mark.parametrize(
    "scenario", DEFAULT_SCENARIOS, indirect=True
)
with_extended_scenarios = pytest.mark.parametrize(
    "scenario", [*DEFAULT_SCENARIOS, "spark many_dir"], indirect=True
)


@with_extended_scenarios
def test_distinct_address_counts_are_within_five_percent(scenario):
    exact = run_reference_query(
        scenario[1],
        """SELECT area, year, count(*), count(DISTINCT place) FROM incidents
           WHERE place IS NOT NULL AND area IS NOT NULL AND year IS NOT NULL
           GROUP BY CUBE (area, year)""",
    )
    actual = {
        row[:2]: row[2:] for row in collect_rows(approx_distinct_addresses(*scenario))
    }
    assert actual == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2)) for row in exact
    }


@with_extended_scenarios
def test_frequent_addresses_include_all_heavy_hitters_and_exclude_rare_values(scenario):
    sql = "SELECT place, count(*) FROM incidents WHERE place IS NOT NULL GROUP BY place"
    exact = dict(run_reference_query(scenario[1], sql))
    total = sum(exact.values())
    actual = collect_rows(approx_frequent_addresses(*scenario))
    assert {row[0] for row in actual} >= {
        address for address in exact if exact[address] >= total / 1000
    }
    for address, estimate, total_count in actual:
        assert total_count == total and exact[address] >= total / 2000
        assert abs(estimate - exact[address]) <= total / 2000


@with_extended_scenarios
def test_distance_percentile_rank_error_is_within_half_a_percent(scenario):
    sql = """SELECT division, list_sort(list(km)) FROM station_distances
             WHERE is_located AND prec = area AND km IS NOT NULL GROUP BY division"""
    exact = dict(run_reference_query(scenario[1], sql))
    actual = collect_rows(approx_distance_percentiles(*scenario))
    assert_same_rows(
        [row[:2] for row in actual], [(name, len(km)) for name, km in exact.items()]
    )
    for division, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_bound = exact[division][max(floor((quantile - 0.005) * count), 1) - 1]
            upper_bound = exact[division][
                min(ceil((quantile + 0.005) * count), count) - 1
            ]
            assert lower_bound - 1e-6 <= estimate <= upper_bound + 1e-6


@with_default_scenarios
def test_similar_reports_have_no_false_positives_or_negatives(scenario):
    sql = "SELECT report_no, flatten(list(codes)) FROM incidents GROUP BY report_no"
    code_sets = {
        report: set(codes) for report, codes in run_reference_query(scenario[1], sql)
    }
    check_similar_sets(collect_rows(approx_similar_reports(*scenario)), code_sets)


def audit_strata(data_dir):
    sql = """SELECT year, area, list_sort(list(DISTINCT report_no)) FROM incidents
             WHERE is_closed AND year IS NOT NULL AND area IS NOT NULL GROUP BY year, area"""
    return {
        (year, area): reports
        for year, area, reports in run_reference_query(data_dir, sql)
    }


@with_default_scenarios
def test_audit_samples_up_to_five_distinct_reports_per_stratum(scenario):
    strata = audit_strata(scenario[1])
    samples = defaultdict(dict)
    for year, area, draw_no, report_no, size, weight in collect_rows(
        audit_sample(*scenario)
    ):
        assert report_no in strata[year, area] and size == len(strata[year, area])
        assert weight == size / min(size, 5)
        samples[year, area][report_no] = draw_no
    assert {stratum: sorted(draws.values()) for stratum, draws in samples.items()} == {
        stratum: [1, 2, 3, 4, 5][: len(reports)] for stratum, reports in strata.items()
    }


def test_audit_sample_is_unbiased_and_deterministic_per_seed(
    spark, large_data_spark, sample_dir
):
    sample = collect_rows(audit_sample(spark, sample_dir))
    assert_same_rows(audit_sample(large_data_spark, sample_dir), sample)
    assert set(collect_rows(audit_sample(spark, sample_dir, seed=1))) != set(sample)
    strata = audit_strata(sample_dir)
    relative_ranks = [
        (strata[row[:2]].index(row[3]) + 0.5) / row[4] for row in sample if row[4] > 5
    ]
    assert np.mean(relative_ranks) == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize(
    ("scenario", "moves"),
    [
        ("spark sample_dir", 10),
        ("spark awkward_dir", 10),
        ("large_data_spark awkward_dir", 1),
    ],
    indirect=["scenario"],
)
def test_relocated_stations_match_reference_k_means(scenario, moves):
    data_dir = scenario[1]
    initial_sites = run_reference_query(
        data_dir,
        """SELECT DISTINCT station_lat, station_lon FROM stations
           WHERE station_lat + station_lon IS NOT NULL ORDER BY ALL""",
    )
    sql = """SELECT DISTINCT ON (row_id) lat, lon FROM station_distances
             WHERE is_located AND km <= 50"""
    sites, labels, km = lloyd(
        np.array(run_reference_query(data_dir, sql)), initial_sites, moves
    )
    km_by_site = [km[labels == index] for index in range(len(initial_sites))]
    assert_same_rows(
        relocate_stations(*scenario, moves=moves),
        [
            (
                index + 1,
                *initial,
                *site,
                len(site_km),
                float(site_km.mean()) if len(site_km) else None,
            )
            for index, (initial, site, site_km) in enumerate(
                zip(initial_sites, sites.tolist(), km_by_site)
            )
        ],
    )


@with_default_scenarios
def test_median_sites_are_within_tolerance_of_brute_force_optimum(scenario):
    sql = """SELECT area, list([lat, lon]), avg(km) FROM (
                 SELECT * FROM station_distances WHERE is_located AND prec = area AND km IS NOT NULL
                 WINDOW own AS (PARTITION BY row_id ORDER BY station_lat, station_lon)
                 QUALIFY row_number() OVER own = 1
             ) WHERE km <= 50 GROUP BY area"""
    exact = {area: rest for area, *rest in run_reference_query(scenario[1], sql)}
    actual = collect_rows(precinct_median_sites(*scenario))
    assert sorted(row[0] for row in actual) == sorted(exact)
    for area, count, station_km, lat, lon, best_km in actual:
        points, exact_station_km = exact[area]
        assert (count, station_km) == (len(points), pytest.approx(exact_station_km))
        assert best_km == pytest.approx(mean_km(points, lat, lon))
        assert best_km <= min_mean_distance_km(points) * 1.001 + 0.001
