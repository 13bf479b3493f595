"""Tests for holdout accuracy, data leakage and model persistence."""

import random
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from blotter.crosscheck import get_duckdb_sql
from blotter.models.closure import predict_case_closure
from blotter.models.forecast import forecast_monthly_incidents
from blotter.models.missing_income import estimate_zip_income
from blotter.models.offence import predict_offence_from_codes
from blotter.models.themes import mo_themes
from blotter.plans.codes.combinations import mo_code_pairs
from blotter.plans.timing.nowcast import nowcast_recent_months
from blotter.schemas import INCIDENT_DATASETS
from blotter.sources.tables import read_table, table_path
from tests.compare import (
    assert_same_rows,
    duckdb_rows,
    run_reference_query,
    collect_rows,
)
from tests.tables import incident, source_time


def copy_with_modified_incidents(spark, data_dir, out_dir, **columns):
    old_df, new_df = (
        read_table(spark, data_dir, dataset) for dataset in INCIDENT_DATASETS
    )
    for dataset, df in zip(INCIDENT_DATASETS, (old_df, new_df.withColumns(columns))):
        df.write.parquet(table_path(out_dir, dataset))
    return out_dir


def test_closure_model_beats_per_offence_closure_rate_baseline(spark, sample_dir):
    ((incident_count, baseline_mse),) = run_reference_query(
        sample_dir,
        """WITH old AS (SELECT crime_desc AS offence, is_closed::INT AS closed FROM incidents
                        WHERE source = 'incidents_old')
           SELECT count(*), avg(pow(is_closed::INT - coalesce(
                      (SELECT avg(closed) FROM old WHERE offence IS NOT DISTINCT FROM crime_desc),
                      (SELECT avg(closed) FROM old)), 2))
           FROM incidents WHERE source = 'incidents_new'""",
    )
    errors = [
        p - closed
        for _, closed, p in collect_rows(predict_case_closure(spark, sample_dir))
    ]
    assert (
        len(errors) == incident_count
        and np.mean(np.square(errors)) < 0.97 * baseline_mse
    )


def test_saved_closure_model_reproduces_scores_without_label_leakage(
    spark, awkward_dir, out_dir
):
    scores = collect_rows(
        predict_case_closure(spark, awkward_dir, out_dir=out_dir).drop("is_closed")
    )
    assert all(0 <= probability <= 1 for _, probability in scores)
    relabelled_dir = copy_with_modified_incidents(
        spark, awkward_dir, out_dir, status_desc=lit("UNK")
    )
    rescored_df = predict_case_closure(
        spark, relabelled_dir, model_path=f"{out_dir}/closure_model"
    )
    assert_same_rows(rescored_df.drop("is_closed"), scores)


def test_offence_model_halves_errors_of_majority_class_baseline(spark, sample_dir):
    sql = "SELECT mode(crime_desc) FROM incidents WHERE source = 'incidents_old' AND len(codes) > 0"
    ((majority_class,),) = run_reference_query(sample_dir, sql)
    rows = [
        row
        for row in collect_rows(predict_offence_from_codes(spark, sample_dir))
        if row[1]
    ]
    assert (
        sum(row[1] != row[2] for row in rows)
        <= sum(row[1] != majority_class for row in rows) / 2
    )


def test_saved_offence_model_reproduces_scores_without_label_leakage(
    spark, awkward_dir, out_dir
):
    scored_df = predict_offence_from_codes(spark, awkward_dir, out_dir=out_dir)
    scores = collect_rows(scored_df.drop("crime_desc"))
    assert all(
        offence is not None and 0 <= confidence <= 1
        for _, offence, confidence in scores
    )
    relabelled_dir = copy_with_modified_incidents(
        spark, awkward_dir, out_dir, crime_desc=lit("UNHEARD OF")
    )
    rescored_df = predict_offence_from_codes(
        spark, relabelled_dir, model_path=f"{out_dir}/offence_model"
    )
    assert_same_rows(rescored_df.drop("crime_desc"), scores)


@pytest.mark.parametrize(
    ("history", "probability", "prediction"),
    [
        ([], 0.5, (None, None)),
        ([incident(1, crime_desc="THEFT", mocodes="0100")], 0.0, ("THEFT", 1.0)),
        ([incident(1, status_desc="Arrest Made")], 1.0, (None, None)),
    ],
)
def test_classifiers_handle_empty_or_single_row_training_data(
    spark, data_folder, history, probability, prediction
):
    data_dir = data_folder(
        incidents_old=history, incidents_new=[{"report_no": 2, "mocodes": "?"}]
    )
    assert collect_rows(predict_case_closure(spark, data_dir)) == [
        (2, True, probability)
    ]
    assert collect_rows(predict_offence_from_codes(spark, data_dir)) == [
        (2, None, *prediction)
    ]


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    sql = "SELECT area, year, month(occurred_at), count(*) FROM incidents GROUP BY ALL"
    counts = {row[:3]: row[3] for row in run_reference_query(sample_dir, sql)}
    rows = collect_rows(forecast_monthly_incidents(spark, sample_dir))
    assert all(
        actual == counts.get((area, 2025, day.month), 0)
        for area, day, actual, _ in rows
    )
    error = np.linalg.norm([actual - forecast for _, _, actual, forecast in rows])
    naive_errors = [
        actual - counts.get((area, 2024, day.month), 0) for area, day, actual, _ in rows
    ]
    assert error < 0.85 * np.linalg.norm(naive_errors)


@pytest.mark.parametrize("years", [1, 2, 3, 5, 15])
def test_forecast_damps_trend_and_ignores_years_outside_training_window(
    spark, data_folder, years
):
    def make_june_rows(year, count, area=1):
        return [incident(area=area, date_occ=source_time(datetime(year, 6, 1)))] * count

    lags = np.arange(1, years + 1)
    mean_lag = np.average(lags, weights=0.8**lags)
    variance = np.average((lags - mean_lag) ** 2, weights=0.8**lags)
    # Counts increase by one per year, so an undamped trend would predict years + 1.
    expected = float(years + 1 - mean_lag * 0.25 / (variance + 0.25))
    history = [
        row
        for lag in lags.tolist()
        for row in make_june_rows(2025 - lag, years + 1 - lag)
    ]
    out_of_window = (
        make_june_rows(2025, 40)
        + make_june_rows(1900, 9)
        + make_june_rows(2025, 1, area=2)
    )
    rows = collect_rows(
        forecast_monthly_incidents(
            spark, data_folder(incidents_new=history + out_of_window)
        )
    )
    assert_same_rows(
        [(area, day.month, *counts) for area, day, *counts in rows],
        [
            (1, month, 40, expected) if month == 6 else (1, month, 0, 0.0)
            for month in range(1, 13)
        ],
    )


def test_nowcast_corrects_recent_months_for_reporting_delay(spark, data_folder):
    def format_month_start(month):
        return source_time(datetime(2020, month, 1))

    rows = [
        incident(
            date_occ=format_month_start(month),
            date_rptd=format_month_start(month + delay),
        )
        for month in range(1, 13)
        for delay in (0, 0, 1, 1, 3)
        if month + delay <= 12
    ]
    estimates_df = nowcast_recent_months(spark, data_folder(incidents_new=rows))
    assert_same_rows(
        estimates_df.select("reported_count", "expected_count"),
        [(5, 5.0)] * 9 + [(4, 5.0), (4, 5.0), (2, 5.0)],
    )

    future_dated_row = incident(area=5, date_rptd=source_time(datetime(2099, 1, 1)))
    data_dir = data_folder(incidents_new=[*rows, future_dated_row])
    assert_same_rows(nowcast_recent_months(spark, data_dir), collect_rows(estimates_df))

    as_of_df = nowcast_recent_months(spark, data_dir, as_of="2020-02-15").orderBy(
        "month_start"
    )
    assert [row[2] for row in collect_rows(as_of_df)] == [0] * 10 + [4, 2]


def test_income_model_beats_median_baseline_on_holdout_zip_codes(spark, sample_dir):
    rows = collect_rows(estimate_zip_income(spark, sample_dir))
    median = np.median([actual for _, split, actual, _ in rows if split == "train"])
    actual, estimated = np.transpose([row[2:] for row in rows if row[1] == "test"])
    assert len(actual) >= 50
    assert np.abs(actual - estimated).mean() < 0.7 * np.abs(actual - median).mean()


def test_every_populated_zip_code_gets_split_and_positive_estimate(spark, awkward_dir):
    rows = collect_rows(estimate_zip_income(spark, awkward_dir))
    assert all(0 < row[3] < np.inf for row in rows)
    sql = """SELECT zip_code, CASE WHEN (income > 0) IS NOT TRUE THEN 'missing'
                                   WHEN zip_code % 5 = 0 THEN 'test' ELSE 'train' END,
                    CASE WHEN income > 0 THEN income END
             FROM zip_profiles WHERE households > 0"""
    assert_same_rows([row[:3] for row in rows], run_reference_query(awkward_dir, sql))


def test_holdout_incomes_do_not_leak_into_estimates(spark, data_folder):
    def get_estimates(holdout_income):
        data_dir = data_folder(
            zip_population=[(code, 300, 100 + code, None) for code in range(30)],
            zip_income=[
                (c, None, str(900 + c if c % 5 else holdout_income)) for c in range(30)
            ],
        )
        return collect_rows(
            estimate_zip_income(spark, data_dir).select("zip_code", "estimated_income")
        )

    assert_same_rows(get_estimates(1), get_estimates(1_000_000))


def test_themes_recover_synthetic_code_groups_and_area_shares(spark, data_folder):
    rng = random.Random(1)
    true_themes = [{f"0{group}0{n}" for n in range(5)} for group in (1, 2)]
    first_theme_share = {1: 0.9, 2: 0.3, None: 0.0}
    rows = [
        incident(
            area=area,
            mocodes="  ".join(rng.sample(sorted(true_themes[n >= 200 * share]), 3)),
        )
        for area, share in first_theme_share.items()
        for n in range(200)
    ]
    data_dir = data_folder(
        incidents_old=rows + [incident(mocodes=" "), incident()],
        mo_lines=[(1, "0100 Ran away")],
    )
    themes = mo_themes(spark, data_dir, themes=2).collect()
    assert len(themes) == 6
    for row in themes:
        index = true_themes.index(set(row.leading_codes.split()))
        assert ("Ran away" in row.leading_descriptions) == (index == 0)
        assert row.theme_incidents == pytest.approx(200 * row.area_share)
        assert row.area_share == pytest.approx(
            abs(index - first_theme_share[row.area]), abs=0.02
        )
        assert row.city_share == pytest.approx(abs(index - 0.4), abs=0.02)


def test_themes_are_coherent_deterministic_and_cover_all_coded_incidents(
    spark, large_data_spark, sample_dir
):
    themes_df = mo_themes(spark, sample_dir)
    assert_same_rows(mo_themes(large_data_spark, sample_dir), collect_rows(themes_df))
    sql = "SELECT area, count(*)::DOUBLE FROM incidents WHERE len(codes) > 0 GROUP BY area"
    assert_same_rows(
        themes_df.groupBy("area").sum("theme_incidents"),
        run_reference_query(sample_dir, sql),
    )

    lift_by_pair = {
        row[:2]: row[-1]
        for row in duckdb_rows(sample_dir, get_duckdb_sql(mo_code_pairs))
    }
    top_codes = [
        sorted(codes.split())
        for (codes,) in set(collect_rows(themes_df.select("leading_codes")))
    ]
    lifts = [
        lift_by_pair.get(pair, 0)
        for codes in top_codes
        for pair in combinations(codes, 2)
    ]
    assert np.median(lifts) > 3


def test_theme_model_keeps_full_vocabulary_and_finds_rare_theme(
    spark, data_folder, out_dir
):
    rng = random.Random(2)
    common_codes = [f"{code:04}" for code in range(3200)]
    noise = [
        incident(mocodes=" ".join(rng.sample(common_codes, 3))) for _ in range(40_000)
    ]
    rare = [
        incident(area=2, mocodes=" ".join(codes)) for codes in combinations("VWXYZ", 3)
    ] * 3
    themes_df = mo_themes(
        spark, data_folder(incidents_old=noise + rare), out_dir=out_dir, themes=4
    )
    assert spark.read.parquet(f"{out_dir}/theme_weights").count() == 3205 * 4
    top_theme = themes_df.filter("area = 2").orderBy(desc("area_share")).first()
    assert (
        set(top_theme.leading_codes.split()) == set("VWXYZ")
        and top_theme.area_share > 0.9
    )


def test_themes_distinguish_areas_without_code_cooccurrence(spark, data_folder):
    rows = [incident(area=1, mocodes="0100")] * 30 + [
        incident(area=2, mocodes="0200")
    ] * 20
    themes_df = mo_themes(spark, data_folder(incidents_old=rows))
    assert_same_rows(
        themes_df.groupBy("area").sum("theme_incidents"), [(1, 30.0), (2, 20.0)]
    )
    top_themes_df = themes_df.filter("area_share > 0.8").select("area", "leading_codes")
    assert collect_rows(top_themes_df) == [(1, "0100 0200"), (2, "0200 0100")]


def test_income_model_fits_small_training_sets_and_uses_default_when_empty(
    spark, data_folder
):
    def get_estimates(*incomes):
        data_dir = data_folder(
            zip_population=[(code, 300, 50 * code, None) for code in range(1, 5)],
            zip_income=[
                (code, None, str(income))
                for code, income in enumerate(incomes, start=1)
            ],
        )
        return [
            row[3] for row in sorted(collect_rows(estimate_zip_income(spark, data_dir)))
        ]

    assert get_estimates() == [50_000.0] * 4
    assert get_estimates(700) == [700.0] * 4
    first, second, third, _ = get_estimates(100, 200, 300)
    assert 100 <= first < second < third <= 300


def test_rare_code_affects_closure_probability(spark, data_folder):
    base_rows = [
        incident(status_desc=("UNK", "Arrest Made")[n % 2]) for n in range(20_000)
    ]
    rare_rows = [incident(status_desc="Arrest Made", mocodes="RARE")] * 8
    data_dir = data_folder(
        incidents_old=base_rows + rare_rows,
        incidents_new=[incident(1), incident(2, mocodes="RARE")],
    )
    (_, _, base_prob), (_, _, rare_prob) = sorted(
        collect_rows(predict_case_closure(spark, data_dir))
    )
    assert base_prob + 0.01 < rare_prob < 0.7
