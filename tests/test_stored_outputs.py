"""Tests for persisted job outputs, including reruns and interrupted writes."""

import random
from itertools import batched
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from blotter.plans.closures.running_counts import refresh_precinct_counts
from blotter.plans.curation.clean import curate_incidents, latest_report_versions
from blotter.plans.curation.merges import (
    merge_case_updates,
    read_merged,
    upsert_delivered_incidents,
)
from blotter.plans.curation.restate import restate_reports
from blotter.plans.victims.extract import export_assault_extract
from blotter.schemas import INCIDENTS
from blotter.sources.storage import materialize, release_materialized, shared_folder
from blotter.sources.tables import table_path
from blotter.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, collect_rows
from tests.tables import (
    INCIDENT_HEADER,
    after_start,
    file_lines,
    incident,
    incident_line,
    update,
    write_tables,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    path, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_commit_preserves_previous_version(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    table.commit(spark.range(3), "first")
    with pytest.raises(Exception, match="stopped"):
        table.commit(table.read().select(raise_error("stopped").cast("int")), "second")
    assert (table.read().count(), table.applied_changes()) == (3, ["first"])

    table.commit(table.read().filter("id > 0"), "second")
    assert (table.read().count(), table.applied_changes()) == (2, ["first", "second"])


def test_extract_files_are_in_row_order(large_data_spark, awkward_dir, out_dir):
    export_assault_extract(large_data_spark, awkward_dir, out_dir=out_dir)
    files = sorted(Path(out_dir, "assault_extract").glob("part-*"))
    row_numbers = [
        row_no for path in files for row_no in pq.read_table(path)["row_no"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, len(row_numbers) + 1))


def test_curation_drops_stale_year_partitions_and_quarantines_invalid_dates(
    spark, data_folder, out_dir
):
    stale_row = incident(1, date_occ="01/01/2011 01:00:00 AM")
    invalid_row = incident(3, date_occ="soon")
    curate_incidents(spark, data_folder(incidents_old=[stale_row]), out_dir=out_dir)
    curate_incidents(
        spark, data_folder(incidents_new=[incident(2), invalid_row]), out_dir=out_dir
    )
    assert [path.name for path in Path(out_dir, "incidents").glob("year=*")] == [
        "year=2020"
    ]
    assert collect_rows(spark.read.parquet(f"{out_dir}/quarantine")) == [
        tuple(invalid_row.values())
    ]


def test_latest_version_replaces_entire_row(spark, data_folder, out_dir):
    latest_row = incident(1, address="2 NEW ST", status_desc=None)
    data_dir = data_folder(
        incidents_old=[incident(1, mocodes="0100")], incidents_new=[latest_row]
    )
    latest_report_versions(spark, data_dir, out_dir=out_dir)
    stored_df = spark.read.parquet(f"{out_dir}/current_reports").select(INCIDENTS.names)
    assert collect_rows(stored_df) == [tuple(latest_row.values())]


def test_delivery_upsert_is_idempotent(spark, data_folder, out_dir):
    resent_lines = [incident_line(1, area=7), incident_line(1, area=8)]
    lines = [INCIDENT_HEADER, *resent_lines, incident_line(3), "9"]
    data_dir = data_folder(
        incidents_old=[incident(1), incident(1), incident(2), incident(2)],
        csv_lines=file_lines("incidents_new", "a.csv", lines),
    )
    expected = [incident(1, area=8), incident(2), incident(2), incident(3)]
    for _ in range(2):
        upsert_delivered_incidents(spark, data_dir, out_dir=out_dir)
        stored_df = (
            VersionedTable(spark, f"{out_dir}/incidents").read().select(INCIDENTS.names)
        )
        assert_same_rows(stored_df, [tuple(row.values()) for row in expected])
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine")
    assert collect_rows(quarantine_df) == [("a.csv", 5, "field_count", "9")]


def test_merge_is_idempotent_ignores_stale_updates_and_defers_unmatched_updates(
    spark, data_folder, out_dir
):
    def merge(**tables):
        return merge_case_updates(spark, data_folder(**tables), out_dir=out_dir)

    def read_pending_update_ids():
        return (
            VersionedTable(spark, f"{out_dir}/pending_updates")
            .read()
            .select("update_id")
        )

    day = after_start(days=5)
    feed = [update(1, 1, day), update(2, 2, day, withdrawn=True), update(3, 3, day)]
    closed_row = (1, 1, "Arrest Made", day)
    assert_same_rows(
        merge(incidents_old=[incident(1), incident(2)], case_updates=feed), [closed_row]
    )
    assert collect_rows(read_pending_update_ids()) == [(3,)]
    assert_same_rows(merge(case_updates=feed), [closed_row])
    assert collect_rows(read_pending_update_ids()) == [(3,)]
    assert_same_rows(
        merge(case_updates=[update(9, 1, after_start(days=1), withdrawn=True)]),
        [closed_row],
    )

    delivery = file_lines("incidents_new", "a.csv", [INCIDENT_HEADER, incident_line(3)])
    upsert_delivered_incidents(spark, data_folder(csv_lines=delivery), out_dir=out_dir)
    assert_same_rows(merge(), [closed_row, (3, 1, "Arrest Made", day)])
    assert collect_rows(read_pending_update_ids()) == []


def test_precinct_count_refresh_is_idempotent_and_incremental(
    spark, data_folder, out_dir
):
    data_dir = data_folder(
        incidents_old=[incident(1)],
        incidents_new=[incident(2), incident(3, status_desc=None)],
    )
    for input_dir in (data_dir, data_dir, data_folder()):
        counts = refresh_precinct_counts(spark, input_dir, out_dir=out_dir)
        assert_same_rows(counts, [(2020, 1, 3, 1, 100 / 3, 2)])

    next_batch_path = table_path(
        data_folder(incidents_new=[incident(4)]), "incidents_new"
    )
    counts = refresh_precinct_counts(
        spark, data_dir, out_dir=out_dir, batches=[next_batch_path] * 2
    )
    assert collect_rows(counts) == [(2020, 1, 4, 1, 25.0, 1)]


def test_release_materialized_deletes_only_intermediate_tables(spark, out_dir):
    spark.range(3).write.parquet(out_dir)
    tables = materialize(spark.range(3)), spark.read.parquet(out_dir)
    files = [Path(table.inputFiles()[0].removeprefix("file:")) for table in tables]
    release_materialized(*tables)
    assert [path.exists() for path in files] == [False, True]


def test_out_of_order_incremental_merges_match_single_merge(
    spark, data_folder, out_dir
):
    rng = random.Random(0)
    feed = [
        update(
            n,
            n % 9,
            after_start(days=rng.randrange(3)),
            withdrawn=n % 2 == 0,
            status_desc=str(n),
        )
        for n in range(45)
    ]
    base_rows = [incident(n % 8) for n in range(10)]
    expected = collect_rows(
        merge_case_updates(
            spark, data_folder(incidents_old=base_rows, case_updates=feed)
        )
    )
    for batch in batched(rng.sample(feed, len(feed)) + feed[:5], 17):
        data_dir = data_folder(incidents_old=base_rows, case_updates=batch)
        incremental_df = merge_case_updates(spark, data_dir, out_dir=out_dir)
    assert_same_rows(incremental_df, expected)
    assert 0 < read_merged(spark, out_dir).count() == len(expected) < len(base_rows)


def test_small_merge_rewrites_only_affected_file(large_data_spark, tmp_path, out_dir):
    lines = file_lines(
        "incidents_new", "a.csv", [INCIDENT_HEADER, incident_line(2, area=9)]
    )
    tables = {
        "incidents_old": map(incident, range(40)),
        "case_updates": [update(1, 1, after_start())],
    }
    tables = {name: list(rows) for name, rows in tables.items()}
    data_dir = write_tables(tmp_path / "data", files=4, csv_lines=lines, **tables)
    target = VersionedTable(large_data_spark, f"{out_dir}/incidents")
    target.commit(
        large_data_spark.read.parquet(
            table_path(data_dir, "incidents_old")
        ).repartition(4)
    )
    for merge in (merge_case_updates, upsert_delivered_incidents):
        files_before = set(target.files())
        assert merge(large_data_spark, data_dir, out_dir=out_dir).count() == 40
        assert len(files_before - set(target.files())) == 1
    assert target.read().filter("area = 9 OR status_desc = 'Arrest Made'").count() == 2


def test_restated_reports_reflect_delivery_amendments_and_updates(
    spark, data_folder, out_dir
):
    delivery = [
        INCIDENT_HEADER,
        incident_line(2, victim_age=70),
        incident_line(4),
        "broken",
    ]
    data_dir = data_folder(
        incidents_old=[incident(1), incident(2), incident(3, mocodes="0100")],
        incidents_new=[incident(1, victim_age=10)],
        csv_lines=file_lines("incidents_new", "a.csv", delivery),
        case_updates=[
            update(1, 3, after_start(), withdrawn=True),
            update(2, 4, after_start()),
            update(3, 9, after_start()),
        ],
        stations=[(1, "NORTH", 10.0, 10.0)],
        mo_lines=[(1, "0100 Gun")],
    )
    for _ in range(2):
        assert_same_rows(
            restate_reports(spark, data_dir, out_dir=out_dir),
            [
                ("assaults_by_age_group", None, "Adults", 3.0, 1.0),
                ("assaults_by_age_group", None, "Kids", 1.0, 1.0),
                ("assaults_by_age_group", None, "Elderly", None, 1.0),
                ("top_precincts", 2020, "NORTH", 0.0, 100 / 3),
                ("weapon_incident_distances", None, "NORTH", 1.0, None),
            ],
        )
    output_tables = (
        spark.read.parquet(f"{out_dir}/{t}")
        for t in ("incidents", "quarantine", "unknown_updates")
    )
    assert [table.count() for table in output_tables] == [3, 1, 1]
