"""Tests for streaming queries restarted between micro-batches or after a mid-batch failure."""

import re
from datetime import date
from itertools import count
from pathlib import Path

import pytest

from blotter.schemas import INCIDENT_DATASETS, SCHEMAS
from blotter.session import ROCKSDB_STATE
from blotter.sources.tables import write_parquet
from blotter.streaming import cases, episodes, reports
from blotter.streaming.feeds import read_parquet_stream
from blotter.streaming.incident_files import stream_incident_files
from blotter.streaming.sinks import BatchLog, KeyedTable, finish
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.tables import (
    INCIDENT_HEADER,
    START,
    after_start,
    file_lines,
    make_df,
    incident,
    incident_line,
    source_time,
    update,
    write_files,
    write_rows,
    write_tables,
)


class LandingFolder:
    """A streaming source directory that tests write rows to, one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.stream = read_parquet_stream(spark, str(folder), SCHEMAS[table])
        self._paths = (folder / f"{file_index}.parquet" for file_index in count())
        self._table = table

    def land(self, *rows):
        write_rows(next(self._paths), self._table, rows)


@pytest.fixture
def incidents(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "incidents", "incidents_new")


@pytest.fixture
def updates(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "updates", "case_updates")


BACKFILLS = [
    reports.stream_assaults_by_age_group,
    reports.stream_top_precincts,
    reports.stream_weapon_distances,
    cases.stream_case_status,
    cases.stream_closure_windows,
    cases.stream_quick_closures,
    episodes.stream_address_episodes,
]


def add_part(folder, part_index, record_ids):
    """Write a part file for each incident and update table; higher IDs get earlier event times."""
    event_times = {record_id: after_start(days=-record_id) for record_id in record_ids}
    incident_rows = [
        incident(
            n, date_occ=source_time(day), date_rptd=source_time(day), mocodes="0100"
        )
        for n, day in event_times.items()
    ]
    update_rows = [update(n, n + 1, day) for n, day in event_times.items()]
    for table, rows in zip(
        (*INCIDENT_DATASETS, "case_updates"),
        (incident_rows, incident_rows[:1], update_rows),
    ):
        write_rows(
            folder / f"{table}.parquet" / f"part-{part_index}.parquet", table, rows
        )


def test_rewritten_file_adds_only_new_rows(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "my data")
    for row_count in (6, 10, 10):
        add_part(tmp_path / "my data", 0, range(row_count))
        counts = reports.stream_assaults_by_age_group(spark, data_dir, out_dir=out_dir)
        assert sum(row[2] for row in collect_rows(counts)) == row_count + 1


def test_keyed_table_matches_dict_across_snapshots_and_replays(spark, out_dir):
    table = KeyedTable(
        spark, out_dir, "key int, value string", ["key"], batches_per_snapshot=2
    )
    batches = [
        [(1, "a", False), (None, "b", False), (2, "c", False)],
        [(1, None, False), (2, None, True)],
        [(None, "d", False)],
        [(2, "e", False), (1, None, True)],
        [],
    ]
    expected = {}
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            assert_same_rows(table.read(before=batch_id), expected.items())
            table.upsert(
                make_df(spark, changes, "key int, value string, deleted boolean"),
                batch_id,
            )
        for key, value, deleted in changes:
            expected[key] = value
            if deleted:
                del expected[key]
    assert_same_rows(table.read(), [(None, "d"), (2, "e")])


def test_files_arriving_between_runs_are_loaded_once(spark, tmp_path, out_dir):
    def load(files):
        source_dir = write_files(tmp_path / "inbox", files)
        return stream_incident_files(
            spark, "unused", source_dir=source_dir, out_dir=out_dir
        )

    lines = [INCIDENT_HEADER, incident_line(1)]
    assert_same_rows(
        load({"incidents_old_1.csv": lines}), [("incidents_old", 2020, 1, 1, 1)]
    )
    expected = [("incidents_old", 2020, 2, 1, 2), ("incidents_new", 2020, 1, 1, 1)]
    assert_same_rows(
        load({"incidents_old_2.csv": lines, "incidents_new_1.csv": lines}), expected
    )
    assert_same_rows(load({}), expected)


def test_files_appended_to_archive_are_loaded_once(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path / "data")
    for file_count in (1, 2, 2):
        lines = file_lines(
            "incidents_new",
            f"{file_count}.csv",
            [INCIDENT_HEADER, incident_line(file_count)],
        )
        write_rows(
            Path(data_dir, "csv_lines.parquet", f"{file_count}.parquet"),
            "csv_lines",
            lines,
        )
        counts = stream_incident_files(spark, data_dir, out_dir=out_dir)
        assert collect_rows(counts) == [
            ("incidents_new", 2020, file_count, file_count, file_count)
        ]


def test_running_stream_updates_past_months_with_late_data(spark, incidents, out_dir):
    query = reports.start_monthly_assaults(
        incidents.stream, out_dir, every="50 milliseconds"
    )
    try:
        for days in (0, 400, 1):
            incidents.land(incident(date_occ=source_time(after_start(days=days))))
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        reports.monthly_assaults_table(spark, out_dir).read(),
        [(date(2020, 3, 1), "Adults", 2), (date(2021, 4, 1), "Adults", 1)],
    )


def test_stale_or_duplicate_update_does_not_overwrite_status(spark, updates, out_dir):
    latest_update = update(1, 7, after_start(days=9), status_desc=None)
    for rows in ([latest_update], [update(2, 7, START, withdrawn=True), latest_update]):
        updates.land(*rows)
        finish(cases.start_case_status(updates.stream, out_dir))
    table = cases.case_status_table(spark, out_dir)
    assert collect_rows(table.read()) == [
        (7, 1, after_start(days=9), None, False, 2, START)
    ]


def test_windows_drop_delayed_duplicates_and_quarantine_late_updates(
    spark, updates, out_dir
):
    on_time_update = update(1, 7, START, received_at=after_start(hours=168))
    late_update = update(2, 7, START, received_at=after_start(hours=168, seconds=1))
    latest_update = update(3, 7, after_start(days=300), withdrawn=True)
    for rows in (
        [on_time_update, late_update],
        [latest_update],
        [on_time_update, late_update, latest_update],
    ):
        updates.land(*rows)
        finish(*cases.start_closure_windows(updates.stream, out_dir))
    assert_same_rows(
        cases.closure_windows_table(spark, out_dir).read(),
        [(after_start(days=-offset).date(), 1, 1, 0) for offset in range(7)]
        + [(after_start(days=300 - offset).date(), 1, 0, 1) for offset in range(7)],
    )
    assert collect_rows(spark.read.parquet(f"{out_dir}/late_updates")) == [
        tuple(late_update.values())
    ]


def test_late_incident_merges_two_episodes_into_one(spark, incidents, out_dir):
    def ingest(*events):
        incidents.land(
            *(incident(n, date_occ=source_time(after_start(days=d))) for n, d in events)
        )
        finish(episodes.start_address_episodes(incidents.stream, out_dir))
        return episodes.read_episodes(spark, out_dir).drop("address")

    separate_episodes = [
        (START, after_start(days=1), 2),
        (after_start(days=15), after_start(days=15), 1),
    ]
    assert_same_rows(ingest((1, 0), (2, 1), (1, 15)), separate_episodes)
    assert_same_rows(ingest((3, 8)), [(START, after_start(days=15), 3)])
    assert_same_rows(
        ingest((3, 8), (4, -7)), [(after_start(days=-7), after_start(days=15), 4)]
    )


def test_closure_arriving_before_its_report_is_matched_once(
    spark, incidents, updates, out_dir
):
    times = [START, after_start(hours=168), after_start(seconds=-1)]
    closures = [
        update(update_id, 7, time) for update_id, time in enumerate(times, start=1)
    ]
    for incident_rows in ([], [incident(7)], [incident(7, area=2)]):
        updates.land(*closures)
        incidents.land(*incident_rows)
        finish(cases.start_quick_closures(incidents.stream, updates.stream, out_dir))
    matches = cases.quick_closures_table(spark, out_dir).read()
    assert collect_rows(matches) == [(1, START, 7, START, "Arrest Made")]


def test_backfill_runs_in_multiple_micro_batches(spark, sample_dir, out_dir):
    reports.stream_top_precincts(spark, sample_dir, out_dir=out_dir)
    assert len(list(Path(out_dir, "top_precincts").iterdir())) >= 3


def test_small_backfill_limits_state_partitions_and_preserves_session_config(
    spark, awkward_dir, out_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    reports.stream_assaults_by_age_group(session, awkward_dir, out_dir=out_dir)
    partitions = Path(out_dir, "checkpoints/monthly_assaults/state/0").glob("[0-9]*")
    assert len(list(partitions)) == spark.sparkContext.defaultParallelism
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_large_backfill_uses_rocksdb_state_store(
    spark, awkward_dir, out_dir, monkeypatch
):
    monkeypatch.setattr("blotter.streaming.backfill._BYTES_PER_STATE_PARTITION", 1)
    session = spark.newSession()
    for key in ROCKSDB_STATE:
        session.conf.unset(key)
    statuses = cases.stream_case_status(session, awkward_dir, out_dir=out_dir)
    assert_matches_sql(statuses, cases.stream_case_status, awkward_dir)
    assert list(Path(out_dir, "checkpoints").rglob("*.changelog"))
    assert [session.conf.get(key, None) for key in ROCKSDB_STATE] == [None, None]


def test_far_out_of_order_update_is_counted_or_quarantined(spark, updates, out_dir):
    late_update = update(3, 7, START, received_at=after_start(days=8))
    for rows in (
        [update(1, 7, after_start(days=300))],
        [],
        [update(2, 7, START), late_update],
    ):
        updates.land(*rows)
        finish(*cases.start_closure_windows(updates.stream, out_dir))
    assert cases.closure_windows_table(spark, out_dir).read().count() == 14
    assert collect_rows(spark.read.parquet(f"{out_dir}/late_updates")) == [
        tuple(late_update.values())
    ]


def test_small_incident_batch_reads_only_affected_time_partitions(
    spark, incidents, out_dir, monkeypatch
):
    def ingest(*days):
        incidents.land(
            *(
                incident(day, date_occ=source_time(after_start(days=day)))
                for day in days
            )
        )
        finish(episodes.start_address_episodes(incidents.stream, out_dir))

    def read_and_track_partitions(log, *args):
        df = original_read(log, *args)
        scanned_partitions.update(re.findall(r"/in=(\d+)/", " ".join(df.inputFiles())))
        return df

    ingest(*range(0, 3000, 100))
    original_read = BatchLog.read
    scanned_partitions = set()
    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "read", read_and_track_partitions)
        ingest(1201)
    assert len(scanned_partitions) == 1
    assert (
        episodes.read_episodes(spark, out_dir).filter("report_count = 2").count() == 1
    )


def test_episodes_span_and_merge_across_time_partitions(spark, incidents, out_dir):
    for days in (range(0, 400, 7), range(413, 900, 7), [406, -7]):
        incidents.land(
            *(
                incident(day, date_occ=source_time(after_start(days=day)))
                for day in days
            )
        )
        finish(episodes.start_address_episodes(incidents.stream, out_dir))
    merged_episode = ("1 MAIN ST", after_start(days=-7), after_start(days=896), 130)
    assert collect_rows(episodes.read_episodes(spark, out_dir)) == [merged_episode]


def test_closures_skewed_to_one_report_and_week_span_multiple_partitions(
    large_data_spark, out_dir
):
    rows = [(7, after_start(seconds=n), n > 0, n, None) for n in range(500)]
    schema = "report_no long, at timestamp, is_closing boolean, update_id long, status_desc string"
    events = write_parquet(make_df(large_data_spark, rows, schema).coalesce(1), out_dir)
    matches = cases.match_quick_closures(events, events).checkpoint()
    partition_ids = collect_rows(matches.selectExpr("spark_partition_id()"))
    assert len(partition_ids) == 499 and len(set(partition_ids)) > 1
