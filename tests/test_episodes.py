"""Tests for the I/O cost of maintaining episodes and the accuracy of their aggregated counts."""

import random

from blotter.schemas import SCHEMAS
from blotter.streaming.episodes import (
    read_episodes,
    start_address_episodes,
    stream_address_episodes,
)
from blotter.streaming.feeds import read_parquet_stream
from blotter.streaming.sinks import finish
from tests.compare import assert_matches_sql, assert_same_rows
from tests.costs import task_costs
from tests.tables import START, after_start, incident, source_time, write_rows


def make_incident(report_no, day, address):
    return incident(
        report_no, date_occ=source_time(after_start(days=day)), address=address
    )


def test_episode_backfill_shuffles_few_bytes_per_incident(spark, data_folder, tmp_path):
    rng = random.Random(0)
    rows = [
        make_incident(n, rng.uniform(0, 1500), f"{rng.randrange(300)} ST")
        for n in range(60_000)
    ]
    data_dir = data_folder(incidents_old=rows)
    out_dir = tmp_path / "out"
    with task_costs(spark, tmp_path) as metrics:
        result_df = stream_address_episodes(spark, data_dir, out_dir=str(out_dir))
        assert_matches_sql(result_df, stream_address_episodes, data_dir)
    assert len(list(out_dir.glob("episodes/changes/*"))) >= 3
    assert metrics["moved"] / len(rows) < 170


def test_superseded_episodes_and_hot_address_are_not_double_counted(
    large_data_spark, tmp_path, out_dir
):
    hot_address_rows = [make_incident(n % 40, n % 20, "BUSY") for n in range(200)]
    batches = [
        [
            *hot_address_rows,
            *(make_incident(n, 20 + n, "QUIET") for n in (1, 2, 3, 3)),
            make_incident(1, 0, "LONE"),
        ],
        [
            make_incident(4, 14, "QUIET"),
            make_incident(5, 0, "QUIET"),
            make_incident(1, 1, "LONE"),
        ],
        [
            *hot_address_rows,
            make_incident(40, 26, "BUSY"),
            make_incident(1, 7, "QUIET"),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        write_rows(tmp_path / "in" / f"{batch_id}.parquet", "incidents_new", rows)
        stream_df = read_parquet_stream(
            large_data_spark, str(tmp_path / "in"), SCHEMAS["incidents_new"]
        )
        finish(start_address_episodes(stream_df, out_dir))
    assert_same_rows(
        read_episodes(large_data_spark, out_dir, min_reports=3),
        [
            ("BUSY", START, after_start(days=26), 41),
            ("QUIET", START, after_start(days=23), 5),
        ],
    )


def process_batch(spark, tmp_path, batch_id, rows):
    write_rows(tmp_path / "in" / f"{batch_id}.parquet", "incidents_new", rows)
    stream_df = read_parquet_stream(
        spark, str(tmp_path / "in"), SCHEMAS["incidents_new"]
    )
    finish(start_address_episodes(stream_df, str(tmp_path / "out")))


def test_long_episode_is_extended_and_read_without_full_scan(spark, tmp_path, out_dir):
    history = [make_incident(n, n % 700, f"{n} ST") for n in range(80_000)]
    process_batch(
        spark,
        tmp_path,
        0,
        history + [make_incident(n, 7 * n, "5 MALL") for n in range(130)],
    )
    with task_costs(spark, tmp_path) as metrics:
        process_batch(
            spark, tmp_path, 1, [make_incident(n, 910, "5 MALL") for n in (0, 130)]
        )
        result_df = read_episodes(spark, out_dir, min_reports=3)
        assert_same_rows(result_df, [("5 MALL", START, after_start(days=910), 131)])
    assert metrics["read"] < len(history) / 4


def test_long_and_short_episode_counts_ignore_duplicate_and_incomplete_rows(
    spark, tmp_path, out_dir
):
    incomplete = [
        make_incident(900, 1, None),
        make_incident(901, 1, "  "),
        incident(902, date_occ=None),
    ]
    long_episode = [
        make_incident(n, 7 * n, "1 MAIN ST") for n in range(-3000, -2900) if n != -2950
    ]
    short_episode = [make_incident(n, -20_650 + n, "BRIEF") for n in (1, 2, 2, 3)]
    gap_row = make_incident(-3000, -20_650, " 1 main  st")
    for batch_id, rows in enumerate(
        [
            long_episode + short_episode[:2],
            incomplete,
            [gap_row, gap_row, *short_episode[2:]],
        ]
    ):
        process_batch(spark, tmp_path, batch_id, rows)
    assert_same_rows(
        read_episodes(spark, out_dir),
        [
            ("1 MAIN ST", after_start(days=-21_000), after_start(days=-20_307), 99),
            ("BRIEF", after_start(days=-20_649), after_start(days=-20_647), 3),
        ],
    )
