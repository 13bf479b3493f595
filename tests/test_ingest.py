"""Tests for ingesting source files into tables and reports. Malformed lines are synthetic."""

import csv
from collections import Counter
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from blotter.crosscheck import get_duckdb_sql
from blotter.plans.census.income import income_per_capita_csv
from blotter.plans.codes.dictionary import mo_code_dictionary
from blotter.plans.curation.merges import upsert_delivered_incidents
from blotter.plans.ingest import publish
from blotter.plans.ingest.load import (
    ingest_by_header,
    ingest_sources,
    load_incident_files,
)
from blotter.plans.ingest.reconcile import reconcile_delivery
from blotter.plans.ingest.validate import quarantine_bad_lines
from blotter.sources.archive import unpack_archive
from blotter.sources.csv_lines import read_csv_lines
from blotter.sources.delivery import read_dataset
from blotter.sources.tables import read_table, table_path
from blotter.streaming.incident_files import stream_incident_files
from tests.compare import assert_same_rows, duckdb_rows, collect_rows
from tests.tables import (
    INCIDENT_HEADER,
    file_lines,
    incident,
    incident_line,
    write_files,
)

DELIVERY = {
    "incidents_old_1.csv": [
        INCIDENT_HEADER.replace("AREA", "AREA "),
        incident_line(1, area="01"),
    ],
    "incidents_new/a.csv": ["", INCIDENT_HEADER, incident_line(2, mocodes="0100")],
    "incidents_new/b.csv": [
        INCIDENT_HEADER,
        incident_line(3, address='"A\\B", REAR '),
        "4,x",
    ],
    "stations.csv": ["PREC,DIVISION,X,Y", "1,NORTH,10,11"],
    "zip_population.csv": ["Zip Code,Total Population,Total Households", "7,100,50"],
    "zip_income.csv": ["Zip Code,Community,Estimated Median Income", '7,Hill,"$3,000"'],
    "mo_codes.txt": ["0100 Showed a gun", "", "0200"],
}
CONTROL_TOTALS = [
    ("assaults_by_age_group", 1, 3.0),
    ("top_precincts", 1, 0.0),
    ("income_per_capita", 1, 1500.0),
    ("weapon_incident_distances", 1, 1.0),
]


@pytest.fixture
def source_dir(tmp_path):
    return write_files(tmp_path / "delivery", DELIVERY)


def data_files(directory):
    return set(Path(directory).rglob("part-*"))


def test_load_preserves_text_and_keeps_malformed_rows(spark, source_dir):
    assert_same_rows(
        load_incident_files(spark, "unused", source_dir=source_dir),
        [
            ("incidents_old", *incident(1).values()),
            ("incidents_new", *incident(2, mocodes="0100").values()),
            ("incidents_new", *incident(3, address='"A\\B", REAR ').values()),
            ("incidents_new", 4, "x", *[None] * 10),
        ],
    )


@pytest.mark.parametrize(
    "job", [ingest_sources, quarantine_bad_lines, publish.files_to_reports]
)
def test_missing_source_dir_raises_file_not_found(spark, out_dir, job):
    with pytest.raises(FileNotFoundError):
        job(spark, "unused", source_dir=f"{out_dir}/nowhere", out_dir=out_dir)


def test_ingest_overwrites_tables_and_produces_queryable_data_dir(
    spark, source_dir, out_dir
):
    ingest_sources(spark, "unused", source_dir=source_dir, out_dir=out_dir)
    write_files(Path(source_dir), {"incidents_new/b.csv": [INCIDENT_HEADER]})
    ingest_sources(spark, "unused", source_dir=source_dir, out_dir=out_dir)
    assert read_table(spark, out_dir, "incidents_new").count() == 1
    assert_same_rows(
        mo_code_dictionary(spark, out_dir),
        [
            (1, "0100", "Showed a gun", True, 1),
            (2, "", None, False, 0),
            (3, "0200", None, False, 0),
        ],
    )


def test_ingest_by_header_maps_known_columns_and_keeps_extra_columns(
    spark, tmp_path, out_dir
):
    wide_lines = [
        "Rpt. Dist,Mocodes,AREA ,Weapon Desc,Vict Age",
        "0377,0344,07,KNIFE,N/A",
    ]
    source_dir = write_files(tmp_path / "wide", {"incidents_old.csv": wide_lines})
    profile_df = ingest_sources(
        spark, "unused", source_dir=source_dir, out_dir=out_dir, by_header=True
    )
    assert profile_df.filter("table_name = 'incidents_old'").count() == 14
    stored_row = read_table(spark, out_dir, "incidents_old").first().asDict()
    non_null = {name: value for name, value in stored_row.items() if value is not None}
    assert non_null == {
        "area": 7,
        "mocodes": "0344",
        "Rpt. Dist": 377,
        "Weapon Desc": "KNIFE",
    }


def test_income_files_are_read_with_backslash_escapes(spark, source_dir):
    write_files(
        Path(source_dir),
        {"zip_income.csv": ["Zip,Name,Income", r'7,"The \"A, B\"","$8"']},
    )
    assert collect_rows(
        income_per_capita_csv(spark, "unused", source_dir=source_dir)
    ) == [(7, 4.0)]


def test_income_files_with_different_schema_are_read_by_header(spark, source_dir):
    census_lines = [
        "Zip Code,Total Population,Total Males,Total Households",
        "7,100,48,25",
    ]
    write_files(Path(source_dir), {"zip_population.csv": census_lines})
    report_df = income_per_capita_csv(
        spark, "unused", source_dir=source_dir, by_header=True
    )
    assert collect_rows(report_df) == [(7, 750.0)]


def test_unpack_archive_splits_large_file_and_repeats_header(
    large_data_spark, data_folder
):
    data = [f"{i},NAME" for i in range(50)]
    archive = data_folder(
        csv_lines=file_lines("stations", "s.csv", ["", "PREC,DIVISION", *data])
    )
    unpacked_dir = unpack_archive(large_data_spark, archive).removeprefix("file:")
    parts = [path.read_text().splitlines() for path in sorted(data_files(unpacked_dir))]
    assert len(parts) == 4 and {part[0] for part in parts} == {"PREC,DIVISION"}
    assert [line for part in parts for line in part[1:]] == data


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    lines = ["x" * (i % 9) for i in range(400)]
    source_dir = write_files(
        tmp_path, {"stations.csv": lines, "zip_income.csv": lines[:3]}
    )
    expected = file_lines("stations", "", lines) + file_lines(
        "zip_income", "", lines[:3]
    )
    numbered_df = read_csv_lines(session, "unused", source_dir)
    assert_same_rows(numbered_df.drop("file_name"), [row[1:] for row in expected])


def test_quarantine_reports_first_error_per_line_and_loads_valid_rows(
    spark, tmp_path, out_dir
):
    reason_by_line = {
        incident_line(None) + ",more": "field_count",
        incident_line(2).removesuffix("10.0") + '"10.0': "field_count",
        incident_line(None, victim_age="N/A"): "missing_report_no",
        incident_line(3, victim_age=2**31, date_occ=None): "bad_number",
        incident_line(4, date_occ="1/2/2020 1:00:00 AM"): "bad_date",
    }
    lines = [INCIDENT_HEADER, "", *reason_by_line, incident_line(5)]
    source_dir = write_files(tmp_path / "delivery", {"incidents_new.csv": lines})
    rejected_df = quarantine_bad_lines(
        spark, "unused", source_dir=source_dir, out_dir=out_dir
    )
    assert_same_rows(
        rejected_df.drop("file_name"),
        [
            (lines.index(line) + 1, reason, line)
            for line, reason in reason_by_line.items()
        ],
    )
    assert collect_rows(spark.read.parquet(f"{out_dir}/accepted")) == [
        tuple(incident(5).values())
    ]


def test_published_reports_match_reference_sql_on_loaded_tables(
    spark, awkward_dir, out_dir
):
    totals_df = publish.files_to_reports(spark, awkward_dir, out_dir=out_dir)
    tables_dir = f"{out_dir}/tables"
    read_table(spark, awkward_dir, "mo_lines").write.parquet(
        table_path(tables_dir, "mo_lines")
    )
    expected = []
    for report, measure in publish.REPORTS.items():
        name = report.__name__
        sql = get_duckdb_sql(report)
        published_df = spark.read.parquet(f"{out_dir}/reports/{name}")
        assert_same_rows(published_df, duckdb_rows(tables_dir, sql))
        totals_sql = f"SELECT '{name}', count(*), sum({measure})::DOUBLE FROM ({sql})"
        expected += duckdb_rows(tables_dir, totals_sql)
    assert_same_rows(totals_df, expected)


def test_publish_resumes_after_failure_and_recomputes_when_source_changes(
    spark, source_dir, out_dir, monkeypatch
):
    original_write = publish.write_parquet

    def write_with_injected_failure(df, path):
        if path.endswith("top_precincts"):
            df = df.withColumn("stop", raise_error("stopped").cast("int"))
        return original_write(df, path)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(publish, "write_parquet", write_with_injected_failure)
        publish.publish_reports(spark, source_dir, out_dir)
    committed_files = data_files(out_dir)

    assert_same_rows(
        publish.publish_reports(spark, source_dir, out_dir), CONTROL_TOTALS
    )
    assert data_files(out_dir) == committed_files | data_files(
        f"{out_dir}/reports/top_precincts"
    )

    write_files(Path(source_dir), {"mo_codes.txt": ["0100 Ran away"]})
    assert_same_rows(
        publish.publish_reports(spark, source_dir, out_dir),
        [*CONTROL_TOTALS[:3], ("weapon_incident_distances", 0, 0.0)],
    )


def test_line_with_100_000_fields_is_loaded_or_quarantined_without_failing(
    spark, data_folder
):
    extra_fields = ",x" * 100_000
    lines = {
        "incidents_new": [
            INCIDENT_HEADER + extra_fields,
            incident_line(1) + extra_fields,
            incident_line(2),
        ],
        "zip_population": ["Zip", "7,100,50" + extra_fields],
        "zip_income": ["Zip", r'7,"a\",b","$3,000"' + extra_fields],
    }
    data_dir = data_folder(
        csv_lines=[row for n in lines for row in file_lines(n, n, lines[n])]
    )
    expected = [
        ("incidents_new", *incident(report_no).values()) for report_no in (1, 2)
    ]
    assert_same_rows(load_incident_files(spark, data_dir), expected)
    assert collect_rows(income_per_capita_csv(spark, data_dir)) == [(7, 1500.0)]
    assert ("incidents_new", 12, 2, 2, 1) in collect_rows(
        ingest_sources(spark, data_dir)
    )
    assert ("assaults_by_age_group", 1, 2.0) in collect_rows(
        publish.files_to_reports(spark, data_dir)
    )
    assert collect_rows(stream_incident_files(spark, data_dir)) == [
        ("incidents_new", 2020, 2, 2, 2)
    ]
    rejected_rows = collect_rows(quarantine_bad_lines(spark, data_dir))
    assert [row[1:3] for row in rejected_rows] == [(2, "field_count")]
    assert [
        row[0] for row in collect_rows(upsert_delivered_incidents(spark, data_dir))
    ] == [2]


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_malformed_quoting_does_not_bypass_column_limit(spark, tmp_path, escape):
    prefixes = (
        "".join(chars) for size in range(5) for chars in product('"\\, x', repeat=size)
    )
    lines = [
        prefix + "," * 21_000 + suffix
        for prefix in prefixes
        for suffix in ("", '"', '"x')
    ]
    source_dir = write_files(tmp_path, {"stations.csv": ["PREC", *lines]})
    assert len(
        collect_rows(read_dataset(spark, source_dir, "stations", escape=escape))
    ) == len(lines)


def test_files_with_different_headers_are_unioned_by_name(
    any_spark, data_folder, out_dir
):
    first = [
        "",
        ',ID ,"A, b.c",Note,note,Empty',
        '0,07,1,"é""",x,,surplus',
        "1,+7,3000000000",
    ]
    second = ['"a, B.c",Size,id', "-1,1.5,8", '2,1e2,"8']
    lines = file_lines("stations", "1", first) + file_lines("stations", "2", second)
    data_dir = data_folder(export_lines=lines + file_lines("zip_income", "3", ["Only"]))
    assert_same_rows(
        ingest_by_header(any_spark, data_dir, out_dir=out_dir),
        [
            ("stations", "_c0", "int", 4, 2, 2, 1.0),
            ("stations", "id", "int", 4, 4, 2, 30.0),
            ("stations", "a, b.c", "bigint", 4, 4, 4, 3_000_000_002.0),
            ("stations", "note3", "string", 4, 1, 1, 2.0),
            ("stations", "note4", "string", 4, 1, 1, 1.0),
            ("stations", "empty", "string", 4, 0, 0, 0.0),
            ("stations", "size", "double", 4, 2, 2, 101.5),
            ("zip_income", "only", "string", 0, 0, 0, 0.0),
        ],
    )


def test_sample_export_non_null_counts_match_python_csv_reader(spark, sample_dir):
    sql = """SELECT dataset, list(line_text ORDER BY line_no) FROM export_lines
             WHERE trim(line_text) <> '' GROUP BY dataset, file_name"""
    expected = Counter()
    for dataset, lines in duckdb_rows(sample_dir, sql):
        header, *rows = (next(csv.reader([line])) for line in lines)
        names = [name.strip().lower() for name in header]
        for i, name in enumerate(names):
            unique_name = (
                name if name and names.count(name) == 1 else f"{name or '_c'}{i}"
            )
            expected[dataset, unique_name] += sum(any(row[i : i + 1]) for row in rows)
    assert {
        row[:2]: row[4] for row in collect_rows(ingest_by_header(spark, sample_dir))
    } == dict(expected)


def test_reconcile_delivery_compares_row_sets_per_key(any_spark, data_folder):
    stations = [
        "PREC",
        "1,,-0.0,1",
        "2,B,1,2.5",
        "3,C,1,2",
        "3,D,1,1",
        "5,E",
        "x,N,1,1",
    ]
    incidents = [
        INCIDENT_HEADER,
        incident_line(1, area="01", address="1 Main St", lon=3),
    ]
    data_dir = data_folder(
        stations=[(1, "", 0, 1)] * 2
        + [
            (2, "B ", 1, 2),
            (3, "C", 1, 1),
            (3, "D", 1, 2),
            (4, "G", 1, 1),
            (None, "N", 1, 1),
        ],
        incidents_old=[incident(1)],
        csv_lines=file_lines("stations", "s", stations)
        + file_lines("incidents_new", "i", incidents),
    )
    assert_same_rows(
        reconcile_delivery(any_spark, data_dir),
        [
            ("incidents", 1, 1, 1, "changed", "address,lon"),
            ("stations", 1, 2, 1, "same", None),
            ("stations", 2, 1, 1, "changed", "division,station_lat"),
            ("stations", 3, 2, 2, "changed", ""),
            ("stations", 4, 1, 0, "stored_only", None),
            ("stations", 5, 0, 1, "delivered_only", None),
            ("stations", None, 1, 1, "same", None),
        ],
    )


def test_validation_and_upsert_map_columns_by_file_header(
    any_spark, data_folder, tmp_path
):
    ts = "01/02/2020 01:00:00 AM"
    narrow = [
        'Note,"AREA ",date occ,report_no',
        f'"a, b",07,{ts},1',
        "cut,7",
        f"x,y,{ts},2",
    ]
    wide = [
        "Report No,,DATE OCC,Vict Age,AREA,Area",
        f"3,,{ts},30,5,6",
        f",,{ts},30,5,6",
    ]
    files = {
        "incidents_old.csv": narrow,
        "incidents_new.csv": [*wide, "4" + "," * 100_000],
    }
    options = {
        "source_dir": write_files(tmp_path / "delivery", files),
        "by_header": True,
    }
    validated_dir = str(tmp_path / "checked")

    rejected_df = quarantine_bad_lines(
        any_spark, "unused", out_dir=validated_dir, **options
    )
    assert_same_rows(
        rejected_df.select("line_no", "reason"),
        [
            (3, "field_count"),
            (4, "bad_number"),
            (3, "missing_report_no"),
            (4, "field_count"),
        ],
    )
    accepted_df = any_spark.read.parquet(f"{validated_dir}/accepted")
    assert_same_rows(
        accepted_df.select("report_no", "date_occ", "area", "victim_age"),
        [(1, ts, 7, None), (3, ts, None, 30)],
    )

    data_dir = data_folder(incidents_old=[incident(1), incident(9, area=4)])
    merged_df = upsert_delivered_incidents(any_spark, data_dir, **options)
    assert_same_rows(
        merged_df.select("report_no", "area", "outcome"),
        [
            (1, 7, "replaced"),
            (2, None, "inserted"),
            (3, None, "inserted"),
            (9, 4, "kept"),
        ],
    )
