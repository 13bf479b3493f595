"""Tests for running jobs by name from the CLI."""

from pathlib import Path

import pytest

from blotter import cli
from blotter.catalog import JOBS
from tests.compare import collect_rows
from tests.tables import incident


@pytest.mark.parametrize(
    ("command", "option", "value"),
    [
        ("top_precincts data --ranks 5", "ranks", 5),
        ("top_precincts data --open-statuses A B", "open_statuses", ["A", "B"]),
        ("closure_rates_as_of data --days-after 7", "days_after", [7]),
        ("near_repeat_incidents data --radius-km 1.5", "radius_km", 1.5),
        ("ingest_sources data --by-header", "by_header", True),
        ("ingest_sources data --out-dir there", "out_dir", "there"),
        (
            'assaults_by_age_group data --bands [["All",1,null]]',
            "bands",
            [["All", 1, None]],
        ),
        ("assaults_by_custom_age_group data --rule builtins:hex", "rule", hex),
    ],
)
def test_options_are_parsed_as_job_parameter_types(command, option, value):
    assert getattr(cli.build_parser().parse_args(command.split()), option) == value


def test_job_prints_and_saves_result(spark, data_folder, out_dir, capsys):
    data_dir = data_folder(incidents_old=[incident(crime_desc="THEFT")])
    cli.main(
        ["assaults_by_age_group", data_dir, "--offence", "THEFT", "--save", out_dir]
    )
    assert "Adults" in capsys.readouterr().out
    assert collect_rows(spark.read.parquet(out_dir)) == [("Adults", 1)]
    with pytest.raises(SystemExit, match="exists already"):
        cli.main(["assaults_by_age_group", data_dir, "--save", out_dir])


def test_help_and_readme_list_every_job():
    help_text = cli.build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []
