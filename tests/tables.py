"""Helpers for building test rows and writing them to data directories."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.schemas import INCIDENTS, SCHEMAS, SOURCE_HEADERS

START = datetime(2020, 3, 1)

INCIDENT_HEADER = ",".join(SOURCE_HEADERS[name] for name in INCIDENTS.names)


def after_start(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def source_time(time: datetime) -> str:
    return time.strftime("%m/%d/%Y %I:%M:%S %p")


def incident(report_no: int = 1, **values) -> dict:
    defaults = {
        "report_no": report_no,
        "date_rptd": source_time(START),
        "date_occ": source_time(START),
        "area": 1,
        "crime_desc": "AGGRAVATED ASSAULT",
        "victim_age": 30,
        "status_desc": "Invest Cont",
        "mocodes": None,
        "address": "1 MAIN ST",
        "zip_code": 90001,
        "lat": 10.0,
        "lon": 10.0,
    }
    return defaults | values


def update(update_id: int, report_no: int, changed_at: datetime, **values) -> dict:
    defaults = {
        "update_id": update_id,
        "report_no": report_no,
        "changed_at": changed_at,
        "received_at": changed_at,
        "status_desc": "Arrest Made",
        "withdrawn": False,
    }
    return defaults | values


def csv_line(values: Sequence) -> str:
    fields = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + f.replace('"', '""') + '"' if "," in f or '"' in f else f for f in fields
    )


def incident_line(report_no: int = 1, **values) -> str:
    return csv_line(list(incident(report_no, **values).values()))


def file_lines(dataset: str, file_name: str, lines: Sequence[str]) -> list[tuple]:
    return [
        (file_name, line_no, dataset, text)
        for line_no, text in enumerate(lines, start=1)
    ]


def _arrow_table(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from the rows, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_arrow_table(rows, schema), schema)


def write_rows(path: Path, table_name: str, rows: Sequence[dict | tuple]) -> None:
    """Atomically write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_arrow_table(rows, SCHEMAS[table_name]), temp_path)
    temp_path.rename(path)


def write_tables(folder: Path, files: int = 1, **tables: Sequence[dict | tuple]) -> str:
    """Write a data directory with `files` part files per table. Omitted tables are left empty."""
    for name in SCHEMAS.keys() - {"mo_codes"}:
        for part in range(files):
            rows = list(tables.get(name, ()))[part::files]
            write_rows(folder / f"{name}.parquet" / f"part-{part}.parquet", name, rows)
    return str(folder)


def write_files(folder: Path, files: dict[str, Sequence[str]]) -> str:
    """Write text files under `folder` from a mapping of relative paths to lines."""
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(folder)
