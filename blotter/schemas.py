"""Schemas of the stored tables, and their column headers in the source files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INCIDENTS = _table(
    report_no=LongType(),
    date_rptd=StringType(),
    date_occ=StringType(),
    area=LongType(),
    crime_desc=StringType(),
    victim_age=IntegerType(),
    status_desc=StringType(),
    mocodes=StringType(),
    address=StringType(),
    zip_code=LongType(),
    lat=DoubleType(),
    lon=DoubleType(),
)

_FILE_LINES = _table(
    file_name=StringType(),
    line_no=LongType(),
    dataset=StringType(),
    line_text=StringType(),
)

SCHEMAS = {
    "incidents_old": INCIDENTS,
    "incidents_new": INCIDENTS,
    "stations": _table(
        prec=LongType(),
        division=StringType(),
        station_lon=DoubleType(),
        station_lat=DoubleType(),
    ),
    "zip_population": _table(
        zip_code=LongType(),
        population=IntegerType(),
        households=IntegerType(),
        median_age=DoubleType(),
    ),
    "zip_income": _table(
        zip_code=LongType(), community=StringType(), income_text=StringType()
    ),
    "mo_lines": _table(line_no=LongType(), line_text=StringType()),
    "mo_codes": _table(mo_code=StringType(), description=StringType()),
    "csv_lines": _FILE_LINES,
    "export_lines": _FILE_LINES,
    "case_updates": _table(
        update_id=LongType(),
        report_no=LongType(),
        changed_at=TimestampType(),
        received_at=TimestampType(),
        status_desc=StringType(),
        withdrawn=BooleanType(),
    ),
}

# The incident tables, older first.
INCIDENT_DATASETS = ("incidents_old", "incidents_new")

# The tables that are delivered as CSV files.
CSV_DATASETS = (*INCIDENT_DATASETS, "stations", "zip_population", "zip_income")

# Maps each column name to its header in the publisher's source files.
SOURCE_HEADERS = {
    "report_no": "Report No",
    "date_rptd": "Date Rptd",
    "date_occ": "DATE OCC",
    "area": "AREA",
    "crime_desc": "Crm Cd Desc",
    "victim_age": "Vict Age",
    "status_desc": "Status Desc",
    "mocodes": "Mocodes",
    "address": "Address",
    "zip_code": "Zip Code",
    "lat": "LAT",
    "lon": "LON",
    "prec": "PREC",
    "division": "DIVISION",
    "station_lon": "X",
    "station_lat": "Y",
    "population": "Total Population",
    "households": "Total Households",
    "median_age": "Median Age",
    "community": "Community",
    "income_text": "Estimated Median Income",
}
