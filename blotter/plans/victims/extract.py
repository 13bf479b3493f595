"""A row-level extract of assaults, for use outside the cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from blotter.functions.cases import ASSAULT, age_group
from blotter.functions.dates import event_time
from blotter.operators.columns import with_required
from blotter.operators.ordered import add_row_numbers
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import read_incidents, write_parquet


def export_assault_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    offence: str = ASSAULT,
) -> DataFrame:
    """Write all dated aggravated assaults as one extract, numbered in time order.

    The files of `<out_dir>/assault_extract`, taken by name, hold the rows in `row_no` order.
    """
    out_dir = out_dir or new_shared_path(spark, "extract")
    sort_columns = ("occurred_at", "report_no", "area", "victim_age")
    assaults = read_incidents(spark, data_dir).filter(
        col("crime_desc").contains(offence)
    )
    dated_assaults = with_required(
        assaults, occurred_at=event_time(col("date_occ"))
    ).select(*sort_columns)
    extract = add_row_numbers(
        dated_assaults, [asc_nulls_last(column) for column in sort_columns], "row_no"
    ).select(
        "row_no",
        "report_no",
        "occurred_at",
        "area",
        "victim_age",
        age_group(col("victim_age")).alias("age_group"),
    )
    return write_parquet(extract, f"{out_dir}/assault_extract")
