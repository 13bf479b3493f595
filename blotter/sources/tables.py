"""Read and write tables, each stored as a `<name>.parquet` file or directory in `data_dir`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blotter.operators.code_lists import split_code_lines
from blotter.operators.columns import validate_column_types, standard_names, union_all
from blotter.operators.ordered import add_row_numbers
from blotter.schemas import INCIDENT_DATASETS
from blotter.sources.storage import exists, overwrite_writer


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, normalizing any raw publisher headers to standard column names."""
    return standard_names(spark.read.parquet(path))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory by name."""
    return scan_parquet(spark, table_path(data_dir, name))


def read_incident_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the older and newer incident tables, validating types and aligning them by position."""
    old_df, new_df = (
        read_table(spark, data_dir, dataset) for dataset in INCIDENT_DATASETS
    )
    validate_column_types(old_df, new_df)
    return old_df, new_df.toDF(*old_df.columns)


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both incident tables, keeping duplicates."""
    return union_all(
        *(read_table(spark, data_dir, dataset) for dataset in INCIDENT_DATASETS)
    )


def read_incidents_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both incident tables, adding a `source` column with each row's table name."""
    named_tables = zip(INCIDENT_DATASETS, read_incident_tables(spark, data_dir))
    return union_all(
        *(rows.withColumn("source", lit(name)) for name, rows in named_tables)
    )


def read_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the code list as `mo_code` and `description`, with its original order in `line_no`."""
    if exists(spark, table_path(data_dir, "mo_lines")):
        return split_code_lines(read_table(spark, data_dir, "mo_lines"), "line_text")
    # An ingested code list has no line numbers, but its rows are stored in source file order.
    order_by = ("file_name", "row_index")
    codes = read_table(spark, data_dir, "mo_codes").select(
        "*", *(f"_metadata.{c}" for c in order_by)
    )
    return add_row_numbers(codes, order_by, "line_no").drop(*order_by)


def read_mo_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read MO codes and descriptions from `mo_lines`, falling back to the ingested table."""
    if exists(spark, table_path(data_dir, "mo_lines")):
        return read_code_lines(spark, data_dir).drop("line_no")
    return read_table(spark, data_dir, "mo_codes")


def write_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `path` with the rows and return a DataFrame that reads the written files."""
    overwrite_writer(rows).partitionBy(*partition_by).parquet(path)
    # Spark moves partition columns to the end on read, so restore the original column order.
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df
