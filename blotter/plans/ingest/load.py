"""Load a delivery of CSV files and the code list.

The jobs read the files in `source_dir`. If it is omitted, they first unpack the archived delivery
from the data directory.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    length,
    lit,
    posexplode,
)

from blotter.operators.columns import union_all, columns_as_strings
from blotter.schemas import CSV_DATASETS, INCIDENT_DATASETS, INCIDENTS
from blotter.session import run_concurrently
from blotter.sources.archive import unpack_archive
from blotter.sources.csv_headers import scan_csv_by_header
from blotter.sources.delivery import DATASETS, dataset_paths, read_dataset
from blotter.sources.storage import new_shared_path
from blotter.sources.tables import table_path, write_parquet


def ingest_to_parquet(
    spark: SparkSession, source_dir: str, out_dir: str, by_header: bool = False
) -> dict[str, DataFrame]:
    """Convert the delivered files into six Parquet tables in `out_dir` and return them by name."""

    def convert(dataset: str) -> DataFrame:
        df = read_dataset(spark, source_dir, dataset, by_header=by_header)
        return write_parquet(df, table_path(out_dir, dataset))

    return dict(
        zip(
            DATASETS,
            run_concurrently(spark, [partial(convert, name) for name in DATASETS]),
        )
    )


def _unpivot_table(name: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell: its string `value`, column `index` and a `weight` of 1."""
    # Headers may contain dots or backticks, so columns are referenced by position.
    df = df.toDF(*map(str, range(len(df.columns))))
    # A zero-weight placeholder row per column keeps the columns of an empty table in the result.
    placeholders = df.sparkSession.range(len(df.columns), numPartitions=1)
    return (
        df.select(lit(name), posexplode(array(*columns_as_strings(df))), lit(1))
        .union(placeholders.select(lit(name), col("id").cast("int"), lit(None), lit(0)))
        .toDF("table_name", "index", "value", "weight")
    )


def profile_columns(tables: Mapping[str, DataFrame], *extra_aggs: Column) -> DataFrame:
    """Compute exact row, non-null and distinct counts for every column.

    `extra_aggs` are additional aggregate expressions over the string column `value`.
    """
    return (
        union_all(*(_unpivot_table(name, df) for name, df in tables.items()))
        .groupBy("table_name", (col("index") + 1).alias("column_no"))
        .agg(
            F.sum("weight").alias("row_count"),
            count("value").alias("filled_count"),
            count_distinct("value").alias("distinct_count"),
            *extra_aggs,
        )
    )


def ingest_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    out_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Convert a delivery into six Parquet tables, overwriting existing ones, and profile them.

    Fields are mapped by position. Use `by_header` for files with extra or reordered columns.
    """
    source_dir = source_dir or unpack_archive(spark, data_dir)
    out_dir = out_dir or new_shared_path(spark, "tables")
    return profile_columns(ingest_to_parquet(spark, source_dir, out_dir, by_header))


def ingest_by_header(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge files with differing headers into one table per dataset, keeping every column.

    Columns are matched and named by lowercased header, and types are inferred from all values.
    `source_dir` defaults to the archived export in the data directory. Returns a profile of the
    written columns, where `value_sum` is the sum of numeric values or of string lengths.
    """
    source_dir = source_dir or unpack_archive(
        spark, data_dir, CSV_DATASETS, table="export_lines"
    )
    out_dir = out_dir or new_shared_path(spark, "tables")
    paths = {
        name: files
        for name in CSV_DATASETS
        if (files := dataset_paths(spark, source_dir, name))
    }

    def convert(dataset: str) -> DataFrame:
        df = scan_csv_by_header(
            spark, paths[dataset], name_of=lambda header: header.strip(" ").lower()
        )
        return write_parquet(df, table_path(out_dir, dataset)) if df.columns else df

    tables = dict(
        zip(paths, run_concurrently(spark, [partial(convert, name) for name in paths]))
    )
    column_metadata = spark.createDataFrame(
        [
            (name, column_no, *name_and_type)
            for name in tables
            for column_no, name_and_type in enumerate(tables[name].dtypes, start=1)
        ],
        "table_name string, column_no int, column_name string, column_type string",
    )
    profile = profile_columns(
        tables or {"": spark.range(0)},
        F.sum(length("value")).alias("characters"),
        F.sum(col("value").try_cast("double")).alias("total"),
    )
    value_sum = expr(
        "coalesce(if(column_type = 'string', characters, total), 0) AS value_sum"
    )
    return profile.join(column_metadata, ["table_name", "column_no"]).select(
        *(col("table_name").alias("dataset"), "column_name", "column_type"),
        *("row_count", "filled_count", "distinct_count", value_sum),
    )


def load_incident_files(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    by_header: bool = False,
) -> DataFrame:
    """Read both incident datasets into one typed DataFrame, ignoring header names by default.

    A malformed line still produces a row, with null for each missing or unparseable field. Use
    `by_header` for files with extra or reordered columns.
    """
    source_dir = source_dir or unpack_archive(spark, data_dir, INCIDENT_DATASETS)

    def load(dataset: str) -> DataFrame:
        df = read_dataset(spark, source_dir, dataset, by_header=by_header)
        return df.select(lit(dataset).alias("dataset"), *INCIDENTS.names)

    return union_all(*map(load, INCIDENT_DATASETS))
