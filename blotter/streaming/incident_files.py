"""Streaming ingestion of incident CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from blotter.functions.cases import is_assault
from blotter.operators.columns import union_all
from blotter.plans.closures.counts import with_year
from blotter.schemas import INCIDENT_DATASETS, INCIDENTS
from blotter.sources.archive import unpack_new_files
from blotter.sources.csv_files import read_data_lines, parse_lines
from blotter.sources.delivery import check_delivery_exists, dataset_pattern
from blotter.sources.storage import new_shared_path, glob_paths
from blotter.streaming.backfill import files_per_batch
from blotter.streaming.feeds import MAX_FILES_PER_BATCH
from blotter.streaming.sinks import append_to, finish


def read_incident_stream(
    spark: SparkSession, source_dir: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream typed rows from both incident datasets in a delivery, adding a `dataset` column."""

    def read_dataset_stream(dataset: str) -> DataFrame:
        reader = spark.readStream.option("maxFilesPerTrigger", max_files)
        lines = read_data_lines(reader, dataset_pattern(source_dir, dataset))
        return parse_lines(lines, INCIDENTS).withColumn("dataset", lit(dataset))

    return union_all(*map(read_dataset_stream, INCIDENT_DATASETS))


def start_incident_load(
    incidents: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each incident exactly once to the Parquet table `<out_dir>/incidents`."""
    return append_to(incidents, out_dir, "incidents", every)


def stream_incident_files(
    spark: SparkSession,
    data_dir: str,
    *,
    source_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest the available incident files exactly once and return counts by dataset and year.

    Reads from `source_dir` if given; otherwise unpacks the archived delivery from `data_dir`.
    """
    out_dir = out_dir or new_shared_path(spark, "stream")
    if source_dir:
        check_delivery_exists(spark, source_dir)
    source_dir = source_dir or unpack_new_files(
        spark, data_dir, INCIDENT_DATASETS, f"{out_dir}/unpacked"
    )
    dataset_paths = (
        glob_paths(spark, dataset_pattern(source_dir, dataset))
        for dataset in INCIDENT_DATASETS
    )
    file_count = max(
        len(read_data_lines(spark.read, paths).inputFiles()) for paths in dataset_paths
    )
    incidents = read_incident_stream(spark, source_dir, files_per_batch(file_count))
    finish(start_incident_load(incidents, out_dir))
    return (
        with_year(spark.read.schema(incidents.schema).parquet(f"{out_dir}/incidents"))
        .groupBy("dataset", "year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("report_no").alias("report_count"),
            count_if(is_assault(col("crime_desc"))).alias("assault_count"),
        )
    )
