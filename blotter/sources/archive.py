"""Extract an archived delivery (a table of CSV lines plus `mo_lines`) to files."""

from collections.abc import Sequence
from posixpath import dirname

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, floor, lit, md5, struct

from blotter.operators.joins import join_lookup
from blotter.settings import LINES_PER_FILE
from blotter.sources.csv_lines import FILE_KEY, filter_nonblank_lines
from blotter.sources.delivery import CODE_LIST, DATASETS
from blotter.sources.storage import (
    fingerprint,
    new_shared_path,
    glob_paths,
    overwrite_writer,
    write_once,
)
from blotter.sources.tables import read_table, table_path


def unpack_archive(
    spark: SparkSession,
    data_dir: str,
    datasets: Sequence[str] = DATASETS,
    folder: str | None = None,
    table: str = "csv_lines",
) -> str:
    """Extract archived datasets to a directory and return its path.

    If `folder` already contains exactly this archive, the write is skipped so that downstream
    readers can resume.
    """

    def write(target_dir: str) -> None:
        lines = filter_nonblank_lines(
            read_table(spark, data_dir, table), set(datasets) - {CODE_LIST}
        )
        code_lines = (
            read_table(spark, data_dir, "mo_lines") if CODE_LIST in datasets else None
        )
        _write_files(lines, code_lines, target_dir)

    if folder is None:
        folder = new_shared_path(spark, "delivery")
        write(folder)
    else:
        archive_paths = glob_paths(spark, table_path(data_dir, f"{{{table},mo_lines}}"))
        source_fingerprint = f"{fingerprint(spark, archive_paths)} {sorted(datasets)}"
        write_once(spark, folder, source_fingerprint, lambda: write(folder))
    return folder


def unpack_new_files(
    spark: SparkSession, data_dir: str, datasets: Sequence[str], folder: str
) -> str:
    """Incrementally extract archived CSV files and return a glob matching all extracted batches.

    Existing output is never rewritten, so a stream watching `folder` sees each file once.
    """
    success_markers = glob_paths(spark, f"{folder}/*/names/_SUCCESS")
    lines = filter_nonblank_lines(read_table(spark, data_dir, "csv_lines"), datasets)
    extracted_files = spark.read.schema(lines.select(*FILE_KEY).schema).parquet(
        *map(dirname, success_markers)
    )
    lines = join_lookup(lines, extracted_files, FILE_KEY, "anti")
    if not lines.isEmpty():
        batch_dir = f"{folder}/{len(success_markers):06d}"
        _write_files(lines, None, batch_dir)
        lines.select(*FILE_KEY).distinct().write.parquet(f"{batch_dir}/names")
    return f"{folder}/*"


def _write_files(lines: DataFrame, code_lines: DataFrame | None, folder: str) -> None:
    # Split large files into chunks, each starting with the header, so that the write stays
    # parallel even when one file holds much of the delivery.
    part_index = floor(col("line_no") / LINES_PER_FILE.of(lines.sparkSession))
    lines = lines.withColumn("part", part_index)
    lines = lines.unionByName(_headers_of_later_parts(lines))
    if code_lines is not None:
        file_columns = {
            "dataset": lit(CODE_LIST),
            "file_name": lit(f"{CODE_LIST}.txt"),
            "part": part_index,
        }
        lines = lines.unionByName(code_lines.withColumns(file_columns))
    # Archived file names can be arbitrary text, so use their hash in the partition path.
    partitioned_lines = (
        lines.withColumn("part", concat_ws("-", md5("file_name"), "part"))
        .repartition("dataset", "part")
        .sortWithinPartitions("dataset", "part", "line_no")
        .select("dataset", "part", "line_text")
    )
    overwrite_writer(partitioned_lines).partitionBy("dataset", "part").text(folder)


def _headers_of_later_parts(lines: DataFrame) -> DataFrame:
    first_lines = lines.groupBy(*FILE_KEY, "part").agg(
        F.min(struct("line_no", "line_text")).alias("first")
    )
    return (
        first_lines.withColumn(
            "header", F.min("first").over(Window.partitionBy(*FILE_KEY))
        )
        .filter(col("first.line_no") > col("header.line_no"))
        .select(*FILE_KEY, "part", "header.*")
    )
