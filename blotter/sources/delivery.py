"""Read a delivery from the publisher: a directory of CSV files and the code list.

A dataset consists of every file or subdirectory whose name starts with the dataset name or is
`dataset=<name>`.
"""

from pyspark.sql import DataFrame, SparkSession

from blotter.functions.csv_fields import DOUBLED_QUOTE
from blotter.operators.code_lists import split_code_lines
from blotter.schemas import CSV_DATASETS, SCHEMAS
from blotter.sources.csv_files import scan_csv
from blotter.sources.csv_headers import scan_csv_by_header
from blotter.sources.storage import exists, fingerprint, glob_paths

CODE_LIST = "mo_codes"
DATASETS = (*CSV_DATASETS, CODE_LIST)


def dataset_pattern(source_dir: str, dataset: str) -> str:
    """Return the glob pattern matching a dataset's files and subdirectories."""
    return f"{source_dir}/{{{dataset}*,dataset={dataset}}}"


def check_delivery_exists(spark: SparkSession, source_dir: str) -> None:
    """Raise if `source_dir` is missing, so a mistyped path is not treated as an empty delivery."""
    if not exists(spark, source_dir):
        raise FileNotFoundError(f"There is no delivery at {source_dir}")


def dataset_paths(spark: SparkSession, source_dir: str, *datasets: str) -> list[str]:
    """List a delivery's files and subdirectories for the given datasets."""
    check_delivery_exists(spark, source_dir)
    patterns = (dataset_pattern(source_dir, dataset) for dataset in datasets)
    return [path for pattern in patterns for path in glob_paths(spark, pattern)]


def read_dataset(
    spark: SparkSession,
    source_dir: str,
    dataset: str,
    *,
    escape: str = DOUBLED_QUOTE,
    by_header: bool = False,
) -> DataFrame:
    """Read a dataset into a typed DataFrame, which is empty if the dataset has no files."""
    paths = dataset_paths(spark, source_dir, dataset)
    if dataset == CODE_LIST:
        return split_code_lines(
            spark.read.text(paths, recursiveFileLookup=True), "value"
        )
    scan = scan_csv_by_header if by_header else scan_csv
    return scan(spark, paths, SCHEMAS[dataset], escape)


def delivery_fingerprint(spark: SparkSession, source_dir: str) -> str:
    """Return a fingerprint that changes whenever any file in the delivery changes."""
    return fingerprint(spark, dataset_paths(spark, source_dir, *DATASETS))
