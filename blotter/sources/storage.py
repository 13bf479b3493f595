"""Shared cluster storage and file utilities for any Hadoop-compatible file system."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, unix_millis, xxhash64

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark would resolve the path to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern, in ascending order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a full-overwrite writer, even if the session uses dynamic partition overwrite."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, target)
    if not fs.rename(_get_fs_and_path(spark, source)[1], hadoop_path):
        raise OSError(f"Could not move {source} to {target}")


def _write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, temp_path, path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    _write_file(spark, path, text.encode())


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_file_signatures(spark: SparkSession, paths: list[str]) -> dict[str, str]:
    """Map each file under `paths` to its size and modification time, for change detection."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    signature = concat_ws(" ", "length", unix_millis("modificationTime"))
    return dict(files.select("path", signature).collect())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Return a digest of the paths, sizes and modification times of the files under `paths`."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    count, digest = files.agg(
        F.count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count} files {digest}"


def write_once(
    spark: SparkSession,
    directory: str,
    source_fingerprint: str,
    write: Callable[[], object],
) -> None:
    """Call `write` to overwrite the directory, unless it already completed for this fingerprint."""
    marker_path = f"{directory}/_ORIGIN"
    if not (
        is_write_complete(spark, directory)
        and read_text_file(spark, marker_path) == source_fingerprint
    ):
        write()
        write_text_file(spark, marker_path, source_fingerprint)


def shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="blotter-"))
    return configured_dir or sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{shared_folder(spark)}/blotter-{label}-{uuid.uuid4().hex}"


def write_shared_file(
    spark: SparkSession, label: str, suffix: str, content: bytes
) -> str:
    """Write bytes to a new file in the shared directory. It is deleted on application exit."""
    path = new_shared_path(spark, label) + suffix
    _write_file(spark, path, content)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared directory so that it survives executor loss.

    This truncates lineage and gives Spark accurate size statistics. The output goes to a new
    subdirectory, which is deleted by `release_materialized` or on application exit.
    """
    spark = rows.sparkSession
    directory = new_shared_path(spark, "step")
    rows.write.mode("errorifexists").parquet(directory)
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(directory)
    _materialized_folders[materialized_df] = directory
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if directory := _materialized_folders.pop(df, None):
            fs, hadoop_path = _get_fs_and_path(df.sparkSession, directory)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory, preserving partitions and the row order within them."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame within a `with` block, giving Spark accurate size statistics.

    Lineage is preserved, so lost partitions are recomputed. Unlike `materialize`, this leaves no
    files behind, which matters for long-running streams.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
