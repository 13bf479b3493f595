"""Backfill streaming queries by replaying historical data from stored tables."""

import json
import math
import posixpath
from collections import ChainMap
from collections.abc import Callable, Container, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    monotonically_increasing_id,
    spark_partition_id,
    unix_seconds,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions.dates import time_bucket
from blotter.operators.columns import standard_names, union_all
from blotter.operators.skew import estimated_bytes
from blotter.session import ROCKSDB_STATE, restoring
from blotter.sources.storage import (
    get_file_signatures,
    new_shared_path,
    glob_paths,
    move,
    overwrite_writer,
    read_text_file,
    write_text_file,
)
from blotter.sources.tables import table_path
from blotter.streaming.feeds import MAX_FILES_PER_BATCH, read_parquet_stream
from blotter.streaming.sinks import finish

# Minimum number of micro-batches per replay.
_MIN_BATCHES = 3

_MAX_BYTES_PER_WAVE = 64 << 30
_BYTES_PER_ORDERED_FILE = 16 << 20
_BYTES_PER_STATE_PARTITION = 8 << 20

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_LANDED_MARKER = "_LANDED"


def files_per_batch(num_files: int) -> int:
    """Return the number of files per trigger that splits a table into several micro-batches."""
    return min(max(1, num_files // _MIN_BATCHES), MAX_FILES_PER_BATCH)


def _read_files(
    spark: SparkSession, root: str, schema: StructType, paths: list[str]
) -> DataFrame:
    """Read a subset of a table's files, including its partition columns."""
    reader = spark.read.schema(schema)
    if glob_paths(spark, f"{root}/*=*"):
        reader = reader.option("basePath", root)
    return reader.parquet(*paths)


class Backfill:
    """Replays stored tables as streams and runs queries until all available data is processed.

    Data is never staged or processed twice, so reusing `out_dir` resumes the backfill and picks up
    rows added since the previous run.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir or new_shared_path(spark, "stream")
        self._input_bytes = 0

    def replay(
        self, tables: Sequence[str], *columns: str, order: Column | None = None
    ) -> DataFrame:
        """Union tables by position and stream the selected columns in at least three micro-batches.

        If `order` is given, rows are range-partitioned into files by it, which helps queries whose
        cost depends on the range of values in a batch. This does not guarantee arrival order.
        """

        def assign_partitions(df: DataFrame) -> DataFrame:
            if order is None:
                return df.withColumn(
                    "lot", monotonically_increasing_id() % _MIN_BATCHES
                )
            # Keep each range in one file. Round-robin assignment would spread it over every batch.
            parallelism = self.spark.sparkContext.defaultParallelism
            num_files = max(
                _MIN_BATCHES * parallelism,
                estimated_bytes(df) // _BYTES_PER_ORDERED_FILE,
            )
            df = df.repartitionByRange(num_files, order, xxhash64(*columns))
            return df.withColumn("lot", spark_partition_id() % _MIN_BATCHES)

        staging_dir, schema = self._land(tables, columns, assign_partitions)
        files_per_trigger = files_per_batch(
            len(glob_paths(self.spark, f"{staging_dir}/*/*/*.parquet"))
        )
        return read_parquet_stream(
            self.spark, f"{staging_dir}/*/lot=*", schema, files_per_trigger
        )

    def replay_in_order(self, table: str, time_col: str) -> Iterator[DataFrame]:
        """Publish a table's time buckets in ascending order, yielding the stream after each.

        The caller must let its queries catch up between buckets. This guarantees ordering on any
        file system, unlike relying on file modification times.
        """

        def assign_time_buckets(df: DataFrame) -> DataFrame:
            seconds = unix_seconds(time_col)
            start, end = (
                bound or 0 for bound in df.agg(F.min(seconds), F.max(seconds)).first()
            )
            num_buckets = max(
                _MIN_BATCHES, math.ceil(self._input_bytes / _MAX_BYTES_PER_WAVE)
            )
            bucket = time_bucket(seconds - start, (end - start) // num_buckets + 1)
            return df.withColumn("lot", format_string("%06d", bucket))

        staging_dir, schema = self._land([table], ["*"], assign_time_buckets)
        # Yield once even if nothing is pending: the last bucket may not be fully processed yet.
        for pending_dir in glob_paths(self.spark, f"{staging_dir}/*/lot=*") or [None]:
            if pending_dir:
                move(
                    self.spark,
                    pending_dir,
                    "released-".join(pending_dir.rsplit("lot=", 1)),
                )
            yield read_parquet_stream(
                self.spark, f"{staging_dir}/*/released-*", schema, files_per_batch=None
            )

    def _land(
        self,
        tables: Sequence[str],
        columns: Sequence[str],
        assign_partitions: Callable[[DataFrame], DataFrame],
    ) -> tuple[str, StructType]:
        """Stage rows added since the last load in `<staging_dir>/<number>/lot=*`.

        A load is committed once its manifest of source files is written. If any of those files have
        since been rewritten, new rows are found by diffing against the staged rows.
        """
        spark = self.spark
        staging_dir = f"{self.out_dir}/replayed/{'-'.join(tables)}"
        roots = [table_path(self.data_dir, name) for name in tables]
        schemas = [spark.read.parquet(root).schema for root in roots]
        file_signatures = [get_file_signatures(spark, [root]) for root in roots]
        manifest_paths = glob_paths(spark, f"{staging_dir}/*/{_LANDED_MARKER}")
        previous_files = (
            json.loads(read_text_file(spark, manifest_paths[-1]))
            if manifest_paths
            else {}
        )
        current_files = dict(ChainMap(*file_signatures))

        def read_excluding(excluded_paths: Container[str]) -> DataFrame:
            dfs = (
                _read_files(
                    spark,
                    root,
                    schema,
                    [path for path in paths if path not in excluded_paths],
                )
                for root, schema, paths in zip(roots, schemas, file_signatures)
            )
            return union_all(*map(standard_names, dfs)).select(*columns)

        source_df = read_excluding(())
        self._input_bytes += estimated_bytes(source_df)
        if previous_files != current_files:
            if previous_files.items() <= current_files.items():
                new_df = read_excluding(previous_files)
            else:
                reader = spark.read.schema(source_df.schema).option(
                    "recursiveFileLookup", True
                )
                new_df = source_df.exceptAll(
                    reader.parquet(*map(posixpath.dirname, manifest_paths))
                )
            load_dir = f"{staging_dir}/{len(manifest_paths):06d}"
            overwrite_writer(assign_partitions(new_df)).partitionBy("lot").parquet(
                load_dir
            )
            write_text_file(
                spark, f"{load_dir}/{_LANDED_MARKER}", json.dumps(current_files)
            )
        return staging_dir, source_df.schema

    def run(
        self,
        start_query: Callable[..., StreamingQuery | tuple[StreamingQuery, ...]],
        *inputs: DataFrame,
    ) -> None:
        """Call a `start_*` function with the inputs and wait until all available data is processed.

        Every state partition writes files in every micro-batch, and Spark never coalesces them, so
        small backfills use fewer shuffle partitions than the session setting. Large backfills keep
        their state on disk in RocksDB.
        """
        target_partitions = self._input_bytes // _BYTES_PER_STATE_PARTITION
        parallelism = self.spark.sparkContext.defaultParallelism
        # A query copies the session config on start, so it is safe to restore it afterwards.
        with restoring(self.spark, _SHUFFLE_PARTITIONS_KEY, *ROCKSDB_STATE) as conf:
            conf.set(
                _SHUFFLE_PARTITIONS_KEY,
                min(
                    int(conf.get(_SHUFFLE_PARTITIONS_KEY)),
                    max(target_partitions, parallelism),
                ),
            )
            if target_partitions > parallelism:
                for key, value in ROCKSDB_STATE.items():
                    conf.set(key, value)
            queries = start_query(*inputs, self.out_dir)
        finish(*(queries if isinstance(queries, tuple) else [queries]))
