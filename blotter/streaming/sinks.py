"""Idempotent streaming sinks: replaying a batch after a restart does not change the output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, max_by, sequence, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from blotter.functions.dates import SECONDS_PER_DAY, time_bucket
from blotter.sources.storage import glob_paths, overwrite_writer

_PERIOD_DAYS = 182

# Filters skip whole Parquet pages, so sorted files use a tenth of the default rows per page.
_SORTED_PAGE_ROWS = 2000


def build_stream_writer(
    stream: DataFrame, out_dir: str, name: str, output_mode: str, every: str | None
) -> DataStreamWriter:
    """Build a writer that checkpoints in `out_dir`. Without `every`, it stops once caught up."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{out_dir}/checkpoints/{name}")
        .trigger(**trigger)
    )


def append_to(
    stream: DataFrame, out_dir: str, name: str, every: str | None
) -> StreamingQuery:
    """Append each row exactly once to the Parquet table `<out_dir>/<name>`."""
    return build_stream_writer(stream, out_dir, name, "append", every).start(
        f"{out_dir}/{name}", "parquet"
    )


def finish(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate, stopping all if one fails or the wait is interrupted."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def period_of(time: Column) -> Column:
    """Return a timestamp's half-year period, the partition key of growing streaming tables."""
    return time_bucket(unix_seconds(time), _PERIOD_DAYS * SECONDS_PER_DAY)


def periods_between(df: DataFrame, start: Column, end: Column) -> list[int]:
    """Collect the periods that overlap any row's time range. There are only about two per year."""
    periods = df.select(explode(sequence(period_of(start), period_of(end))))
    return [period for (period,) in periods.distinct().collect()]


class BatchLog:
    """A log with one Parquet directory per micro-batch. A replayed batch overwrites its directory.

    If there is a `period` column, batches are partitioned by it so periods can be read separately.
    Files are sorted by the columns in `order`, which enables data skipping for filters on them.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, order: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)
        self.order = order

    def write(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(self.schema.names)
        partition_cols = []
        if "period" in df.columns:
            df = df.withColumn("in", df.period).hint("rebalance", "in")
            partition_cols = ["in"]
        options = {}
        if self.order:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
            options["parquet.page.row.count.limit"] = _SORTED_PAGE_ROWS
        overwrite_writer(df).options(**options).partitionBy(partition_cols).parquet(
            f"{self.path}/{batch_id}"
        )

    def periods(self, batch_id: int) -> set[int]:
        """Return the periods in a batch, parsed from its partition directory names."""
        partition_dirs = glob_paths(self.spark, f"{self.path}/{batch_id}/in=*")
        return {int(path.rpartition("=")[2]) for path in partition_dirs}

    def batch_ids(self, before: int | None = None) -> list[int]:
        """Return the IDs of committed batches in ascending order."""
        markers = glob_paths(self.spark, f"{self.path}/*/_SUCCESS")
        committed_ids = sorted(int(marker.split("/")[-2]) for marker in markers)
        return [
            batch_id
            for batch_id in committed_ids
            if before is None or batch_id < before
        ]

    def read(
        self, batch_ids: Sequence[int], periods: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches, optionally limited to `periods`."""
        paths = [f"{self.path}/{batch_id}" for batch_id in batch_ids]
        if paths and periods is not None:
            batch_glob, period_glob = (
                ",".join(map(str, ids)) for ids in (batch_ids, periods)
            )
            paths = glob_paths(
                self.spark, f"{self.path}/{{{batch_glob}}}/in={{{period_glob}}}"
            )
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch, or return an empty DataFrame if there is none."""
        return self.read(self.batch_ids()[-1:])


class AppendOnlyTable:
    """An append-only table in which each batch writes only its new rows.

    The table is periodically compacted into a full snapshot, so reads can skip all older batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        batches_per_snapshot: int = 20,
        order: Sequence[str] = (),
    ):
        self.batches_per_snapshot = batches_per_snapshot
        self._changes = BatchLog(spark, f"{path}/changes", columns, order)
        self._snapshots = BatchLog(spark, f"{path}/snapshots", columns, order)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, overwriting any earlier attempt at the same batch."""
        self._changes.write(df, batch_id)
        if (batch_id + 1) % self.batches_per_snapshot == 0:
            snapshot_ids = self._snapshots.batch_ids(before=batch_id)
            snapshot = self._merge(
                snapshot_ids, self._changes.batch_ids(before=batch_id + 1)
            )
            self._snapshots.write(snapshot, batch_id)

    def added_by(
        self, batch_id: int, periods: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the rows written by one batch, optionally limited to `periods`."""
        return self._changes.read([batch_id], periods)

    def periods_added_by(self, batch_id: int) -> set[int]:
        """Return the periods that one batch wrote to, without scanning any data."""
        return self._changes.periods(batch_id)

    def read(
        self, before: int | None = None, periods: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was prior to batch `before` or limited to `periods`."""
        snapshot_ids = self._snapshots.batch_ids(before)
        change_ids = self._changes.batch_ids(before)
        return self._merge(snapshot_ids, change_ids, periods)

    def _merge(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        periods: Sequence[int] | None = None,
    ) -> DataFrame:
        newer_ids = [
            batch_id
            for batch_id in change_ids
            if batch_id > max(snapshot_ids, default=-1)
        ]
        snapshot = self._snapshots.read(snapshot_ids[-1:], periods)
        return snapshot.union(self._changes.read(newer_ids, periods))


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table: upserts go to a changelog, and reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        keys: Sequence[str],
        batches_per_snapshot: int = 20,
        order: Sequence[str] = (),
    ):
        changelog_columns = f"{columns}, batch_id bigint, deleted boolean"
        super().__init__(spark, path, changelog_columns, batches_per_snapshot, order)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. Rows marked `deleted` are tombstones."""
        deleted = col("deleted") if "deleted" in df.columns else lit(False)
        metadata_cols = {"batch_id": lit(batch_id).cast("bigint"), "deleted": deleted}
        self.append(df.withColumns(metadata_cols), batch_id)

    def read(
        self, before: int | None = None, periods: Sequence[int] | None = None
    ) -> DataFrame:
        return super().read(before, periods).drop("batch_id", "deleted")

    def log(
        self, before: int | None = None, periods: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the raw changelog without a shuffle, including superseded rows and tombstones."""
        snapshot_ids = self._snapshots.batch_ids(before)
        change_ids = self._changes.batch_ids(before)
        return super()._merge(snapshot_ids, change_ids, periods)

    def _merge(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        periods: Sequence[int] | None = None,
    ) -> DataFrame:
        return self.latest(super()._merge(snapshot_ids, change_ids, periods))

    def latest(self, changelog: DataFrame) -> DataFrame:
        """Return the latest changelog row for each key, unless that row is a tombstone."""
        value_cols = [column for column in changelog.columns if column not in self.keys]
        return (
            changelog.groupBy(self.keys)
            .agg(*(max_by(column, "batch_id").alias(column) for column in value_cols))
            .filter(~col("deleted"))
            .select(changelog.columns)
        )
