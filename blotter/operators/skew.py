"""Helpers for data skew: size estimation, hot key detection, salting and repartitioning."""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    element_at,
    from_json,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from blotter.settings import MIN_HOT_KEY_ROWS, SMALL_INPUT_BYTES

# Any key ranked below this limit holds less than a thousandth of the rows.
_MAX_HOT_KEYS = 1000

# The sample is sized so that the smallest possible hot key appears about this many times.
_HOT_KEY_SAMPLE_HITS = 50

# Salt buckets hash unevenly to partitions, so each bucket is kept smaller than a partition.
_SPLITS_PER_PARTITION = 4

# A join outputs about this many rows in the time it takes to read one from a shuffle.
_ROWS_PER_READ = 50

_MERGE_GROUPS = 256

# Spark does not split input finer than this.
_MIN_SPLIT_BYTES = 4 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate: file sizes for a scan, pessimistic after a join or groupBy."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most `limit`; otherwise return None."""
    head = rows.limit(limit + 1).collect()
    return head if len(head) <= limit else None


def long_array(values: Sequence[int]) -> Column:
    """Build a bigint array literal, sending all of its values to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def hot_key_salt_buckets(
    rows: DataFrame, keys: Sequence[str], cost: int = 1
) -> Column | None:
    """Return an expression for each key's number of salt buckets, or None if no key is hot.

    A key is hot if it would fill a quarter of an average partition. `cost` is the processing cost
    per row, relative to a row in a plain join.

    Key counts are estimated from a sample. They only affect partitioning, so a missed hot key hurts
    performance but not correctness. The bucket counts are literals, so retried tasks partition
    their rows the same way.
    """
    if is_small(rows):
        return None
    key_hash = _key_hash(rows, keys)
    key_counts = _sample_keys(rows, key_hash).rollup("key_hash").sum("rows")
    return _compute_salt_buckets(
        key_counts, key_hash, MIN_HOT_KEY_ROWS.of(rows.sparkSession), cost
    )


def join_salt_buckets(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Like `hot_key_salt_buckets`, but sized by each key's join output: left rows * right rows."""
    key_hash = _key_hash(left, keys)
    left_counts, right_counts = (
        _sample_keys(side, key_hash).groupBy("key_hash").agg(F.sum("rows").alias(name))
        for name, side in (("left_rows", left), ("right_rows", right))
    )
    output_rows = F.sum(col("left_rows") * col("right_rows"))
    key_counts = (
        left_counts.join(right_counts, "key_hash").rollup("key_hash").agg(output_rows)
    )
    return _compute_salt_buckets(
        key_counts, key_hash, MIN_HOT_KEY_ROWS.of(left.sparkSession) * _ROWS_PER_READ, 1
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough for a single task."""
    return estimated_bytes(rows) <= SMALL_INPUT_BYTES.of(rows.sparkSession)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    # Cast so that another table's keys, which may have narrower types, hash to the same value.
    return xxhash64(
        *(col(key).try_cast(dtype) for key, dtype in rows.select(*keys).dtypes)
    )


def _sample_keys(rows: DataFrame, key_hash: Column) -> DataFrame:
    """Sample the input, returning each row's `key_hash` and its sampling weight in `rows`."""
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / MIN_HOT_KEY_ROWS.of(rows.sparkSession))
    weighted = rows.select(key_hash.alias("key_hash"), lit(1 / fraction).alias("rows"))
    return weighted.sample(fraction, seed=0)


def _compute_salt_buckets(
    key_counts: DataFrame, key_hash: Column, min_bucket_size: int, cost: int
) -> Column | None:
    """Compute salt buckets per key from the load per key hash. The null hash holds the total."""
    top_keys = (
        key_counts.toDF("key_hash", "load")
        .orderBy(desc("load"))
        .limit(_MAX_HOT_KEYS + 1)
    )
    loads = dict(top_keys.collect())
    target_buckets = (
        shuffle_partitions(key_counts.sparkSession) * _SPLITS_PER_PARTITION * cost
    )
    bucket_size = max((loads.pop(None, 0) or 0) / target_buckets, min_bucket_size)
    hot_hashes = [key for key, load in loads.items() if load > bucket_size]
    if not hot_hashes:
        return None
    bucket_counts = long_array(
        [math.ceil(loads[key] / bucket_size) for key in hot_hashes]
    )
    position = array_position(long_array(hot_hashes), key_hash).cast("int")
    return when(
        key_hash.isin(hot_hashes), element_at(bucket_counts, position)
    ).otherwise(1)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_salt(rows: DataFrame) -> Column:
    """Return a deterministic salt for distributing the rows of one key.

    Row content separates rows in the same partition, and the partition ID separates duplicates.
    Unlike a random number or a row position, both are stable across task retries.
    """
    hashable_cols = (
        name.replace("`", "``") for name, dtype in rows.dtypes if "map<" not in dtype
    )
    return xxhash64(spark_partition_id(), *(f"`{name}`" for name in hashable_cols))


def merge_group() -> Column:
    """Return a grouping key for merging sketches in two stages.

    Every input task produces a sketch, and with one stage a single task would merge them all.
    """
    return spark_partition_id() % _MERGE_GROUPS


def use_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input has enough partitions already and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if estimated_bytes(rows) > cores * _MIN_SPLIT_BYTES
        else rows.repartition(cores)
    )


def repartition_for_fanout(rows: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of a fan-out into small partitions that AQE will not coalesce.

    The partition count scales with the size of `source`, the stored table that the rows come from.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(cores, estimated_bytes(source) // _MIN_SPLIT_BYTES), *keys
    )
