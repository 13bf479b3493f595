"""Equi-joins of a large, possibly skewed table with a lookup table of any size.

`how` is 'inner', 'left', 'semi' or 'anti': the join types that allow replicating lookup rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
)

from blotter.operators.skew import (
    estimated_bytes,
    hot_key_salt_buckets,
    join_salt_buckets,
    is_small,
    row_salt,
    shuffle_partitions,
    use_all_cores,
)
from blotter.settings import BROADCAST_BYTES, BROADCAST_ROWS
from blotter.sources.storage import materialize

_JOIN_TYPES = ("inner", "left", "semi", "anti")
_TINY_TABLE_BYTES = 128 << 10


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame is known to be small enough to broadcast.

    A small stored size can still hold many rows, so the row count is also checked unless the table
    is tiny. The estimate ignores rows added by `explode`, so materialize or cache such input first.
    """
    size_bytes = estimated_bytes(df)
    spark = df.sparkSession
    if size_bytes > BROADCAST_BYTES.of(spark):
        return False
    return size_bytes <= _TINY_TABLE_BYTES or df.count() <= BROADCAST_ROWS.of(spark)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize a small subset or aggregate of a large table so a join sees its actual size."""
    return df if estimated_bytes(df) <= _TINY_TABLE_BYTES else materialize(df)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise a salted shuffle join."""
    if can_broadcast(lookup):
        return facts.join(broadcast(lookup), list(keys), how)
    return join_salted(facts, lookup, keys, how)


def join_in_loop(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like `join_lookup`, for a lookup derived from the facts in each iteration of a loop.

    Broadcasts are collected on the driver and accumulate, so only tiny lookups are broadcast.
    """
    if estimated_bytes(lookup) <= _TINY_TABLE_BYTES:
        return join_lookup(facts, lookup, keys, how)
    return join_salted(facts, lookup.hint("merge"), keys, how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    cost: int = 1,
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows to every bucket."""
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {_JOIN_TYPES}, not {how!r}")
    salt_buckets = (
        None if facts.isStreaming else hot_key_salt_buckets(facts, keys, cost)
    )
    if salt_buckets is None:
        return facts.join(lookup, list(keys), how)
    salted, replicated = _salt(facts, row_salt(facts), lookup, salt_buckets, "_salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def join_skewed(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two possibly large tables, salting keys skewed in either input or the output."""
    if is_small(left) and is_small(right) and can_broadcast(right):
        # At this size, repartitioning every row is cheaper than detecting high-fanout keys.
        return use_all_cores(left).join(broadcast(right), list(keys))
    left_buckets = hot_key_salt_buckets(left, keys)
    right_buckets = hot_key_salt_buckets(right, keys)
    output_buckets = join_salt_buckets(left, right, keys)
    if output_buckets is not None:
        left_buckets = greatest(
            output_buckets, lit(1) if left_buckets is None else left_buckets
        )
    join_keys = list(keys)
    if left_buckets is not None:
        join_keys.append("_left_salt")
        left, right = _salt(
            *_with_round_robin_index(left), right, left_buckets, join_keys[-1]
        )
    if right_buckets is not None:
        join_keys.append("_right_salt")
        right, left = _salt(right, row_salt(right), left, right_buckets, join_keys[-1])
    if output_buckets is not None:
        # AQE coalesces partitions by input size, which does not account for join fanout.
        left = left.repartition(shuffle_partitions(left.sparkSession), *join_keys)
        right = right.hint("merge")
    return left.join(right, join_keys).drop(*join_keys[len(keys) :])


def _with_round_robin_index(df: DataFrame) -> tuple[DataFrame, Column]:
    """Return the rows and a hash that differs even for duplicates. Sorting makes it retry-safe."""
    sorted_df = df.sortWithinPartitions(row_salt(df))
    return sorted_df, xxhash64(monotonically_increasing_id())


def _salt(
    to_salt: DataFrame,
    row_hash: Column,
    to_replicate: DataFrame,
    buckets: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    return (
        to_salt.withColumn(salt_col, pmod(row_hash, buckets)),
        to_replicate.withColumn(
            salt_col, explode(sequence(lit(0).cast("bigint"), buckets - 1))
        ),
    )


def lookup_with_default(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    value_col: str,
    *,
    prefer: str | None = None,
    default: str = "Unknown",
) -> DataFrame:
    """Add `value_col` from the lookup without dropping or duplicating any fact rows.

    The lookup is deduplicated by key, keeping the row with the greatest `prefer` (`value_col` by
    default). Only unmatched keys get `default`: a matched null stays null.
    """
    deduplicated = lookup.groupBy(key).agg(
        max_by(value_col, prefer or value_col).alias(value_col),
        lit(True).alias("_listed"),
    )
    return (
        join_lookup(facts, deduplicated, [key], "left")
        .withColumn(value_col, when(col("_listed"), col(value_col)).otherwise(default))
        .drop("_listed")
    )
