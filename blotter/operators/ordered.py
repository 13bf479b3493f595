"""Row numbering and window functions over ordered data that is too large for one task.

A plain window sends a whole group to one task. Here rows are range-partitioned into slices; each
slice is scanned independently, and one summary row per slice carries values across the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from blotter.operators.skew import hot_key_salt_buckets, long_array
from blotter.sources.storage import checkpoint_partitions

_SLICE_COL = "_slice"
_UNSLICED = -1


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Break ties by input partition ID so that rows with equal sort keys can span several slices.
    return (
        df.withColumn(_SLICE_COL, spark_partition_id())
        .repartitionByRange(*order_by, _SLICE_COL)
        .sortWithinPartitions(*order_by)
        .withColumn(_SLICE_COL, spark_partition_id())
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive global row numbers starting at 1. The result is sorted by `order_by`."""
    sliced = checkpoint_partitions(
        _assign_range_slices(df, order_by).withColumn(
            output_col, monotonically_increasing_id()
        )
    )
    # Collects one row per shuffle partition. The generated IDs are consecutive within a partition.
    slice_stats = sorted(
        sliced.groupBy(_SLICE_COL).agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][0] + 1 if slice_stats else 0)
    next_number = 1
    for slice_id, first_id, row_count in slice_stats:
        offsets[slice_id] = next_number - first_id
        next_number += row_count
    offset = get(long_array(offsets), col(_SLICE_COL))
    return sliced.withColumn(output_col, col(output_col) + offset).drop(_SLICE_COL)


@dataclass(frozen=True, eq=False)
class RunningSum:
    """Cumulative sum of `value` up to and including the current row. `value` must not be null."""

    value: Column

    def within_slice(self, window: WindowSpec) -> Column:
        return F.sum(self.value).over(window.rowsBetween(Window.unboundedPreceding, 0))

    def of_slice(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def across_slices(self, summary: Column, window: WindowSpec) -> Column:
        return F.sum(summary).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, local: Column, carry: Column) -> Column:
        return local + coalesce(carry, lit(0))


@dataclass(frozen=True, eq=False)
class PreviousNonNull:
    """The last non-null `value` before the current row."""

    value: Column

    def within_slice(self, window: WindowSpec) -> Column:
        return self.across_slices(self.value, window)

    def of_slice(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def across_slices(self, summary: Column, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(summary, ignorenulls=True).over(preceding)

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


@dataclass(frozen=True, eq=False)
class NextValue:
    """The next row's `value`, or null on the group's last row. `value` must not be null."""

    value: Column

    def within_slice(self, window: WindowSpec) -> Column:
        return self.across_slices(self.value, window)

    def of_slice(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def across_slices(self, summary: Column, window: WindowSpec) -> Column:
        return lead(summary).over(window)

    def combine(self, local: Column, carry: Column) -> Column:
        return coalesce(local, carry)


@dataclass(frozen=True)
class OrderedGroups:
    """A skew-tolerant window partitioned by `keys` and sorted ascending by `order`.

    Call `slice_hot` on a DataFrame once, then `scan` the result as often as needed.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice_hot(self, df: DataFrame, proxy: DataFrame | None = None) -> DataFrame:
        """Split hot groups into slices. `proxy` is a cheaper DataFrame with the same hot keys."""
        buckets = hot_key_salt_buckets(df if proxy is None else proxy, self.keys)
        if buckets is None:
            return df
        hot = checkpoint_partitions(
            _assign_range_slices(df.filter(buckets > 1), [*self.keys, *self.order])
        )
        return (
            df.filter(buckets == 1)
            .withColumn(_SLICE_COL, lit(_UNSLICED))
            .unionByName(hot)
        )

    def scan(
        self, df: DataFrame, **measures: RunningSum | PreviousNonNull | NextValue
    ) -> DataFrame:
        """Add a column for each measure."""
        is_sliced = _SLICE_COL in df.columns
        slice_keys = [*self.keys, _SLICE_COL] if is_sliced else self.keys
        row_window = Window.partitionBy(*slice_keys).orderBy(*self.order)
        local = df.withColumns(
            {name: m.within_slice(row_window) for name, m in measures.items()}
        )
        if not is_sliced:
            return local

        sort_key = struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE_COL)
        carry_cols = (
            m.across_slices(col(name), slice_window).alias(name)
            for name, m in measures.items()
        )
        carries = (
            df.filter(col(_SLICE_COL) != _UNSLICED)
            .groupBy(*slice_keys)
            .agg(*(m.of_slice(sort_key).alias(name) for name, m in measures.items()))
            .select(
                struct(*slice_keys).alias("_piece"),
                struct(*carry_cols).alias("_carried"),
            )
        )
        # Safe to broadcast: slices are ranges, so there is at most one carry row per shuffle
        # partition plus one per hot key. Comparing structs makes the join null-safe.
        joined = local.join(
            broadcast(carries), struct(*slice_keys) == col("_piece"), "left"
        )
        return joined.withColumns(
            {
                name: m.combine(col(name), col("_carried")[name])
                for name, m in measures.items()
            }
        ).drop("_piece", "_carried")
