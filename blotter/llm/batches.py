"""Helpers for applying NumPy code to a DataFrame column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blotter.shipping import ship_package

# Maximum string bytes or array elements per chunk. A larger value gets its own chunk.
CHUNK_SIZE = 2 << 20


def map_column(
    df: DataFrame, column: str, func: Callable[[pa.Array], Sequence], schema: str
) -> DataFrame:
    """Replace a string or array column with the columns that `func` computes from it.

    `func` returns one array per field of `schema`, each the same length as its input. Other
    columns pass through unchanged, unless replaced by a new column of the same name.
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(schema)
    temp_col = "_" * (max(map(len, [*df.columns, *added_schema.names])) + 1)
    input_df = df.withColumn(temp_col, col(column)).drop(column, *added_schema.names)
    fields = [*input_df.schema[:-1], *added_schema]
    # Use positional column names so that no name needs quoting.
    output_schema = StructType()
    for position, field in enumerate(fields):
        output_schema.add(f"c{position}", field.dataType)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            *passthrough_cols, values = chunk.columns
            yield pa.record_batch(
                [*passthrough_cols, *func(values)], names=output_schema.names
            )
            # Workers are reused across tasks, and the allocator would otherwise retain peak memory.
            pa.default_memory_pool().release_unused()

    input_df = input_df.toDF(
        *(f"c{position}" for position in range(len(input_df.columns)))
    )
    return input_df.mapInArrow(map_batches, output_schema).toDF(
        *(field.name for field in fields)
    )


def bind_group_function(
    func: Callable[..., pa.Table], *args: object
) -> Callable[[pa.Table], pa.Table]:
    """Bind leading arguments for `applyInArrow`, which needs a plain function with type hints."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(*args, group)

    return apply_to_group


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks whose last column has about `CHUNK_SIZE` bytes or elements."""
    for batch in batches:
        for start, stop in chunk_ranges(get_lengths(batch.columns[-1])):
            yield batch.slice(start, stop - start)


def chunk_ranges(
    sizes: np.ndarray, limit: int = CHUNK_SIZE
) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges of total size <= `limit`. An oversized item gets its own."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def get_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list, with 0 for nulls."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
