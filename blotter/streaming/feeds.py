"""Streaming file sources and stream deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MAX_FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    files_per_batch: int | None = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that land in a directory or its partition subdirectories."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows across all batches, no matter how late they arrive.

    Spark shuffles all duplicates of a row to one task, so deduplicate map-side first to limit skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
