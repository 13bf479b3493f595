"""Read a delivery's CSV files as numbered lines, for jobs that need row-level provenance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from blotter.functions.csv_fields import (
    has_unclosed_quote,
    unquote_field,
    is_blank,
    parse_leading_fields,
    raw_fields,
)
from blotter.operators.columns import standard_name_of, union_all
from blotter.operators.joins import join_lookup, materialize_for_join
from blotter.schemas import CSV_DATASETS, SCHEMAS
from blotter.sources.delivery import dataset_paths
from blotter.sources.storage import materialize
from blotter.sources.tables import read_table

FILE_KEY = ("dataset", "file_name")


def read_csv_lines(
    spark: SparkSession, data_dir: str, source_dir: str | None
) -> DataFrame:
    """Read numbered CSV lines from `source_dir` if given, or from the archive in `data_dir`."""
    if source_dir is None:
        return read_table(spark, data_dir, "csv_lines")

    def read_dataset_lines(dataset: str) -> DataFrame:
        paths = dataset_paths(spark, source_dir, dataset)
        return spark.read.text(paths, recursiveFileLookup=True).select(
            lit(dataset).alias("dataset"),
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_id"),
            col("value").alias("line_text"),
        )

    # Large files are read in blocks. IDs are consecutive within a block, so an offset based on the
    # line count of the preceding blocks converts them to line numbers.
    lines = materialize(union_all(*map(read_dataset_lines, CSV_DATASETS)))
    block_key = ["file_name", "block"]
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("block")
    )
    offsets = lines.groupBy(block_key).agg(
        (last_line_no - F.max("line_id")).alias("shift")
    )
    return (
        join_lookup(lines, materialize_for_join(offsets), block_key)
        .withColumn("line_no", col("line_id") + col("shift"))
        .select(SCHEMAS["csv_lines"].names)
    )


def filter_nonblank_lines(
    csv_lines: DataFrame, datasets: Sequence[str] | None = None
) -> DataFrame:
    """Return the non-blank archived lines, optionally restricted to `datasets`."""
    if datasets is not None:
        csv_lines = csv_lines.filter(col("dataset").isin(*datasets))
    return csv_lines.filter(~is_blank(col("line_text")))


def split_headers(
    lines: DataFrame, file_key: Sequence[str] = FILE_KEY
) -> tuple[DataFrame, DataFrame]:
    """Split lines into headers (the first line of each file) and data lines."""
    header_keys = materialize_for_join(
        lines.groupBy(*file_key).agg(F.min("line_no").alias("line_no"))
    )
    join_keys = [*file_key, "line_no"]
    return join_lookup(lines, header_keys, join_keys, "semi"), join_lookup(
        lines, header_keys, join_keys, "anti"
    )


def with_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's columns as strings, plus the `wrong_width` and `unclosed_quote` flags."""
    line = col("line_text")
    values = parse_leading_fields(line, schema.names)
    return lines.withColumns({"values": values, "fields": raw_fields(line)}).select(
        *lines.columns,
        "values.*",
        (size("fields") != len(schema)).alias("wrong_width"),
        has_unclosed_quote(col("fields")).alias("unclosed_quote"),
    )


def with_named_fields(
    headers: DataFrame, lines: DataFrame, schema: StructType
) -> DataFrame:
    """Like `with_fields`, but take column positions and the field count from each file's header.

    Columns that are missing or duplicated in the header are null.
    """
    names = transform(
        raw_fields(col("line_text")),
        lambda field: standard_name_of(unquote_field(field)),
    )

    def get_field_index(name: str) -> Column:
        is_unique = size(array_remove("names", name)) == size("names") - 1
        return (
            when(is_unique, array_position("names", name) - 1).cast("int").alias(name)
        )

    layouts = headers.withColumn("names", names).select(
        *FILE_KEY,
        size("names").alias("width"),
        struct(*map(get_field_index, schema.names)).alias("places"),
    )
    tokenized_lines = lines.withColumn("fields", raw_fields(col("line_text")))
    return join_lookup(tokenized_lines, materialize(layouts), FILE_KEY).select(
        *lines.columns,
        *(
            unquote_field(get("fields", col("places")[name])).alias(name)
            for name in schema.names
        ),
        (size("fields") != col("width")).alias("wrong_width"),
        has_unclosed_quote(col("fields")).alias("unclosed_quote"),
    )
