"""Read CSV files with a header row by field position. Malformed lines never fail the read."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import array, col, inline
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from blotter.functions.csv_fields import DOUBLED_QUOTE, parse_leading_fields
from blotter.functions.numbers import parse_strict


def read_data_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read lines as `line_text` in batch or streaming mode, skipping headers and blank lines."""
    # Lines never contain a carriage return, so using it as the delimiter keeps each line intact.
    options = {"sep": "\r", "quote": "", "header": True, "recursiveFileLookup": True}
    return reader.options(**options).schema("line_text string").csv(paths)


def parse_lines(
    lines: DataFrame, schema: StructType, escape: str = DOUBLED_QUOTE
) -> DataFrame:
    """Parse lines into typed rows. Missing or invalid values are null; extra fields are ignored."""
    parsed_df = lines.select(
        parse_leading_fields(col("line_text"), schema.names, escape).alias("fields")
    )
    # The `inline` generator stops Spark from reparsing the line for each column used in a filter.
    return parsed_df.select(inline(array("fields"))).select(
        *(
            parse_strict(col(field.name), field.dataType).alias(field.name)
            for field in schema
        )
    )


def scan_csv(
    spark: SparkSession,
    paths: list[str],
    schema: StructType,
    escape: str = DOUBLED_QUOTE,
) -> DataFrame:
    """Read CSV files by field position, one row per data line, ignoring header names."""
    return parse_lines(read_data_lines(spark.read, paths), schema, escape)
