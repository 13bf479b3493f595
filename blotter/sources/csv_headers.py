"""Read CSV files, resolving columns from each file's own header.

Files with different columns, in any order, are read in one scan and merged by column name.
"""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    ifnull,
    lit,
    min_by,
    monotonically_increasing_id,
    transform,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from blotter.functions.csv_fields import (
    DOUBLED_QUOTE,
    unquote_field,
    is_blank,
    raw_fields,
)
from blotter.functions.numbers import parse_strict
from blotter.operators.columns import standard_name
from blotter.operators.joins import join_lookup
from blotter.operators.skew import collect_if_small
from blotter.sources.csv_files import read_data_lines
from blotter.sources.storage import materialize

# Ordered from narrowest to widest: each type accepts every value of the preceding types.
_WIDENING_TYPES = (IntegerType(), LongType(), DoubleType(), StringType())

_MAX_LAYOUTS = 10_000


def scan_csv_by_header(
    spark: SparkSession,
    paths: list[str],
    schema: StructType = StructType(),
    escape: str = DOUBLED_QUOTE,
    name_of: Callable[[str], str] = standard_name,
) -> DataFrame:
    """Read all columns from the files, mapping header fields to column names with `name_of`.

    Within a header, empty names (as '_c') and duplicate names are suffixed with their index.
    Columns in `schema` come first, use their declared types, and are null for files that lack them.
    An extra pass infers the narrowest type that fits all values of each remaining column.
    """
    headers = materialize(_read_headers(spark, paths, escape))
    distinct_headers = collect_if_small(
        headers.select("header").distinct(), _MAX_LAYOUTS
    )
    if distinct_headers is None:
        raise ValueError(
            f"Over {_MAX_LAYOUTS} different headers: do these files have any?"
        )
    layouts = [
        (header, _column_names(header, name_of))
        for (header,) in sorted(distinct_headers)
    ]
    columns: dict[str, str] = {}
    for name in (*schema.names, *(name for _, names in layouts for name in names)):
        columns.setdefault(name.lower(), name)

    def get_field_indices(names: list[str]) -> list[int | None]:
        index_by_name = {name.lower(): index for index, name in enumerate(names)}
        return [index_by_name.get(column) for column in columns]

    header_layouts = spark.createDataFrame(
        [(header, get_field_indices(names)) for header, names in layouts],
        "header array<string>, places array<int>",
    )
    file_layouts = materialize(headers.join(header_layouts, "header").drop("header"))
    lines = read_data_lines(spark.read, paths).select(
        col("_metadata.file_path"), raw_fields(col("line_text"), escape).alias("fields")
    )
    raw_values = (get("fields", col("places")[index]) for index in range(len(columns)))
    untyped_df = join_lookup(lines, file_layouts, ["file_path"]).select(
        *(
            unquote_field(field, escape=escape).alias(str(index))
            for index, field in enumerate(raw_values)
        )
    )
    declared_types = {str(index): field.dataType for index, field in enumerate(schema)}
    types = declared_types | _infer_types(untyped_df.drop(*declared_types))
    values = (parse_strict(col(column), types[column]) for column in untyped_df.columns)
    return untyped_df.select(*values).toDF(*columns.values())


def _read_headers(spark: SparkSession, paths: list[str], escape: str) -> DataFrame:
    """Return each `file_path` with its first non-blank line parsed into a `header` array."""
    fields = raw_fields(col("line"), escape)
    return (
        spark.read.text(paths, recursiveFileLookup=True)
        .filter((col("_metadata.file_block_start") == 0) & ~is_blank(col("value")))
        .select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("place")
        )
        .groupBy("file_path")
        .agg(min_by("value", "place").alias("line"))
        .select(
            "file_path",
            transform(
                fields,
                lambda field: ifnull(unquote_field(field, escape=escape), lit("")),
            ),
        )
        .toDF("file_path", "header")
    )


def _column_names(header: list[str], name_of: Callable[[str], str]) -> list[str]:
    names = [name_of(field) for field in header]
    name_counts = Counter(name.lower() for name in names)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(names)
    ]


def _infer_types(df: DataFrame) -> Mapping[str, DataType]:
    """Infer the narrowest type that fits each column, defaulting to string if it has no values."""

    def narrowest_type_rank(value: Column) -> Column:
        type_checks = (
            parse_strict(value, data_type).isNotNull() for data_type in _WIDENING_TYPES
        )
        return coalesce(
            *(when(is_valid, rank) for rank, is_valid in enumerate(type_checks))
        )

    if not df.columns:
        return {}
    ranks = df.agg(
        *(F.max(narrowest_type_rank(col(column))) for column in df.columns)
    ).first()
    widest_rank = len(_WIDENING_TYPES) - 1
    inferred_types = (
        _WIDENING_TYPES[widest_rank if rank is None else rank] for rank in ranks
    )
    return dict(zip(df.columns, inferred_types))
