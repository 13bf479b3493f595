"""Helpers for renaming, aligning and deriving columns."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    explode,
    lit,
    lower,
    map_from_arrays,
)

from blotter.schemas import SOURCE_HEADERS

_NAME_BY_HEADER = {header.lower(): name for name, header in SOURCE_HEADERS.items()}


def standard_name(header: str) -> str:
    """Map a source header to its standard name, ignoring case and padding. Keep unknown headers."""
    return _NAME_BY_HEADER.get(header.strip().lower(), header)


def standard_name_of(header: Column) -> Column:
    """Apply `standard_name` as a column expression, lowercasing unknown headers."""
    names = map_from_arrays(
        lit(list(_NAME_BY_HEADER)), lit(list(_NAME_BY_HEADER.values()))
    )
    return coalesce(names[lower(btrim(header, lit(" \t")))], lower(header))


def standard_names(rows: DataFrame) -> DataFrame:
    """Rename columns from their source headers to the standard names."""
    renamed = [standard_name(column) for column in rows.columns]
    return rows if renamed == rows.columns else rows.toDF(*renamed)


def validate_column_types(first: DataFrame, *others: DataFrame) -> None:
    """Raise `ValueError` unless the DataFrames have the same type at every column position."""
    expected = [data_type for _, data_type in first.dtypes]
    for other in others:
        if [data_type for _, data_type in other.dtypes] != expected:
            raise ValueError(
                f"Column types differ: {first.dtypes} against {other.dtypes}"
            )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by position, keeping duplicates and the first one's column names.

    Types are validated up front, since Spark would cast a misaligned column and might fail mid-job.
    """
    validate_column_types(*dfs)
    return reduce(DataFrame.union, dfs)


def with_required(rows: DataFrame, **values: Column) -> DataFrame:
    """Add columns and drop rows where any of them is null, evaluating each expression only once.

    Spark pushes a plain filter below its projection, which would parse every date twice. Wrapping
    the expression in a generator blocks that predicate pushdown.
    """
    for name, value in values.items():
        rows = rows.withColumn(name, explode(array(value))).filter(
            col(name).isNotNull()
        )
    return rows


def columns_as_strings(rows: DataFrame) -> list[Column]:
    """Cast every column to string so that equal values have the same representation."""
    # Adding 0 normalizes -0.0 to 0.0.
    values = (
        col(name) + 0 if dtype == "double" else col(name) for name, dtype in rows.dtypes
    )
    return [value.cast("string") for value in values]
